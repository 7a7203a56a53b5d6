"""The itemized report of a completed daily run, with one row per step and item."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.frames import (
    literal_rows,
    on_dates,
    collect_run_dates,
    union_all,
)
from waybill.operators.joins import skew_join
from waybill.plans.gate import PASS
from waybill.schemas import DEPOT_RUN, ENTITIES, RUN_DATE
from waybill.sources.raw_zone import ENVELOPE_KEY
from waybill.sources.warehouse import Warehouse

_ERROR_MESSAGES = {
    "MISSING_PAGE": "a page up to the last was never answered",
    "BAD_PAGE": "a page is not a JSON object with a list of items and a number of pages",
    "MISSING": "the envelope is not in the raw zone",
    "ALTERED": "the envelope differs from what was landed",
    "EMPTY": "the envelope holds no records",
    "CHECK_FAILED": "stored rows break this check",
}


def build_itemized_report(
    warehouse: Warehouse,
    extractions: DataFrame,
    validation_report: DataFrame,
    model_row_counts: Mapping[str, int],
    checks: DataFrame,
) -> DataFrame:
    """Return the `status`, `row_count`, `error_code` and `error` of each `step` and `item`.

    The result is built from the steps' stored reports and output batches. Once any item of a run
    fails, the run is SKIPPED in the downstream steps.
    """
    failed = F.col("status") != "SUCCESS"
    runs = extractions.groupBy(*DEPOT_RUN).agg((~F.bool_or(failed)).alias("landed"))
    validated = (
        extractions.select(*ENVELOPE_KEY)
        .join(runs, DEPOT_RUN)
        .join(validation_report, ENVELOPE_KEY, "left")
    )
    valid_runs = (
        validation_report.filter("run_passed")
        .select(*DEPOT_RUN, "run_passed")
        .distinct()
    )
    dates = collect_run_dates(valid_runs)
    processed = union_all(
        on_dates(warehouse.processed(entity).read(), dates).select(
            *DEPOT_RUN,
            F.lit(entity.dataset).alias("dataset"),
            F.col(entity.key).alias("key"),
        )
        for entity in ENTITIES
    )
    processed = skew_join(processed, valid_runs, DEPOT_RUN, "left_semi")

    def with_key_counts(groups: DataFrame, *columns: str) -> DataFrame:
        counts = processed.groupBy(*columns, "dataset").agg(
            F.count_distinct("key").alias("keys")
        )
        exploded = groups.withColumn(
            "dataset", F.explode(F.lit([e.dataset for e in ENTITIES]))
        )
        return exploded.join(counts, [*columns, "dataset"], "left").fillna(0, "keys")

    transformed = with_key_counts(runs.join(valid_runs, DEPOT_RUN, "left"), *DEPOT_RUN)
    loaded = with_key_counts(runs.select(RUN_DATE).distinct(), RUN_DATE)
    models = literal_rows(
        warehouse.spark, model_row_counts.items(), "model string, size bigint"
    )
    named_checks = checks.withColumn(
        "name", F.concat_ws(".", "model", "check_name", "column_name")
    )
    validation_error = F.nullif(F.col("code"), F.lit(PASS))
    check_error = F.when(F.col("failures") > 0, "CHECK_FAILED")
    step_reports = [
        _build_step_items(
            "extract",
            extractions,
            "entity",
            "record_count",
            F.when(failed, F.col("status")),
        ),
        _build_step_items(
            "validate",
            validated,
            "entity",
            "actual_count",
            validation_error,
            skipped=~F.col("landed"),
        ),
        _build_step_items(
            "transform",
            transformed,
            "dataset",
            "keys",
            skipped=F.col("run_passed").isNull(),
        ),
        _build_step_items(
            "load", loaded, "dataset", "keys", skipped=F.col("keys") == 0
        ),
        _build_step_items("build", models, "model", "size"),
        _build_step_items("check", named_checks, "name", "failures", check_error),
    ]
    return union_all(step_reports)


def _build_step_items(
    step: str,
    df: DataFrame,
    item_column: str,
    count_column: str,
    error_code: Column | None = None,
    skipped: Column | bool = False,
) -> DataFrame:
    skipped = F.lit(skipped)
    code = F.when(~skipped, F.lit(error_code).cast("string"))
    message_map = F.create_map(
        *(F.lit(text) for pair in _ERROR_MESSAGES.items() for text in pair)
    )
    run_columns = [
        (F.col(name) if name in df.columns else F.lit(None).cast(data_type)).alias(name)
        for name, data_type in zip(DEPOT_RUN, ("string", "date"))
    ]
    status = (
        F.when(skipped, "SKIPPED").when(code.isNull(), "SUCCESS").otherwise("FAILED")
    )
    return df.select(
        F.lit(step).alias("step"),
        *run_columns,
        F.col(item_column).alias("item"),
        status.alias("status"),
        F.when(skipped, 0).otherwise(F.col(count_column)).alias("row_count"),
        code.alias("error_code"),
        F.try_element_at(message_map, code).alias("error"),
    )
