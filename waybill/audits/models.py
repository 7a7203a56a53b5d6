"""Audit the stored star schema against its source warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.compare import difference_summaries
from waybill.plans.checks import run_checks
from waybill.plans.outcome import Outcome, store_report
from waybill.plans.star_schema import MODEL_BY_NAME
from waybill.sources.warehouse import Warehouse


def audit_models(
    get_stored: Callable[[str], DataFrame],
    get_expected: Callable[[str], DataFrame],
    warehouse: Warehouse,
) -> Outcome:
    """Run data quality checks on the stored models and compare them with a full rebuild.

    Rows are matched one to one, so a changed row counts as both stale and missing. A model fails
    if any of its checks fails or it is out of date. Per-check results are written to the
    `model_checks` audit table.
    """
    check_results = run_checks(get_stored, warehouse.audit("model_checks")).report
    model_stats = check_results.groupBy("model").agg(
        F.count("*").alias("checks_run"),
        F.count_if(F.col("failures") > 0).alias("checks_failed"),
        F.sum("failures").alias("failures"),
    )
    model_pairs = {
        name: (get_stored(name), get_expected(name)) for name in MODEL_BY_NAME
    }
    differences = difference_summaries(model_pairs).withColumnRenamed("name", "model")
    report = differences.join(model_stats, "model", "left").select(
        "model",
        F.col("rows_before").alias("stored_rows"),
        *(F.zeroifnull(column).alias(column) for column in model_stats.columns[1:]),
        F.col("only_before").alias("stale_rows"),
        F.col("only_after").alias("missing_rows"),
        (F.col("only_before") + F.col("only_after") == 0).alias("is_current"),
    )
    has_failed = (F.col("checks_failed") > 0) | ~F.col("is_current")
    return store_report("audit_models", warehouse.audit("models"), report, has_failed)
