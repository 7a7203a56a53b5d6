"""Raw zone validation: a run may be transformed only if all five envelopes exist and are valid."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.json_text import (
    is_json,
    evaluate_once,
    parse_object_with_array_length,
)
from waybill.operators.frames import Dates, collect_run_dates
from waybill.plans.outcome import Outcome, log, store_report
from waybill.schemas import DEPOT_RUN, ENTITY_NAMES, RUN_DATE
from waybill.sources.named_files import with_checksums
from waybill.sources.table import Table

PASS = "PASS"
MISSING = "MISSING"
EMPTY = "EMPTY"

_ENVELOPE_FIELDS = "entity string, extraction_date string, record_count double"


def validate_files(raw_files: DataFrame) -> DataFrame:
    """Add each raw file's `code` (the first failed validation rule, or PASS) and `actual_count`."""

    def validate_envelope(envelope: Column) -> Column:
        actual_count = envelope["records"]
        structural_error = (
            F.when(F.col(RUN_DATE).isNull(), "BAD_PATH")
            .when(envelope.isNull() & ~is_json(F.col("body")), "BAD_JSON")
            .when(envelope.isNull(), "NOT_OBJECT")
            .when(~envelope["entity"].eqNullSafe(F.col("entity")), "ENTITY_MISMATCH")
            .when(
                ~envelope[RUN_DATE].eqNullSafe(F.col(RUN_DATE).cast("string")),
                "DATE_MISMATCH",
            )
            .when(actual_count.isNull(), "RECORDS_NOT_LIST")
        )
        count_status = (
            F.when(actual_count == 0, EMPTY)
            .when(~envelope["record_count"].eqNullSafe(actual_count), "COUNT_MISMATCH")
            .otherwise(PASS)
        )
        return F.struct(
            F.coalesce(structural_error, count_status).alias("code"),
            F.when(structural_error.isNull(), actual_count).alias("actual_count"),
        )

    result = evaluate_once(
        parse_object_with_array_length(F.col("body"), _ENVELOPE_FIELDS, "records"),
        validate_envelope,
    )
    # Use a generator to block predicate pushdown on `code`, which would parse the body again.
    return raw_files.select("*", F.inline(F.array(result)))


def validate_extracted_files(extractions: DataFrame, raw_zone: str) -> DataFrame:
    """Validate extracted envelopes of any size by checksum, in place of `validate_files`.

    Extraction builds each envelope's fields from pages it has already parsed, so a file with a
    matching checksum is well formed and has the correct entity, date and record count.
    """
    extracted_files = extractions.filter(F.col("status") == "SUCCESS")
    num_partitions = int(
        extracted_files.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    checksum_matches = F.col("found") == F.col("checksum")
    code = (
        F.when(F.col("found").isNull(), MISSING)
        .when(~checksum_matches, "ALTERED")
        .when(F.col("record_count") == 0, EMPTY)
        .otherwise(PASS)
    )
    return with_checksums(
        extracted_files.repartition(num_partitions), raw_zone
    ).withColumns(
        {
            "file_id": F.lit(0),
            "code": code,
            "actual_count": F.when(checksum_matches, F.col("record_count")),
        }
    )


def validate_runs(validated_files: DataFrame) -> DataFrame:
    """Return one row per run and entity, with validation results for its latest file and run."""
    file_result = F.struct("path", "file_id", "code", "actual_count")
    latest_files = [
        F.max_by(file_result, F.when(F.col("entity") == name, F.col("file_id")))
        for name in ENTITY_NAMES
    ]
    runs = validated_files.groupBy(*DEPOT_RUN).agg(
        F.array(*latest_files).alias("files")
    )
    run_passed = F.forall("files", lambda file: file["code"].eqNullSafe(PASS))
    total_records = F.aggregate(
        "files.actual_count", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return runs.select(
        *DEPOT_RUN,
        run_passed.alias("run_passed"),
        F.when(run_passed, total_records).alias("run_records"),
        F.explode(F.map_from_arrays(F.lit(list(ENTITY_NAMES)), "files")).alias(
            "entity", "file"
        ),
    ).select(
        *DEPOT_RUN,
        "entity",
        F.coalesce("file.code", F.lit(MISSING)).alias("code"),
        "file.actual_count",
        "run_passed",
        "run_records",
        "file.path",
        "file.file_id",
    )


def validate(
    validated_files: DataFrame, report_table: Table, expected_dates: Dates = None
) -> Outcome:
    """Write the `validate_runs` report. Only validation results are shuffled, never file bodies.

    An expected date with no raw files produces no report rows, but counts as a failure.
    """
    outcome = store_report(
        "validate",
        report_table,
        validate_runs(validated_files),
        failed=F.col("code") != PASS,
        passed_files=F.count_if(F.col("code") == PASS),
        accepted_records=F.sum(F.when(F.col("run_passed"), F.col("actual_count"))),
    )
    missing_dates = (
        set(expected_dates) - set(collect_run_dates(outcome.report))
        if expected_dates
        else set()
    )
    if not missing_dates:
        return outcome
    log.error("validate: nothing was landed for %s", sorted(map(str, missing_dates)))
    return replace(outcome, failures=outcome.failures + len(missing_dates))
