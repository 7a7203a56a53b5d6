"""Audits of source API responses and landed raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.json_text import canonicalize_elements, json_type, object_fields
from waybill.plans.extract import HTTP_OK
from waybill.schemas import ENTITIES, RUN_DATE
from waybill.sources.raw_zone import (
    ENVELOPE_KEY,
    current_files,
    explode_records,
    filter_by_files,
)

# Marks a landed file with no records array. It is not valid JSON, so no record can collide with it.
_MISSING_LIST_SENTINEL = "no list"


def compute_fetch_reliability(responses: DataFrame) -> DataFrame:
    """Count failed requests and recovered, lost and refetched pages per date and entity."""
    is_success = F.col("http_status").eqNullSafe(HTTP_OK)
    page_stats = responses.groupBy(RUN_DATE, "entity", "depot_id", "page").agg(
        F.count("*").alias("requests"),
        F.count_if(is_success).alias("answers"),
        F.min(F.when(~is_success, F.col("response_id"))).alias("first_failure"),
        F.max(F.when(is_success, F.col("response_id"))).alias("last_answer"),
    )
    is_lost = F.col("answers") == 0
    return page_stats.groupBy(RUN_DATE, "entity").agg(
        F.sum("requests").alias("request_count"),
        F.sum(F.col("requests") - F.col("answers")).alias("failed_requests"),
        F.count("*").alias("page_count"),
        F.count_if(F.col("first_failure") < F.col("last_answer")).alias(
            "recovered_pages"
        ),
        F.count_if(is_lost).alias("lost_pages"),
        F.count_if(F.col("answers") > 1).alias("refetched_pages"),
        F.count_distinct(F.when(is_lost, F.col("depot_id"))).alias("depots_with_loss"),
    )


def diff_relanded_files(files: DataFrame) -> DataFrame:
    """Compare the records in the first and last versions of each path landed more than once.

    Records are compared as multisets of JSON values, so record order, field order and JSON
    formatting are ignored.
    """
    first_last_ids = (
        files.groupBy("path")
        .agg(F.min("file_id").alias("first"), F.max("file_id").alias("last"))
        .filter(F.col("first") != F.col("last"))
        .select(F.posexplode(F.array("first", "last")).alias("is_last", "file_id"))
    )
    records = F.coalesce(
        canonicalize_elements(F.col("body"), "records"),
        F.array(F.lit(_MISSING_LIST_SENTINEL)),
    )
    record_counts = (
        files.join(first_last_ids, "file_id")
        .select("path", "is_last", F.explode_outer(records).alias("record"))
        .groupBy("path", "record")
        .agg(
            F.count_if(F.col("record").isNotNull() & (F.col("is_last") == 0)).alias(
                "first"
            ),
            F.count_if(F.col("record").isNotNull() & (F.col("is_last") == 1)).alias(
                "last"
            ),
        )
    )
    is_readable = ~F.bool_or(F.col("record").eqNullSafe(_MISSING_LIST_SENTINEL))
    count_diff = F.col("first") - F.col("last")
    count_exprs = {
        "first_records": F.col("first"),
        "last_records": F.col("last"),
        "only_in_first": F.greatest(count_diff, F.lit(0)),
        "only_in_last": F.greatest(-count_diff, F.lit(0)),
    }
    verdict = (
        F.when(~is_readable, "UNREADABLE")
        .when(F.every(count_diff == 0), "SAME")
        .otherwise("DIFFERENT")
    )
    return record_counts.groupBy("path").agg(
        verdict.alias("verdict"),
        *(
            F.when(is_readable, F.sum(expr)).alias(name)
            for name, expr in count_exprs.items()
        ),
    )


def profile_raw_fields(landings: DataFrame) -> DataFrame:
    """Profile the record field names and JSON types in the current files, per entity and date."""
    records = explode_records(landings, "map<string, variant>")
    field_types = F.transform(
        object_fields(F.col("record")),
        lambda field: F.struct(
            field["key"].alias("name"), json_type(field["value"]).alias("kind")
        ),
    )
    schema_counts = records.groupBy(
        *ENVELOPE_KEY, "file_id", field_types.alias("kinds")
    ).count()
    fields = filter_by_files(schema_counts, current_files(landings)).select(
        "*", F.inline("kinds")
    )
    field_stats = fields.groupBy(
        "entity",
        RUN_DATE,
        F.col("name").alias("field_name"),
        F.col("kind").alias("json_type"),
    ).agg(
        F.sum("count").alias("record_count"),
        F.count_distinct("depot_id").alias("depot_count"),
    )
    is_declared_exprs = [
        F.when(F.col("entity") == entity.name, F.col("field_name").isin(entity.columns))
        for entity in ENTITIES
    ]
    return field_stats.withColumn("is_declared", F.coalesce(*is_declared_exprs))
