"""Extraction: assemble the pages fetched from each depot into raw envelopes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.json_text import (
    field_text,
    evaluate_once,
    parse_object_with_array_length,
)
from waybill.operators.dedup import latest_per_key
from waybill.operators.frames import Dates, on_dates
from waybill.operators.joins import skew_join
from waybill.plans.outcome import Outcome, store_report
from waybill.schemas import DEPOT_RUN, ENTITY_NAMES, RUN_DATE, select_entities
from waybill.session import use_small_arrow_batches
from waybill.sources.folders import materialize, scratch_folder
from waybill.sources.named_files import write_file_chunks
from waybill.sources.raw_zone import ENVELOPE_KEY, envelope_path
from waybill.sources.table import Table

HTTP_OK = 200


def extract(
    responses: DataFrame,
    raw_zone: str,
    report_table: Table,
    dates: Dates = None,
    entities: Collection[str] | None = None,
) -> Outcome:
    """Write one envelope per depot, date and entity whose pages are all present and well formed.

    A failed extraction writes no file and does not block the others. Re-extracting an envelope
    overwrites it and leaves other files unchanged. Each envelope, regardless of size, is a single
    file that preserves the items' original JSON text and is streamed to storage page by page.

    Args:
        responses: the log of requests to the depots' paginated sources.
        report_table: receives a row per extraction, with status SUCCESS, MISSING_PAGE or BAD_PAGE.
    """
    use_small_arrow_batches(responses.sparkSession)
    entity_names = [entity.name for entity in select_entities(entities)]
    responses = on_dates(responses, dates)
    succeeded = F.col("status") == "SUCCESS"
    with scratch_folder(responses.sparkSession) as scratch:
        page_metadata = materialize(
            _parse_page_metadata(filter_successful_responses(responses, entity_names)),
            scratch,
        )
        extractions = materialize(
            _validate_extractions(responses, page_metadata, entity_names), scratch
        )
        used_pages = select_used_pages(responses, extractions).join(
            page_metadata.select("response_id", "shape.item_count"), "response_id"
        )
        chunks = _build_envelope_chunks(
            used_pages.join(responses.select("response_id", "body"), "response_id")
        )
        written_files = materialize(write_file_chunks(chunks, raw_zone), scratch)
        with_paths = extractions.withColumn("path", F.when(succeeded, envelope_path()))
        return store_report(
            "extract",
            report_table,
            with_paths.join(written_files, "path", "left").select(
                *with_paths.columns, "checksum"
            ),
            failed=~succeeded,
            envelopes=F.count_if(succeeded),
            records=F.sum("record_count"),
        )


def filter_successful_responses(
    responses: DataFrame, entity_names: Sequence[str] = ENTITY_NAMES
) -> DataFrame:
    """Return the HTTP 200 responses for the given entities, ignoring page numbers below 1."""
    in_scope = F.col("entity").isin(*entity_names) & (F.col("page") >= 1)
    return responses.filter((F.col("http_status") == HTTP_OK) & in_scope)


def select_used_pages(responses: DataFrame, extractions: DataFrame) -> DataFrame:
    """Return the envelope key, `page`, `last_page` and `response_id` of each envelope's pages."""
    by_page = filter_successful_responses(responses).groupBy(*ENVELOPE_KEY, "page")
    latest_pages = by_page.agg(F.max("response_id").alias("response_id"))
    successes = extractions.filter(F.col("status") == "SUCCESS").select(
        *ENVELOPE_KEY, "last_page"
    )
    return skew_join(latest_pages, successes, ENVELOPE_KEY, "inner").filter(
        F.col("page") <= F.col("last_page")
    )


def check_completeness(responses: DataFrame) -> DataFrame:
    """Reconcile each successful extraction's record count with the source's declared totals.

    `verdict` compares the count with the first page's total: COMPLETE, SHORT, EXCESS or UNDECLARED.
    Partially filled non-final pages and totals that change between pages help diagnose a mismatch.
    """
    page_metadata = materialize(
        _parse_page_metadata(
            filter_successful_responses(responses), "total_items", "page_size"
        )
    )
    used_pages = select_used_pages(
        responses, _validate_extractions(responses, page_metadata, list(ENTITY_NAMES))
    )
    totals = F.struct("total_items", "total_pages")
    is_short_page = (F.col("page") < F.col("last_page")) & (
        F.col("item_count") < F.col("page_size")
    )
    declared_count = F.max(F.when(F.col("page") == 1, F.col("total_items")))
    missing_count = F.try_subtract(declared_count, F.sum("item_count"))
    completeness_status = (
        F.when(missing_count.isNull(), "UNDECLARED")
        .when(missing_count > 0, "SHORT")
        .when(missing_count < 0, "EXCESS")
        .otherwise("COMPLETE")
    )
    return (
        used_pages.join(page_metadata.select("response_id", "shape.*"), "response_id")
        .groupBy(*ENVELOPE_KEY)
        .agg(
            F.count("*").alias("pages_used"),
            F.sum("item_count").alias("landed_records"),
            declared_count.alias("declared_records"),
            missing_count.alias("missing_records"),
            completeness_status.alias("verdict"),
            F.count_if(is_short_page).alias("short_pages"),
            (F.min(totals) != F.max(totals)).alias("totals_changed"),
        )
    )


def _parse_page_metadata(pages: DataFrame, *optional_fields: str) -> DataFrame:
    """Parse each page's `item_count` and integer fields into `shape` (null if malformed)."""
    fields = ["total_pages", *optional_fields]
    metadata = evaluate_once(
        parse_object_with_array_length(
            F.col("body"), ", ".join(f"{name} bigint" for name in fields), "items"
        ),
        lambda page: F.when(
            page["items"].isNotNull() & page["total_pages"].isNotNull(),
            F.struct(
                page["items"].alias("item_count"), *(page[f].alias(f) for f in fields)
            ),
        ),
    )
    return pages.select(*ENVELOPE_KEY, "page", "response_id", metadata.alias("shape"))


def _validate_extractions(
    responses: DataFrame, page_metadata: DataFrame, entity_names: Sequence[str]
) -> DataFrame:
    """Return the `status`, `last_page` and `record_count` of every expected extraction.

    Pagination ends at the first page that is malformed or has `total_pages <= page`. There are no
    gaps if and only if the page count up to that point equals that page's number, so two
    aggregations replace iterating over the pages.
    """
    latest_pages = latest_per_key(
        page_metadata, [*ENVELOPE_KEY, "page"], ["response_id"]
    )
    is_malformed = F.col("shape").isNull()
    terminal_pages = (
        latest_pages.filter(
            is_malformed | (F.col("shape.total_pages") <= F.col("page"))
        )
        .groupBy(*ENVELOPE_KEY)
        .agg(F.min("page").alias("last_page"))
    )
    gapless_extractions = (
        skew_join(latest_pages, terminal_pages, ENVELOPE_KEY, "inner")
        .filter(F.col("page") <= F.col("last_page"))
        .groupBy(*ENVELOPE_KEY, "last_page")
        .agg(
            (F.count("*") == F.col("last_page")).alias("gapless"),
            F.bool_or(is_malformed).alias("malformed"),
            F.sum("shape.item_count").alias("item_count"),
        )
        .filter("gapless")
    )
    expected = (
        responses.select(*DEPOT_RUN)
        .distinct()
        .withColumn("entity", F.explode(F.lit(entity_names)))
    )
    status = (
        F.when(F.col("last_page").isNull(), "MISSING_PAGE")
        .when(F.col("malformed"), "BAD_PAGE")
        .otherwise("SUCCESS")
    )
    return expected.join(gapless_extractions, ENVELOPE_KEY, "left").select(
        *ENVELOPE_KEY,
        status.alias("status"),
        "last_page",
        F.when(status == "SUCCESS", F.col("item_count")).alias("record_count"),
    )


def _build_envelope_chunks(pages: DataFrame) -> DataFrame:
    """Build a `text` chunk per page; each `path`'s first and last chunks open and close its JSON."""
    page_columns = {
        "path": envelope_path(),
        "items": field_text(F.col("body"), "items"),
    }
    running_window = Window.partitionBy("path").orderBy("page")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_pages = pages.withColumns(page_columns).withColumns(
        {
            "piece": F.row_number().over(running_window),
            "pieces": F.count("*").over(full_window),
            "items_before": F.sum("item_count").over(running_window)
            - F.col("item_count"),
            "record_count": F.sum("item_count").over(full_window),
        }
    )
    header = F.struct(
        "entity",
        RUN_DATE,
        F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).alias(
            "ingestion_timestamp"
        ),
        "record_count",
    )
    header_fields = _strip_brackets(F.to_json(header))
    text = F.concat_ws(
        "",
        F.when(F.col("piece") == 1, F.format_string('{%s,"records":[', header_fields)),
        F.when((F.col("item_count") > 0) & (F.col("items_before") > 0), ","),
        _strip_brackets(F.col("items")),
        F.when(F.col("piece") == F.col("pieces"), "]}"),
    )
    return numbered_pages.select(
        "path", F.col("page").alias("position"), "pieces", text.alias("text")
    )


def _strip_brackets(json_text: Column) -> Column:
    return F.substr(json_text, F.lit(2), F.length(json_text) - 2)
