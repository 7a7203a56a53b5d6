"""Tests for raw zone extraction and envelope validation. The corrupt files are synthetic."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    row_multiset,
    write_input_tables,
    delivery,
    make_envelope,
    envelope_path,
    envelopes,
    make_source_pages,
    landed,
    pages,
    collect_row_counts,
    make_run_records,
)
from waybill.functions.json_text import field_text
from waybill.plans import gate, jobs
from waybill.plans.extract import extract
from waybill.plans.outcome import StepFailedError
from waybill.schemas import DRIVERS
from waybill.sources.inputs import INPUT_SCHEMAS
from waybill.sources.named_files import with_bodies
from waybill.sources.raw_zone import read_landings
from waybill.sources.table import Table

parametrize_readers = pytest.mark.parametrize(
    "by_listing", [True, False], ids=["listed", "known"]
)


@pytest.fixture
def land(spark, warehouse):
    def run_extract(responses, **options):
        pages_df = spark.createDataFrame(
            make_source_pages(responses), INPUT_SCHEMAS["source_pages"]
        )
        return extract(
            pages_df, warehouse.raw_zone, warehouse.audit("extractions"), **options
        )

    return run_extract


def documents(warehouse) -> dict[str, dict]:
    root = Path(warehouse.raw_zone)
    files = [file for file in root.rglob("*") if file.is_file()]
    return {
        str(file.relative_to(root)): json.loads(file.read_bytes()) for file in files
    }


def get_validation_report(warehouse, by_listing=True):
    if by_listing:
        file_results = gate.validate_files(
            read_landings(warehouse.spark, warehouse.raw_zone)
        )
    else:
        file_results = gate.validate_extracted_files(
            warehouse.audit("extractions").read(), warehouse.raw_zone
        )
    return gate.validate(file_results, warehouse.audit("gate")).report


def test_envelope_preserves_items_in_page_order(land, warehouse):
    items = [
        {"id": 'é"]😀', "n": 10**25},
        {"deep": [{"x": None}], "n": 0.1},
        {},
        {},
        "text",
        None,
    ]
    assert land(
        pages("north", DAY_1, {"drivers": items})[::-1], entities=["drivers"]
    ).passed
    (document,) = documents(warehouse).values()
    ingested_at = dt.datetime.fromisoformat(document.pop("ingestion_timestamp"))
    assert ingested_at.utcoffset() == dt.timedelta(0)
    assert document == json.loads(make_envelope("drivers", DAY_1, items))


def test_failed_extraction_writes_nothing_and_does_not_block_others(land, warehouse):
    responses = pages(
        "north", DAY_1, {"drivers": [{}] * 6, "vehicles": [{}], "locations": []}
    )
    responses[1]["http_status"] = 503
    responses[3]["body"] = responses[3]["body"][:-1]
    outcome = land(responses, entities=["drivers", "vehicles", "locations"])
    assert collect_row_counts(
        outcome.report, "entity", "status", "record_count"
    ) == row_multiset(
        ("drivers", "MISSING_PAGE", None),
        ("vehicles", "BAD_PAGE", None),
        ("locations", "SUCCESS", 0),
    )
    assert list(documents(warehouse)) == [envelope_path("north", DAY_1, "locations")]
    with pytest.raises(StepFailedError):
        outcome.raise_on_failure()


def test_rerun_overwrites_only_selected_envelopes(land, warehouse):
    def make_responses(item):
        run_records = {"drivers": [item], "vehicles": [item]}
        return pages("north", DAY_1, run_records) + pages("north", DAY_2, run_records)

    land(make_responses("old"))
    land(make_responses("new"), dates=[DAY_2], entities=["drivers"])
    records = {
        path: document["records"] for path, document in documents(warehouse).items()
    }
    assert records.pop(envelope_path("north", DAY_2, "drivers")) == ["new"]
    assert list(records.values()) == [["old"]] * 3


@parametrize_readers
def test_depot_id_cannot_cause_path_traversal(land, warehouse, by_listing):
    depots = ["..", "../up", "/root", "", "_hidden", "hex-41", "a b", "_escaped"]
    land([page for depot in depots for page in pages(depot, DAY_1, {"drivers": [{}]})])
    assert len(documents(warehouse)) == len(depots)
    report_df = get_validation_report(warehouse, by_listing)
    assert collect_row_counts(
        report_df.filter("code = 'PASS'"), "depot_id"
    ) == row_multiset(*zip(depots))


def test_reported_files_contain_all_items_verbatim(land, warehouse):
    numbers = "0.12345678901234567890, 1e400 ,-0"
    responses = pages("Köln 1", DAY_1, {"drivers": list(range(1001))}, size=1)
    responses += pages("a/b", DAY_1, {"drivers": ["numbers"]})
    responses[-1]["body"] = responses[-1]["body"].replace('"numbers"', numbers)
    report_rows = land(responses, entities=["drivers"]).report.collect()
    bodies = {
        row.depot_id: Path(warehouse.raw_zone, row.path).read_text()
        for row in report_rows
    }
    assert json.loads(bodies["Köln 1"])["records"] == list(range(1001))
    assert bodies["a/b"].endswith(f'"records":[{numbers}]}}')
    assert envelope_path("Köln 1", DAY_1, "drivers") in documents(warehouse)


def test_file_bodies_stay_aligned_with_rows_across_batches(frame, tmp_path):
    sizes = {"a": 10, "b": 17 * 2**20, "c": 0, "absent": None, "d": 5}
    for name, size in sizes.items():
        if size is not None:
            (tmp_path / name).write_text(name * size)
    files_df = with_bodies(frame("path string", *zip(sizes)).coalesce(1), str(tmp_path))
    assert collect_row_counts(
        files_df.selectExpr("path", "length(body)")
    ) == row_multiset(*sizes.items())


def test_envelope_modified_after_extraction_fails_validation(land, warehouse):
    land(pages("north", DAY_1, {"drivers": [1, 2], "vehicles": [3], "locations": []}))
    file = Path(warehouse.raw_zone, envelope_path("north", DAY_1, "drivers"))
    file.write_text(file.read_text().replace("[1, 2]", "[2, 1]"))
    report_df = get_validation_report(warehouse, by_listing=False).filter(
        "code != 'MISSING'"
    )
    assert collect_row_counts(
        report_df, "entity", "code", "actual_count"
    ) == row_multiset(
        ("drivers", "ALTERED", None), ("vehicles", "PASS", 1), ("locations", "EMPTY", 0)
    )


def test_folder_and_table_sources_return_same_rows(spark, tmp_path):
    depots = ["_east", ".west", "hex-41", "Köln 1"]
    run_records = make_run_records(delivery("a"))
    files = {
        envelope_path(depot, DAY_1, entity): make_envelope(
            entity, DAY_1, records, parts=3
        )
        for depot in depots
        for entity, records in run_records.items()
    }
    for path, text in files.items():
        (tmp_path / "raw" / path).parent.mkdir(parents=True)
        (tmp_path / "raw" / path).write_text(text)
    folder = write_input_tables(tmp_path, raw_files=landed(files))
    folder_df = jobs.transform_raw_zone(spark, folder, raw_folder=str(tmp_path / "raw"))
    assert collect_row_counts(folder_df, "depot_id") == row_multiset(*zip(depots))
    assert collect_row_counts(folder_df) == collect_row_counts(
        jobs.transform_raw_zone(spark, folder)
    )


def test_run_that_fails_revalidation_is_not_returned(spark, warehouse, tmp_path):
    valid_files = envelopes("north", DAY_1, make_run_records(delivery("a")))
    valid_files |= envelopes("south", DAY_1, make_run_records(delivery("b")))
    corrupt_files = {envelope_path("south", DAY_1, "drivers"): "{"}
    for i, files in enumerate(
        [landed(valid_files), landed(valid_files, corrupt_files)]
    ):
        folder = write_input_tables(tmp_path / str(i), raw_files=files)
        result_df = jobs.transform_raw_zone(spark, folder, warehouse.root)
    assert collect_row_counts(result_df, "delivery_id") == row_multiset(("a",))
    stored_df = spark.read.parquet(f"{warehouse.root}/processed/fact_delivery")
    assert collect_row_counts(stored_df, "delivery_id") == row_multiset(("a",), ("b",))


@pytest.mark.parametrize("source", ["table", "folder"])
def test_validation_reports_first_failed_rule(spark, tmp_path, source):
    def make_body(**overrides):
        return make_envelope("drivers", DAY_1, [{}, {}], **overrides)

    cases = [
        (make_body(), "PASS", 2),
        (make_body(record_count=2.0), "PASS", 2),
        ("", "BAD_JSON", None),
        (make_body()[:-1], "BAD_JSON", None),
        (make_body() + "]", "BAD_JSON", None),
        (f"[{make_body()}]", "NOT_OBJECT", None),
        (make_body(entity="Drivers", extraction_date=None), "ENTITY_MISMATCH", None),
        (make_body(extraction_date=DAY_2, records=None), "DATE_MISMATCH", None),
        (make_body(records={}), "RECORDS_NOT_LIST", None),
        (make_body(records=[]), "EMPTY", 0),
        (make_body(record_count="2"), "COUNT_MISMATCH", 2),
    ]
    cases_by_depot = {f"depot {i}+é%": case for i, case in enumerate(cases)}
    files = {
        envelope_path(depot, DAY_1, "drivers"): case[0]
        for depot, case in cases_by_depot.items()
    }
    files |= envelopes("other day", DAY_2, make_run_records(delivery("a")))
    files["stray/raw/drivers/2026-02-01/drivers.json.tmp"] = make_body()
    for path, text in files.items():
        (tmp_path / "raw zone" / path).parent.mkdir(parents=True)
        (tmp_path / "raw zone" / path).write_text(text)

    report_df = jobs.validate_raw_zone(
        spark,
        write_input_tables(tmp_path, raw_files=landed(files)),
        dates=[DAY_1],
        raw_folder=str(tmp_path / "raw zone") if source == "folder" else None,
    )
    results = collect_row_counts(
        report_df.filter("entity = 'drivers'"), "depot_id", "code", "actual_count"
    )
    assert results == row_multiset(
        *((depot, *case[1:]) for depot, case in cases_by_depot.items())
    )
    assert collect_row_counts(report_df.filter("entity != 'drivers'"), "code") == {
        ("MISSING",): 4 * len(cases)
    }
    assert report_df.filter("run_passed").isEmpty()


def test_validation_fails_when_no_files_are_found(spark, tmp_path):
    files = landed(envelopes("north", DAY_1, make_run_records(delivery("a"))))
    folder = write_input_tables(tmp_path, raw_files=files)
    assert (
        jobs.validate_raw_zone(spark, folder, dates=[DAY_1], strict=True).count() == 5
    )
    with pytest.raises(StepFailedError):
        jobs.validate_raw_zone(spark, folder, dates=[DAY_1, DAY_2], strict=True)
    with pytest.raises(FileNotFoundError):
        jobs.validate_raw_zone(spark, folder, raw_folder=str(tmp_path / "mistyped"))


def test_validation_handles_pathological_files(warehouse):
    bodies = {
        "binary": bytes(range(256)),
        "bottomless": b'{"records":' + b"[" * 100_000,
        "wide-characters": make_envelope("drivers", DAY_1, [{}]).encode("utf-16"),
        "two-documents": b'{}],"closed":true,"values":[{}',
        "sound": make_envelope("drivers", DAY_1, [{"note": "x" * 3_000_000}]).encode(),
    }
    for depot, body in bodies.items():
        file = Path(warehouse.raw_zone, envelope_path(depot, DAY_1, "drivers"))
        file.parent.mkdir(parents=True)
        file.write_bytes(body)
    report_df = get_validation_report(warehouse)
    codes = dict(
        report_df.filter("entity = 'drivers'").select("depot_id", "code").collect()
    )
    assert codes == dict.fromkeys(bodies, "BAD_JSON") | {"sound": "PASS"}


def test_last_value_is_used_when_field_names_differ_only_by_case(spark, tmp_path):
    records = [
        {"NAME": "first", "Driver_ID": "a", "name": "last", "other": 1},
        {"hire_date": "?"},
    ]
    files = landed(envelopes("north", DAY_1, {"drivers": records}))
    loaded_df = jobs.typed_load_by_name(
        spark, write_input_tables(tmp_path, raw_files=files)
    )
    assert collect_row_counts(
        loaded_df, "record_no", "driver_id", "name", "hire_date"
    ) == row_multiset((1, "a", "last", None), (2, None, None, None))


def test_transform_matches_dimension_attributes_case_insensitively(
    spark, warehouse, tmp_path
):
    run_records = make_run_records(delivery("a")) | {
        "drivers": [{"driver_id": "ann", "HIRE_DATE": "2026-02-01"}]
    }
    folder = write_input_tables(
        tmp_path, raw_files=landed(envelopes("north", DAY_2, run_records))
    )
    assert jobs.transform_raw_zone(spark, folder, warehouse.root).count() == 1
    assert collect_row_counts(
        warehouse.processed(DRIVERS).read(), "hire_date"
    ) == row_multiset((DAY_1,))


def test_extract_limits_arrow_batch_size(spark, warehouse, monkeypatch):
    def check_batch_size(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 3 * 2**20:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return texts

    size_check_udf = F.arrow_udf(check_batch_size, "string")
    monkeypatch.setattr(
        "waybill.plans.extract.field_text",
        lambda text, field: field_text(size_check_udf(text), field),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    source_pages = make_source_pages(
        pages("north", DAY_1, {"drivers": ["x" * 100_000] * 400}, size=1)
    )
    pages_df = session.createDataFrame(
        source_pages, INPUT_SCHEMAS["source_pages"]
    ).coalesce(1)
    report_table = Table(session, f"{warehouse.root}/report")
    outcome = extract(pages_df, warehouse.raw_zone, report_table, entities=["drivers"])
    assert outcome.counts == {"envelopes": 1, "records": 400}
