"""Test each audit job on a few hand-written rows. The malformed records are synthetic."""

import datetime as dt

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    row_multiset,
    write_input_tables,
    delivery,
    envelope_path,
    envelopes,
    make_event,
    make_source_pages,
    landed,
    pages,
    received,
    collect_row_counts,
    make_run_records,
)
from waybill.audits import jobs
from waybill.plans.jobs import fact_delivery_event, typed_load_by_name
from waybill.streaming.jobs import stream_raw_zone_gate


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *options, **tables: job(
        spark, write_input_tables(tmp_path, **tables), *options
    )


def driver(driver_id, region="N"):
    return {"driver_id": driver_id, "region": region}


def test_page_fetch_audit_counts_recovered_lost_and_refetched_pages(run):
    first, second, third = pages("north", DAY_1, {"drivers": [{}] * 6})
    failed = [first | {"http_status": None}, second | {"http_status": 503}]
    responses = [*failed, first, first, third, third | {"http_status": 502}]
    audit_df = run(jobs.page_fetch_audit, source_pages=make_source_pages(responses))
    assert collect_row_counts(audit_df) == row_multiset(
        (DAY_1, "drivers", 6, 3, 3, 1, 1, 1, 1)
    )


def test_completeness_compares_landed_count_with_first_page_total(run):
    def make_pages_with_totals(entity, item_count, *totals):
        responses = pages("north", DAY_1, {entity: [{}] * item_count})
        return [
            page
            | {"body": f'{{"total_items": {total}, "page_size": 3, {page["body"][1:]}'}
            for page, total in zip(responses, totals)
        ]

    responses = make_pages_with_totals("drivers", 3, 5, 4) + make_pages_with_totals(
        "vehicles", 2, 1
    )
    responses += make_pages_with_totals("locations", 0, 0) + make_pages_with_totals(
        "deliveries", 1, 1.0
    )
    responses += make_pages_with_totals("delivery_events", 3, 3)
    audit_df = run(
        jobs.extraction_completeness, source_pages=make_source_pages(responses)
    )
    assert collect_row_counts(
        audit_df.drop("depot_id", "extraction_date")
    ) == row_multiset(
        ("drivers", 2, 3, 5, 2, "SHORT", 1, True),
        ("vehicles", 1, 2, 1, -1, "EXCESS", 0, False),
        ("locations", 1, 0, 0, 0, "COMPLETE", 0, False),
        ("deliveries", 1, 1, None, None, "UNDECLARED", 0, False),
    )


def test_malformed_envelope_does_not_fall_back_to_older_file(run):
    old_files = envelopes("north", DAY_1, {"delivery_events": [make_event("old", "a")]})
    valid_files = envelopes(
        "south", DAY_1, {"delivery_events": [make_event("e", "a"), {"other": 1}]}
    )
    events_df = run(
        jobs.read_event_envelopes,
        raw_files=landed(old_files, dict.fromkeys(old_files, "{"), valid_files),
    )
    assert collect_row_counts(
        events_df, "file_id", "record_no", "event_id"
    ) == row_multiset((2, 1, "e"), (2, 2, None))


def test_landing_diff_matches_records_one_to_one(run):
    first = envelopes("north", DAY_1, {"drivers": [{"a": 1, "b": 2}] * 3})
    last = envelopes(
        "north", DAY_1, {"drivers": [{"b": 2, "a": 1}, {"a": 1, "b": None}]}
    )
    diff_df = run(jobs.rerun_landing_diff, raw_files=landed(first, last))
    assert collect_row_counts(diff_df.drop("path")) == row_multiset(
        ("DIFFERENT", 3, 2, 2, 1)
    )


def test_schema_drift_counts_field_name_variants_and_types_in_latest_files(run):
    old_files = envelopes("north", DAY_1, {"drivers": [{"gone": 1}]})
    records = [{"name": "x"}, {"name": "y"}, {"name": None, "NAME": []}, 7]
    files = landed(old_files, envelopes("north", DAY_1, {"drivers": records}))
    drift_df = run(jobs.raw_schema_drift, raw_files=files)
    assert collect_row_counts(
        drift_df, "field_name", "json_type", "record_count", "is_declared"
    ) == row_multiset(
        ("name", "string", 2, True),
        ("name", "null", 1, True),
        ("NAME", "array", 1, False),
    )


def test_quarantine_lists_all_rejection_reasons_for_latest_version(run):
    records = [delivery("mended", driver_id="?"), delivery("mended")]
    records += [delivery(None, vehicle_id=None, delivery_location_id="SHOP")]
    quarantined_df = run(
        jobs.quarantine_deliveries, **received({DAY_1: make_run_records(*records)})
    )
    reasons = "NULL_KEY,UNKNOWN_VEHICLE,UNKNOWN_DROPOFF"
    assert collect_row_counts(quarantined_df) == row_multiset(
        (2, DAY_1, None, "NULL_KEY", reasons)
    )


def test_reconciliation_accounts_for_every_received_row(run):
    records = [*[delivery("a")] * 3, delivery(None), delivery("b", driver_id="?")]
    reconciliation_df = run(
        jobs.run_row_reconciliation, **received({DAY_1: make_run_records(*records)})
    )
    assert collect_row_counts(
        reconciliation_df.filter("entity in ('deliveries', 'locations')")
    ) == row_multiset(
        ("deliveries", DAY_1, 5, 1, 2, 1, 1), ("locations", DAY_1, 2, 0, 0, 0, 2)
    )


def test_merge_key_conflicts_are_distinguished_from_exact_duplicates(run):
    day_1_drivers = [
        driver("a"),
        driver("a"),
        driver("b"),
        driver("b", "S"),
        driver(None),
        driver("c"),
    ]
    tables = received(
        {DAY_1: {"drivers": day_1_drivers}, DAY_2: {"drivers": [driver("c")]}}
    )
    assert collect_row_counts(
        run(jobs.merge_key_conflicts, **tables).drop("entity")
    ) == row_multiset(
        (DAY_1, "a", "REPEAT", 2, 1),
        (DAY_1, "b", "CONFLICT", 2, 2),
        (DAY_1, None, "NULL_KEY", 1, 1),
    )


def test_parse_loss_profile_counts_null_blank_parsed_and_unparseable_values(run):
    records = [
        delivery("a", distance_km=text) for text in (None, " ", "-1.5", "7 km", "12,5")
    ]
    profile_df = run(
        jobs.parse_loss_profile, **received({DAY_1: {"deliveries": records}})
    )
    assert collect_row_counts(
        profile_df.filter("column_name = 'distance_km'")
    ) == row_multiset((DAY_1, "distance_km", 5, 1, 1, 1, 2, "12,5"))


def test_late_arrival_lag_uses_first_arrival(run):
    later = [delivery("a"), delivery("b"), delivery("c", scheduled_pickup_time="n/a")]
    tables = received(
        {DAY_1: {"deliveries": [delivery("a")]}, DAY_3: {"deliveries": later}}
    )
    assert collect_row_counts(
        run(jobs.late_arrival_profile, **tables).drop("entity")
    ) == row_multiset((0, 1, 0.5), (2, 1, 1.0), (None, 1, None))


def test_volume_monitor_flags_days_without_any_data_as_missing(run):
    end_date = dt.date(2026, 2, 4)
    tables = received(dict.fromkeys([DAY_1, DAY_3], make_run_records(delivery("a"))))
    missing_df = run(jobs.feed_volume_monitor, end_date, **tables).filter(
        "verdict = 'MISSING'"
    )
    assert collect_row_counts(missing_df, "extraction_date") == {
        (DAY_2,): 5,
        (end_date,): 5,
    }


def test_empty_or_invalid_batch_is_rejected(run):
    runs = {
        DAY_1: make_run_records(
            delivery("a", delivery_status=" failed ", distance_km=None)
        ),
        DAY_2: make_run_records(
            delivery("a", delivery_status="LOST", delivery_attempts=0)
        ),
        DAY_3: make_run_records(delivery("a", driver_id="?")),
    }
    assert collect_row_counts(
        run(jobs.batch_acceptance_checks, **received(runs))
    ) == row_multiset(
        (DAY_1, 1, 0, 0, 0, 0, True),
        (DAY_2, 1, 1, 0, 1, 0, False),
        (DAY_3, 0, 0, 0, 0, 0, False),
    )


def test_failing_records_are_stored_once_per_rule(run, warehouse):
    duplicates = [delivery("a", driver_id="bob", vehicle_id=None)] * 2
    staged_tables = {
        "staged_deliveries": duplicates,
        "staged_events": [make_event("e", "z")],
    }
    run(
        jobs.check_failing_rows,
        warehouse.root,
        **received({DAY_1: make_run_records()}),
        **staged_tables,
    )
    assert collect_row_counts(
        warehouse.audit("failing_records").read()
    ) == row_multiset(
        ("duplicate_delivery", "a", None, 2),
        ("unknown_driver", "a", "bob", 2),
        ("unknown_delivery", "e", "z", 1),
    )


def test_stored_change_feed_lists_changed_columns(run, warehouse):
    changed = delivery("a", distance_km=1, delivery_status="FAILED")
    tables = received(
        {
            DAY_1: make_run_records(delivery("a"), delivery("b")),
            DAY_2: make_run_records(changed),
        }
    )
    run(
        jobs.merge_change_feed,
        warehouse.root,
        **tables,
        staged_deliveries=[delivery("a")],
    )
    assert collect_row_counts(
        warehouse.audit("delivery_changes").read()
    ) == row_multiset(
        (DAY_1, "a", "UNCHANGED", None, "DELIVERED", "DELIVERED"),
        (DAY_1, "b", "INSERT", None, None, "DELIVERED"),
        (DAY_2, "a", "UPDATE", "delivery_status,distance_km", "DELIVERED", "FAILED"),
    )


def test_reload_is_idempotent(run):
    tables = received(
        {
            DAY_1: make_run_records(delivery("a")),
            DAY_2: make_run_records(delivery("a"), delivery("b")),
        }
    )
    diff_df = run(jobs.reload_differences, **tables).drop("dataset")
    assert collect_row_counts(diff_df) == {(1, 1, 0, 0): 2, (2, 2, 0, 0): 3}


def test_rollback_risk_counts_only_rows_changed_by_later_runs(run):
    first = make_run_records(delivery("a"), delivery("b"), delivery("c"))
    second = make_run_records(delivery("a"), delivery("b", delivery_attempts=2))
    risk_df = run(jobs.rerun_rollback_risk, **received({DAY_1: first, DAY_2: second}))
    assert collect_row_counts(
        risk_df.filter("dataset = 'fact_delivery'").drop("dataset")
    ) == row_multiset((DAY_1, 3, 2, 1), (DAY_2, 2, 0, 0))


def test_recovers_event_received_in_later_batch_than_its_delivery(run, warehouse):
    late_events = [
        make_event("late", "a", status=" failed"),
        make_event("scan of a", "a"),
        make_event("orphan", "z"),
    ]
    tables = received(
        {
            DAY_1: make_run_records(delivery("a")),
            DAY_2: {"delivery_events": late_events},
        }
    )
    run(jobs.recover_late_events, warehouse.root, **tables)
    assert collect_row_counts(
        warehouse.audit("recovered_events").read()
    ) == row_multiset(("late", "a", at(0), "STATUS_CHANGE", "hub", "FAILED", DAY_2))


def test_recovers_delivery_whose_driver_is_in_another_snapshot(run, warehouse):
    no_drivers = make_run_records(delivery("a"), delivery("b", driver_id="nobody")) | {
        "drivers": []
    }
    run(
        jobs.recover_rejected_deliveries,
        warehouse.root,
        **received({DAY_1: make_run_records(), DAY_2: no_drivers}),
    )
    stored_df = warehouse.audit("recovered_deliveries").read()
    assert collect_row_counts(
        stored_df, "delivery_id", "extraction_date"
    ) == row_multiset(("a", DAY_2))


def test_driver_history_stores_reverted_values_as_new_version(run, warehouse):
    days = [DAY_1 + dt.timedelta(n) for n in (0, 1, 2, 5)]
    snapshots = {
        day: {"drivers": [driver("a", region)]} for day, region in zip(days, "NNSN")
    }
    run(jobs.driver_history, warehouse.root, **received(snapshots))
    stored_df = (
        warehouse.model("dim_driver_history")
        .read()
        .drop("driver_id", "name", "hire_date")
    )
    assert collect_row_counts(stored_df) == row_multiset(
        (1, "N", DAY_1, DAY_3, False),
        (2, "S", DAY_3, days[3], False),
        (3, "N", days[3], None, True),
    )


def test_member_missing_from_one_snapshot_is_removed_then_added(run):
    snapshots = [
        [driver("a"), driver("b")],
        [driver("b", "n")],
        [driver("a"), driver("b", "n")],
    ]
    tables = received(
        {
            day: {"drivers": drivers}
            for day, drivers in zip([DAY_1, DAY_2, DAY_3], snapshots)
        }
    )
    assert collect_row_counts(
        run(jobs.dimension_snapshot_changes, **tables).drop("entity")
    ) == row_multiset(
        (DAY_2, "a", DAY_1, "REMOVED"),
        (DAY_2, "b", DAY_1, "CHANGED"),
        (DAY_3, "a", DAY_2, "ADDED"),
    )


def test_event_fact_table_keeps_duplicates_and_orphans(run, warehouse):
    run(
        fact_delivery_event,
        warehouse.root,
        staged_events=[make_event("e", "unknown")] * 2,
    )
    assert collect_row_counts(
        warehouse.model("fact_delivery_event").read(), "event_id"
    ) == {("e",): 2}


def test_typed_load_casts_landed_drivers_to_schema(run, warehouse):
    files = envelopes(
        "north", DAY_1, {"drivers": [{"HIRE_DATE": "2026-02-02", "Driver_Id": "a"}]}
    )
    run(typed_load_by_name, warehouse.root, raw_files=landed(files))
    stored_df = warehouse.model("landed_drivers").read()
    assert collect_row_counts(stored_df, "driver_id", "hire_date") == row_multiset(
        ("a", DAY_2)
    )


def test_streaming_validation_separates_accepted_and_quarantined_files(run, warehouse):
    invalid_files = {envelope_path("north", DAY_1, "vehicles"): "[]", "_SUCCESS": ""}
    files = landed(envelopes("north", DAY_1, {"drivers": [{}]}), invalid_files)
    run(stream_raw_zone_gate, warehouse.root, raw_files=files)
    assert collect_row_counts(
        warehouse.live("accepted_files").read(), "code"
    ) == row_multiset(("PASS",))
    quarantined_df = warehouse.live("quarantined_files").read()
    assert collect_row_counts(quarantined_df, "code") == row_multiset(
        ("NOT_OBJECT",), ("BAD_PATH",)
    )
