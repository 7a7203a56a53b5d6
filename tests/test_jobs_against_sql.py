"""Compare each job that has a reference SQL query with it on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from tests.builders import write_input_tables
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import EdgeCaseTables
from waybill.catalog import JOBS
from waybill.operators.ordered import HOT_GROUP_SETTING

SQL_BY_JOB = {
    name: statement
    for package in ("plans", "reports", "audits", "analytics", "streaming")
    for name in JOBS
    if (
        statement := getattr(
            import_module(f"waybill.{package}.duckdb_sql"), name.upper(), None
        )
    )
}

# Run the edge-case tables through the large-input code paths, in a time zone far from UTC.
SPARK_CONF_BY_DATASET = {
    "sample": {},
    "empty": {},
    "odd": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
        HOT_GROUP_SETTING: "20",
    },
}


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(sample_data / "sf0.001"),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty")),
        "odd": write_input_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseTables(seed=1).all()
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a job on a few rows leaves cores idle."""

    def run_job(job: str, dataset: str) -> pa.Table:
        session = spark.newSession()
        for name, value in SPARK_CONF_BY_DATASET[dataset].items():
            session.conf.set(name, value)
        return JOBS[job](session, folders[dataset]).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(case["job"], case["tables"]) for case in selected]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(results, folders, job, tables):
    expected = run_sql(SQL_BY_JOB[job], folders[tables])
    assert_same_table(results[job, tables].result(), expected)
    assert (
        expected.num_rows or tables != "odd"
    ), "the odd tables should give every job some work"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", [name for name in JOBS if name not in SQL_BY_JOB])
def test_job_without_reference_sql_returns_fixed_row_count_on_empty_input(
    results, job, tables
):
    expected_counts = {"audit_stored_models": 13, "daily_run_report": 13 + 34}
    assert results[job, tables].result().num_rows == expected_counts.get(job, 0)
