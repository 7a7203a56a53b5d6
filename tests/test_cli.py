from tests.builders import (
    DAY_1,
    DAY_2,
    row_multiset,
    write_input_tables,
    delivery,
    received,
    collect_row_counts,
    make_run_records,
)
from waybill.catalog import JOBS
from waybill.cli import build_parser, main


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_job_accepts_options_and_saves_result(spark, tmp_path):
    runs = {
        DAY_1: make_run_records(delivery("a")),
        DAY_2: make_run_records(delivery("b")),
    }
    input_dir = write_input_tables(tmp_path, **received(runs))
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "transform_deliveries",
                input_dir,
                "--dates",
                str(DAY_2),
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert collect_row_counts(
        spark.read.parquet(output_path), "delivery_id"
    ) == row_multiset(("b",))


def test_failed_checks_exit_nonzero_only_in_strict_mode(warehouse, tmp_path, capsys):
    input_dir = write_input_tables(
        tmp_path, staged_deliveries=[delivery("a", distance_km=-1.0)]
    )
    assert (
        main(["run_data_checks", input_dir, "--strict", "--output-dir", warehouse.root])
        == 1
    )
    assert warehouse.audit("data_checks").read().count() == 34
    assert main(["run_data_checks", input_dir]) == 0
    assert "FAIL" in capsys.readouterr().out
