"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from waybill.catalog import JOBS, MAINTENANCE_JOBS
from waybill.plans.journal import RunActiveError
from waybill.plans.outcome import StepFailedError, log
from waybill.session import session_builder

_DATE_ARG_KWARGS = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

_COMMANDS = JOBS | MAINTENANCE_JOBS

_OPTIONS = {
    "data_dir": {"help": "the folder of input tables"},
    "warehouse_dir": {"help": "the warehouse"},
    "history_dir": {
        "help": "the data folder whose staged rows the warehouse started with"
    },
    "processed_dir": {
        "help": "the folder of the datasets; by default the warehouse's own"
    },
    "reports": {"nargs": "+", "help": "the reports to write; by default all"},
    "run_date": {**_DATE_ARG_KWARGS, "help": "the run date to withdraw"},
    "output_dir": {
        "help": "the warehouse to write to; by default a new one in the shared folder"
    },
    "raw_folder": {
        "help": "a folder of envelopes to read instead of the table raw_files"
    },
    "dates": {
        **_DATE_ARG_KWARGS,
        "nargs": "+",
        "help": "the run dates; by default all",
    },
    "entities": {"nargs": "+", "help": "the entities to extract; by default all"},
    "datasets": {"nargs": "+", "help": "the datasets to load; by default all"},
    "first": {**_DATE_ARG_KWARGS, "help": "the first run date"},
    "last": {**_DATE_ARG_KWARGS, "help": "the last run date"},
    "first_day": {
        **_DATE_ARG_KWARGS,
        "help": "the first day to predict; earlier days are learned from",
    },
    "max_days": {
        "type": lambda days: None if days == "all" else int(days),
        "help": "the most days in the calendar, or 'all'",
    },
    "strict": {
        "action": "store_true",
        "help": "finish, but exit with status 1 if a part failed",
    },
    "take_over": {
        "action": "store_true",
        "help": "ignore the lock of a run that was killed",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waybill", description="Run a delivery data job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in _COMMANDS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _, dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_param.name, **_OPTIONS[dir_param.name])
        subparser.add_argument(
            "--save", help="a new folder for the result; by default it is shown"
        )
        for param in option_params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                required=param.default is param.empty,
                **_OPTIONS[param.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = _COMMANDS[job_name](
            session_builder(f"waybill {job_name}").getOrCreate(), **options
        )
    except (StepFailedError, RunActiveError) as error:
        log.error("%s did not succeed: %s", job_name, error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=False)
    return 0
