"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from clickloom.jobs import JOB_GROUPS, JOBS
from clickloom.session import start_session

ARGUMENT_HELP = {
    "output_dir": "folder for the job's tables; use the same one to resume or to add to them",
    "run_date": "YYYY-MM-DD; windows end the day before it",
    "run_dates": "YYYY-MM-DD; one rebuild for each, in this order",
    "report": "name of a dashboard report",
    "order": "columns to sort by, each with :desc if falling",
    "keep_versions": "keep so many versions; older ones go if this run wrote them, or are logged",
    "split_date": "YYYY-MM-DD; the model learns from the days before it",
    "since": "YYYY-MM-DD; first day of the window",
    "host": "hostname of the live site",
    "database": "existing catalog database in which to name the reports",
    "force": "also rebuild what is already stored for this run date",
    "reports_at_once": "how many reports to build side by side",
    "months_at_once": "how many months to write side by side",
    "redo_months": "YYYYMM; finished months to write again",
    "files_per_batch": "files per batch, instead of a limit in bytes",
    "derive_durations": "take dwell times from the events, not from item_durations",
    "retention_days": "days without an event after which a user is erased",
    "fraction": "share of the users to keep",
    "seed": "decides which users are kept",
}


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    overview = "\n\n".join(
        "\n".join(
            [f"{title}:", *(f"  {job.__name__}\n      {summary(job)}" for job in jobs)]
        )
        for title, jobs in JOB_GROUPS.items()
    )
    parser = argparse.ArgumentParser(
        prog="clickloom",
        epilog=overview,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", help="new folder for the result, instead of a preview"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                option,
                help=ARGUMENT_HELP[parameter.name],
                **_get_argument_options(parameter),
            )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if parameter.name == "output_dir":
        return {"required": True, "default": argparse.SUPPRESS}
    if arg_type is bool:
        return {"action": "store_true"}
    date_defaults = {"run_date": dt.date.today(), "run_dates": [dt.date.today()]}
    return {
        "type": dt.date.fromisoformat if arg_type is dt.date else arg_type,
        "nargs": "+" if typing.get_origin(parameter.annotation) is Sequence else None,
        "default": date_defaults.get(parameter.name, parameter.default),
    }


def get_preview_sort_order(df: DataFrame) -> list[Column]:
    """Return sort keys: the first date or timestamp descending, then all columns ascending."""
    date_keys = [
        df[name].desc() for name, dtype in df.dtypes if dtype in ("date", "timestamp")
    ]
    return [*date_keys[:1], *(df[name].asc_nulls_last() for name in df.columns)]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and save or preview its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = JOBS[arguments.pop("job")]
    save_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)

    result = job(start_session(), **arguments)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.orderBy(*get_preview_sort_order(result)).show(25, truncate=60)
