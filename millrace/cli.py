"""Command-line interface. Each job is a subcommand whose options are the job function's parameters."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace import jobs
from millrace.jobs.corpus.examples import pack_examples
from millrace.jobs.flights.timeline import correct_flight_files
from millrace.jobs.loading.files import export_query, load_csv, load_delimited
from millrace.jobs.loading.orders import purge_and_report
from millrace.jobs.weather.stations import export_weather_records, pivot_yearly_tables
from millrace.jobs.weblogs import batch as weblogs
from millrace.jobs.weblogs.rollup import roll_up_minutes
from millrace.session import build_session
from millrace.sources.catalog import describe_tables
from millrace.sources.files import export
from millrace.workspace import Workspace

Job = Callable[..., DataFrame]

# Jobs that take explicit file paths and table names instead of a data directory.
PATH_JOBS = [
    weblogs.load_logs,
    weblogs.archive_and_filter,
    weblogs.summarize_users,
    weblogs.summarize_minutes,
    weblogs.summarize_outcomes,
    roll_up_minutes,
    correct_flight_files,
    export_weather_records,
    pivot_yearly_tables,
    pack_examples,
    load_csv,
    load_delimited,
    export_query,
    purge_and_report,
    describe_tables,
]

# argparse settings by parameter type. Parameters of other types, such as models, can only be passed from Python.
OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    bool | None: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat},
}


def get_data_dir_jobs() -> dict[str, Job]:
    """Return the jobs that take `(spark, data_dir)`, keyed by name."""
    packages = [
        importlib.import_module(f"{jobs.__name__}.{mod.name}")
        for mod in pkgutil.iter_modules(jobs.__path__)
    ]
    return {
        name: getattr(package, name)
        for package in packages
        for name in getattr(package, "__all__", [])
    }


def build_parser(offered: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `offered`, defaulting to all jobs in `millrace.jobs`."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run one Millrace job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in offered or [*get_data_dir_jobs().values(), *PATH_JOBS]:
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the result here as Parquet, not to the screen",
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by `args`, then write its result as Parquet or show the first rows."""
    options = dict(vars(args))
    job = options.pop("job")
    result_folder = options.pop("result")
    if options.get("out"):
        options["out"] = Workspace(spark, *options["out"])
    result = job(spark, **options)
    if result_folder:
        export(result, result_folder, "parquet")
    else:
        result.show()


def main(argv: Sequence[str] | None = None, offered: Sequence[Job] = ()) -> None:
    """Parse command-line arguments and run the selected job."""
    args = build_parser(offered).parse_args(argv)
    run(build_session(f"millrace {args.job.__name__}"), args)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "out":
        parser.add_argument(
            flag,
            nargs=2,
            metavar=("FOLDER", "DATABASE"),
            help="default: a fresh workspace",
        )
    elif parameter.annotation in OPTION_TYPES:
        has_default = parameter.default is not parameter.empty
        kwargs = (
            {"default": parameter.default, "help": "default: %(default)s"}
            if has_default
            else {"required": True}
        )
        parser.add_argument(flag, **OPTION_TYPES[parameter.annotation], **kwargs)
