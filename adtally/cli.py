"""Command-line interface. Run ``python -m adtally --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adtally.model import DateStyle
from adtally.plans import (
    audits,
    drills,
    entities,
    estimates,
    exchange,
    intake,
    loads,
    maintenance,
    reconciliation,
    reporting,
    steps,
)
from adtally.scratch import scratch_space
from adtally.session import build_session
from adtally.sources.csv_export import to_delivery_rows, write_delivery_files
from adtally.sources.csv_folder import select_files, read_allow_list, read_raw_files
from adtally.sources.database import Database, export_tables, read_tables
from adtally.sources.dataset import Dataset, write_feed
from adtally.sources.warehouse import Warehouse
from adtally.streaming.files import watch_folder

JOB_MODULES = (
    loads,
    drills,
    intake,
    steps,
    entities,
    maintenance,
    audits,
    reconciliation,
    exchange,
    reporting,
    estimates,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a dataset directory, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Missing input is an error; rejected files are only reported."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except FileNotFoundError as error:
        logging.getLogger(__name__).error("not found: %s", error)
        return 1
    return 0


def _import_month(spark: SparkSession, args: argparse.Namespace) -> None:
    year, month = args.month or (None, None)
    report_df = loads.import_folder(
        spark,
        args.folder,
        args.allow_list,
        year,
        month,
        args.target,
        run_id=args.run_id,
        **_read_options(args),
    )
    report_df.orderBy("src_file").show(report_df.count(), truncate=False)


def _import_file(spark: SparkSession, args: argparse.Namespace) -> None:
    loads.import_file(
        spark, args.file, args.allow_list, args.target, **_read_options(args)
    ).show(truncate=False)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    query = watch_folder(
        spark,
        args.folder,
        args.allow_list,
        args.target,
        interval=args.every,
        **_read_options(args),
    )
    query.awaitTermination()


def _stage_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    with scratch_space(spark) as save:
        raw = read_raw_files(
            args.folder, select_files(spark, args.folder), save, args.skip_bom
        )
        write_feed(
            raw,
            read_allow_list(spark, args.allow_list, save),
            _date_style_from_args(args),
            args.data_dir,
        )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    write_delivery_files(
        to_delivery_rows(Dataset(spark, args.data_dir)), args.folder, args.in_parts
    )


def _to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    export_tables(Dataset(spark, args.data_dir), _database_from_args(args))


def _from_database(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.target).store(read_tables(spark, _database_from_args(args)))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = args.job(
        spark,
        args.data_dir,
        **{name: getattr(args, name) for name in _job_options(args.job)},
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _database_from_args(args: argparse.Namespace) -> Database:
    options, name_mapping = (
        json.loads(path.read_text()) if path else {}
        for path in (args.options, args.names)
    )
    return Database(args.url, options, name_mapping)


def _date_style_from_args(args: argparse.Namespace) -> DateStyle:
    return DateStyle(args.zone, args.date_format or (), args.iso_times)


def _read_options(args: argparse.Namespace) -> dict[str, object]:
    return {"dates": _date_style_from_args(args), "skip_bom": args.skip_bom}


def _parse_month(text: str) -> tuple[int, int]:
    month_start = datetime.strptime(text, "%Y-%m")
    return month_start.year, month_start.month


def _job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job's optional parameters that can be set on the command line, mapped to their defaults."""
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name: parameter.default
        for parameter in optional_params
        if parameter.name != "database"
    }


_ARGUMENTS = {
    "folder": {"help": "folder of delivery CSV files"},
    "file": {"help": "one delivery CSV file"},
    "allow_list": {"help": "CSV file of advertiser ids and names"},
    "target": {"help": "warehouse folder"},
    "data_dir": {"help": "warehouse folder, or folder of Parquet tables"},
    "url": {"help": "JDBC URL"},
    "--month": {
        "type": _parse_month,
        "metavar": "YYYY-MM",
        "help": "default: every dated file",
    },
    "--zone": {
        "default": "UTC",
        "help": "time zone of the dates in the files (default: UTC)",
    },
    "--date-format": {
        "action": "append",
        "metavar": "PATTERN",
        "help": "a further date form, such as 'MMM d, yyyy'",
    },
    "--iso-times": {
        "action": "store_true",
        "help": "also accept yyyy-MM-ddTHH:mm:ss, with or without an offset",
    },
    "--skip-bom": {
        "action": "store_true",
        "help": "ignore a byte order mark before a file's header",
    },
    "--in-parts": {
        "action": "store_true",
        "help": "write each day as a folder of parts, for very large days",
    },
    "--run-id": {"help": "give the same id again to resume an interrupted run"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "such as '5 minutes'; default: stop once caught up",
    },
    "--options": {
        "type": Path,
        "metavar": "FILE",
        "help": "JSON object of JDBC options, such as user and password",
    },
    "--names": {
        "type": Path,
        "metavar": "FILE",
        "help": "JSON object of the database's own table and column names",
    },
    "--output": {
        "metavar": "PATH",
        "help": "write the result as Parquet instead of showing its first rows",
    },
}
_READ_FLAGS = ("--zone", "--date-format", "--iso-times", "--skip-bom")

_COMMANDS = {
    "import": (
        _import_month,
        "load a folder's files",
        ["folder", "allow_list", "target", "--month", *_READ_FLAGS, "--run-id"],
    ),
    "import-file": (
        _import_file,
        "load or reload one file",
        ["file", "allow_list", "target", *_READ_FLAGS],
    ),
    "watch": (
        _watch,
        "load files as they land",
        ["folder", "allow_list", "target", *_READ_FLAGS, "--every"],
    ),
    "stage-feed": (
        _stage_feed,
        "store a folder's files as tables for the audits",
        ["folder", "allow_list", "data_dir", *_READ_FLAGS],
    ),
    "export": (
        _export,
        "write the creative facts as daily CSV files",
        ["data_dir", "folder", "--in-parts"],
    ),
    "to-database": (
        _to_database,
        "export the six tables",
        ["data_dir", "url", "--options", "--names"],
    ),
    "from-database": (
        _from_database,
        "take over the six tables of a database",
        ["url", "target", "--options", "--names"],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adtally",
        description="Load, roll up and reconcile daily ad-delivery files.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, help_text, arguments) in _COMMANDS.items():
        _add_arguments(
            subparsers.add_parser(name, help=help_text), arguments, command=command
        )

    job_parsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in get_jobs().items():
        job_parser = job_parsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        _add_arguments(job_parser, ["data_dir", "--output"], command=_run_job, job=job)
        for option, default in _job_options(job).items():
            arg_type = {int: int, date: date.fromisoformat}.get(type(default), str)
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=arg_type,
                default=default,
                help="default: %(default)s",
            )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, arguments: Sequence[str], **defaults: object
) -> None:
    for argument in arguments:
        parser.add_argument(argument, **_ARGUMENTS[argument])
    parser.set_defaults(**defaults)
