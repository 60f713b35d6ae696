"""Command-line interface: ``python -m pactsync <command>``. Does not modify cluster settings."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict

from pyspark.sql import SparkSession

from pactsync.columns import STANDARD_LAYOUT, VALUE_COLUMNS, Layout
from pactsync.jobs import find_jobs
from pactsync.plans.database import refresh_database
from pactsync.plans.journal import refresh_with_journal
from pactsync.plans.refresh import apply_updates
from pactsync.plans.updates import reduce_download
from pactsync.sinks.snapshots import SnapshotTable, write_snapshot
from pactsync.sources.database import Database
from pactsync.sources.download import DEFAULT_REPORT, FOLDER_ENV_VAR
from pactsync.sources.report_files import DELIMITER, ENCODING
from pactsync.workspace import temporary_stages

log = logging.getLogger(__name__)

# Holds JDBC properties as a JSON object, which keeps the password off the command line.
JDBC_PROPERTIES_ENV_VAR = "PACTSYNC_JDBC_PROPERTIES"


def main(argv: Sequence[str] | None = None) -> None:
    """Start a Spark session and run one command. Errors cause a non-zero exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pactsync").setLevel(logging.INFO)
    with SparkSession.builder.appName(
        f"pactsync {options.command}"
    ).getOrCreate() as spark:
        _run_command(spark, options)


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one command in an existing session, e.g. from a scheduler or a notebook."""
    _run_command(spark, _build_parser().parse_args(argv))


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    try:
        with temporary_stages():
            options.action(spark, options)
    except Exception as error:
        log.exception("%s failed: %s", options.command, error)
        raise


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    layout = Layout(
        *(getattr(options, f"{field}_column") for field in asdict(STANDARD_LAYOUT))
    )
    read_options = {
        name: getattr(options, name) for name in ("delimiter", "encoding", "multiline")
    }
    set_columns = [options.only] if options.only else VALUE_COLUMNS
    if options.journal:
        table = SnapshotTable(spark, options.table)
        journal = SnapshotTable(spark, options.journal)
        refresh_with_journal(
            table, journal, options.report, layout, set_columns, **read_options
        )
        return
    updates = reduce_download(spark, options.report, layout, **read_options)
    if options.jdbc_url:
        database = Database(
            options.jdbc_url, json.loads(os.environ.get(JDBC_PROPERTIES_ENV_VAR, "{}"))
        )
        refresh_database(updates, database, options.table, options.row_id, set_columns)
    else:
        apply_updates(SnapshotTable(spark, options.table), updates, set_columns)


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    table = SnapshotTable(spark, options.table)
    if table.version:
        raise FileExistsError(f"There already is a table at {table.path}")
    table.adopt(options.parquet)


def _print_history(spark: SparkSession, options: argparse.Namespace) -> None:
    table = SnapshotTable(spark, options.table)
    for version in range(1, table.version + 1):
        with suppress(FileNotFoundError):
            print(json.dumps({"version": version, **table.snapshot(version).notes}))


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    SnapshotTable(spark, options.table).restore(options.version)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, options.data_dir, output_dir=options.output_dir)
    else:
        result_df = job(spark, options.data_dir)
    if options.table:
        write_snapshot(result_df, options.table)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pactsync")
    subparsers = parser.add_subparsers(dest="command", required=True)

    refresh = subparsers.add_parser(
        "refresh", help="apply a delimited report to the contract table"
    )
    refresh.set_defaults(action=_refresh)
    refresh.add_argument(
        "report", nargs="?", help=f"default: ${FOLDER_ENV_VAR}/{DEFAULT_REPORT}"
    )
    refresh.add_argument(
        "--table", required=True, help="its folder, or its name in the database"
    )
    mode_group = refresh.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--journal", help="the folder of a table of all runs, failed ones too"
    )
    mode_group.add_argument(
        "--jdbc-url", help=f"properties are taken from ${JDBC_PROPERTIES_ENV_VAR}"
    )
    refresh.add_argument(
        "--row-id", help="a unique integer column of the database table"
    )
    refresh.add_argument(
        "--only", choices=VALUE_COLUMNS, help="leave the other column alone"
    )
    refresh.add_argument("--delimiter", default=DELIMITER)
    refresh.add_argument("--encoding", default=ENCODING)
    refresh.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="allow line breaks in fields; a large file is read faster without",
    )
    for field, name in asdict(STANDARD_LAYOUT).items():
        refresh.add_argument(
            f"--{field}-column", default=name, type=str.lower, metavar=name
        )

    adopt = subparsers.add_parser(
        "adopt", help="start a versioned table from existing Parquet data"
    )
    adopt.set_defaults(action=_adopt)
    adopt.add_argument("parquet")
    adopt.add_argument("--table", required=True)

    history = subparsers.add_parser(
        "history", help="list a table's versions with their run counts"
    )
    history.set_defaults(action=_print_history)
    history.add_argument("--table", required=True)

    restore = subparsers.add_parser(
        "restore", help="make an earlier version current again"
    )
    restore.set_defaults(action=_restore)
    restore.add_argument("version", type=int)
    restore.add_argument("--table", required=True)

    summaries = {name: job.__doc__.splitlines()[0] for name, job in find_jobs().items()}
    job = subparsers.add_parser(
        "job",
        help="run any job on the tables of a data folder",
        epilog="\n".join(
            f"{name}\n    {summary}" for name, summary in summaries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.set_defaults(action=_run_job)
    job.add_argument(
        "job", choices=summaries, metavar="job", help="one of those listed below"
    )
    job.add_argument("data_dir")
    job.add_argument(
        "--output-dir", help="where the job keeps its tables from run to run"
    )
    job.add_argument(
        "--table", help="publish the result in this folder instead of showing it"
    )
    return parser
