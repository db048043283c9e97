"""Command-line interface. See `python -m shiftlens --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftlens.catalog import discover_queries
from shiftlens.plans import data_folder, ingest, staged_files, workbook_scans
from shiftlens.plans.change_feed import refresh_dashboard
from shiftlens.plans.daily_reports import staged_csv_to_reports
from shiftlens.plans.history import ShiftHistory
from shiftlens.plans.incremental import IncrementalIngest
from shiftlens.plans.sync import FolderSync
from shiftlens.session import build_session, build_local_session
from shiftlens.sources.loads import pin_data_dir
from shiftlens.sources.tables import read_published, read_table
from shiftlens.sources.workbooks import read_drop_folder
from shiftlens.streaming.feeds import DropFolderFeed
from shiftlens.streaming.ingest import WorkbookIngest

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show or save its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("shiftlens").setLevel(logging.INFO)
    spark = build_local_session(args.cores) if args.cores else build_session()
    result = args.job(spark, args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a folder's workbooks against the expected layout."""
    files = read_drop_folder(spark, args.input_dir)
    return workbook_scans.validate_workbooks(files, args.output_dir)


def _list_cells(spark: SparkSession, args: Arguments) -> DataFrame:
    """List every cell of a folder's workbooks."""
    return workbook_scans.scan_workbook_cells(spark, args.input_dir, args.output_dir)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage a folder's workbooks as three CSV tables."""
    return ingest.ingest_directory(spark, args.input_dir, args.output_dir)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder's workbooks into a queryable data folder."""
    return data_folder.load_drop_folder(spark, args.input_dir, args.output_dir)


def _ingest_new(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally stage workbooks that earlier runs have not processed."""
    job = IncrementalIngest(spark, args.output_dir)
    job.run(args.input_dir)
    return job.log()


def _sync(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring staged tables in line with a folder whose workbooks also change or go."""
    job = FolderSync(spark, args.output_dir)
    return job.measure(job.run(args.input_dir))


def _append_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append new workbooks to a data folder, optionally backfilling staged CSV history first."""
    folder = data_folder.GrowingDataFolder(spark, args.output_dir)
    if args.history:
        folder.load_history(args.history)
    folder.load_workbooks(args.input_dir)
    return folder.log()


def _versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a data folder's versions; query any of them as DATA_DIR@v<version>."""
    return data_folder.GrowingDataFolder(spark, args.data_dir).versions()


def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a Parquet table published by a job."""
    return read_published(spark, args.output_dir, args.table, args.release)


def _publish_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish all recurring reports from staged CSV files."""
    return staged_csv_to_reports(spark, args.input_dir, args.output_dir)


def _coverage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the export and the coverage report from a folder's workbooks."""
    return ingest.workbooks_to_coverage(
        spark, args.input_dir, args.output_dir, resume=args.resume
    )


def _enrich_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Enrich the shifts in staged CSV files."""
    return staged_files.enrich_staged_csv(spark, args.input_dir, args.output_dir).shifts


def _coverage_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the coverage report from staged CSV files."""
    return staged_files.staged_csv_to_coverage(spark, args.input_dir, args.output_dir)


def _index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Index a data folder's shifts for fast lookups by day or outlet, and list the blocks."""
    history = ShiftHistory(spark, args.output_dir)
    history.store(read_table(spark, args.data_dir, "shifts"))
    return history.blocks()


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the enriched shifts that are new or changed in a data folder since the last run."""
    return refresh_dashboard(spark, pin_data_dir(spark, args.data_dir), args.output_dir)


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest cleaned shifts from workbooks as they arrive in a folder."""
    job = WorkbookIngest(spark, args.output_dir)
    feed = DropFolderFeed(spark, args.input_dir, args.output_dir)
    feed.poll()
    query = job.start(feed.stream(), args.every and f"{args.every} seconds")
    while args.every and not query.awaitTermination(args.every):
        feed.poll()
    query.awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a query on the tables of a data folder."""
    query = discover_queries()[args.name]
    _, _, *parameters = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    options = {}
    for option in args.options:
        name, _, value = option.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{args.name} has no option {name}; it takes {sorted(defaults)}"
            )
        options[name] = _parse_option_value(defaults[name], value)
    return query(spark, pin_data_dir(spark, args.data_dir), **options)


def _parse_option_value(default: object, value: str) -> object:
    """Parse an option value based on the type of its default. Lists are comma-separated."""
    if isinstance(default, tuple):
        return value.split(",")
    return int(value) if isinstance(default, int) else value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shiftlens", description="Staffing analytics for rosters."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def add_command(
        name: str, job: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        command.set_defaults(job=job)
        for arg_name in arg_names:
            command.add_argument(arg_name)
        command.add_argument(
            "--cores", type=int, help="run on this many cores of this machine"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet table"
        )
        return command

    dir_args = ("input_dir", "output_dir")
    add_command("validate", _validate, *dir_args)
    add_command("cells", _list_cells, *dir_args)
    add_command("load", _load, *dir_args)
    add_command("ingest", _ingest, *dir_args)
    add_command("ingest-new", _ingest_new, *dir_args)
    add_command("sync", _sync, *dir_args)
    add_command("enrich-csv", _enrich_csv, *dir_args)
    add_command("coverage-csv", _coverage_csv, *dir_args)
    add_command("reports", _publish_reports, *dir_args)
    add_command("index", _index, "data_dir", "output_dir")
    add_command("refresh", _refresh, "data_dir", "output_dir")
    add_command("versions", _versions, "data_dir")
    show = add_command("show", _show, "output_dir", "table")
    show.add_argument(
        "--release", type=int, help="read this release and not the current one"
    )
    extend = add_command("extend", _append_workbooks, *dir_args)
    extend.add_argument(
        "--history", metavar="CSV_DIR", help="first load these staged CSV files"
    )
    coverage = add_command("coverage", _coverage, *dir_args)
    coverage.add_argument(
        "--resume", action="store_true", help="reuse complete staged tables"
    )
    watch = add_command("watch", _watch, *dir_args)
    watch.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep looking this often"
    )
    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("options", nargs="*", metavar="option=value")
    return parser
