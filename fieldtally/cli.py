"""Command-line interface: `python -m fieldtally <command> ...`."""

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.audit import find_inconsistent_months, reconcile
from fieldtally.plans.backfill import backfill, summarize_stored_months
from fieldtally.plans.briefs import publish_briefs
from fieldtally.plans.corrections import reload_months
from fieldtally.plans.export import compute_control_totals, export_datasets
from fieldtally.plans.feed import load_feed
from fieldtally.plans.load import Load
from fieldtally.plans.monthly import OutputFolder, load_months, refresh_month
from fieldtally.plans.registry import read_registry, restate_mart
from fieldtally.plans.repairs import get_repaired_rows, replay_rejected
from fieldtally.runtime import build_session, utc_now
from fieldtally.settings import DEFAULT_SETTINGS, Settings
from fieldtally.sources.catalog import PublishedWarehouse
from fieldtally.sources.csv_output import write_csv
from fieldtally.sources.landing import open_landing
from fieldtally.sources.tables import read_submissions, read_table, stream_table
from fieldtally.sources.warehouse import CLEAN, EXCEPTIONS, MART, RAW, Warehouse
from fieldtally.streaming.files import start_file_intake, start_resubmission_stream
from fieldtally.streaming.totals import (
    start_daily_intake_stream,
    start_mart_stream,
    start_repeated_keys_stream,
)

MAX_DISPLAY_ROWS = 200

# Streaming job name -> (input table, start function, whether the function takes the registry).
STREAMS = {
    "files": ("submission_files", start_file_intake, True),
    "resubmissions": ("resubmission_rows", start_resubmission_stream, False),
    "mart": ("submission_rows", start_mart_stream, True),
    "repeated-keys": ("submission_rows", start_repeated_keys_stream, False),
    "daily-intake": ("submission_rows", start_daily_intake_stream, True),
}

CLI_OPTIONS = {
    "month": {"help": "a month, as YYYY-MM"},
    "months": {
        "nargs": "+",
        "metavar": "month",
        "help": "one or more months, as YYYY-MM",
    },
    "first_month": {"help": "the first month to load"},
    "last_month": {"help": "the last month to load"},
    "job": {"choices": list(STREAMS), "help": "what the stream keeps current"},
    "query": {"help": "Spark SQL over the published tables and views"},
    "--input": {
        "required": True,
        "help": "the folder of month folders, or a packed .parquet table of files",
    },
    "--output": {
        "required": True,
        "help": "the folder for tables, reports, briefs and datasets",
    },
    "--registry": {
        "required": True,
        "help": "the registry as an .xlsx workbook or a Parquet table",
    },
    "--data": {"required": True, "help": "the folder of Parquet input tables"},
    "--table": {
        "required": True,
        "help": "a Parquet table of submitted lines, with batch_month and source_file",
    },
    "--order": {
        "required": True,
        "help": "the table's column that rises along the lines of a file",
    },
    "--settings": {
        "type": Path,
        "help": "a JSON file with settings that differ from the defaults",
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '5 minutes', instead of catching up once"
    },
    "--month": {"help": "the value of :month in the query"},
    "--database": {
        "default": "fieldtally",
        "help": "the database to publish the tables in",
    },
    "--csv": {
        "help": "write the whole result to this new folder instead of printing its first rows"
    },
}


class AuditFailed(Exception):
    """Raised when the warehouse layers fail reconciliation."""


def discover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show what each month folder holds."""
    return open_landing(spark, args.input).batches().orderBy("batch_month")


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load month folders and write their exceptions reports and briefs."""
    registry = read_registry(spark, args.registry)
    return load_months(
        spark, args.months, args.input, args.output, registry, _load_settings(args)
    ).orderBy("batch_month")


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one month folder and then export the dashboard datasets."""
    registry = read_registry(spark, args.registry)
    return refresh_month(
        spark, args.month, args.input, args.output, registry, _load_settings(args)
    )


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the dashboard datasets from the stored tables."""
    datasets_dir = OutputFolder(args.output).datasets
    export_datasets(_open_existing_warehouse(spark, args), datasets_dir)
    return compute_control_totals(spark, datasets_dir)


def brief(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the briefs for the given months from the stored tables."""
    lines = publish_briefs(
        _open_existing_warehouse(spark, args),
        args.months,
        OutputFolder(args.output).briefs,
        utc_now(),
    )
    return lines.orderBy("report_month", "section", "line_no")


def history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill a range of months from a table of rows, resuming where an earlier run stopped."""
    loader = Load(
        Warehouse(spark, OutputFolder(args.output).tables), _load_settings(args)
    )
    backfill(
        loader, *read_submissions(spark, args.data), args.first_month, args.last_month
    )
    return summarize_stored_months(loader.warehouse).orderBy("batch_month")


def feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a single-table feed that uses its own column names, with no limit on source file length."""
    registry = read_registry(spark, args.registry)
    warehouse = load_feed(
        spark.read.parquet(args.table),
        args.order,
        args.output,
        registry,
        _load_settings(args),
    )
    return summarize_stored_months(warehouse).orderBy("batch_month")


def correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload the months for which a table of resubmitted rows has corrected or late files."""
    loader = Load(_open_existing_warehouse(spark, args), _load_settings(args))
    reload_months(loader, read_table(spark, args.data, "resubmission_rows"))
    return summarize_stored_months(loader.warehouse).orderBy("batch_month")


def replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Repair misspelt indicator codes in the stored rows, and validate their files again."""
    warehouse = _open_existing_warehouse(spark, args)
    replay_rejected(Load(warehouse, _load_settings(args)))
    return (
        get_repaired_rows(warehouse)
        .groupBy("original_code", "indicator_code")
        .count()
        .orderBy("count", ascending=False)
    )


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the mart from all stored clean rows, and change nothing else."""
    Load(_open_existing_warehouse(spark, args)).rebuild_mart()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over an input table, resuming where it last stopped."""
    table, start_stream, needs_registry = STREAMS[args.job]
    registry_args = (
        [read_table(spark, args.data, "indicator_registry")] if needs_registry else []
    )
    warehouse = Warehouse(spark, OutputFolder(args.output).tables)
    start_stream(
        stream_table(spark, args.data, table),
        *registry_args,
        warehouse,
        _load_settings(args),
        args.every,
    ).awaitTermination()


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the registry and restate all months of the mart under its targets."""
    restate_mart(
        _open_existing_warehouse(spark, args), read_registry(spark, args.registry)
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the warehouse layers, and fail if they are inconsistent."""
    layers = map(
        _open_existing_warehouse(spark, args).read, (RAW, CLEAN, EXCEPTIONS, MART)
    )
    inconsistent_count = 0
    for inconsistent_count, month in enumerate(
        find_inconsistent_months(reconcile(*layers)).toLocalIterator(), 1
    ):
        print(month)
    if inconsistent_count:
        raise AuditFailed(
            f"The stored layers disagree. Damaged months, all listed above: {inconsistent_count}"
        )


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Query the stored tables and reporting views by name."""
    warehouse = PublishedWarehouse(
        spark, _open_existing_warehouse(spark, args).root, args.database
    )
    result = warehouse.sql(args.query, month=args.month)
    return write_csv(result, args.csv, "errorifexists") if args.csv else result


COMMANDS = {
    discover: ["--input"],
    load: ["months", "--input", "--output", "--registry", "--settings"],
    refresh: ["month", "--input", "--output", "--registry", "--settings"],
    export: ["--output"],
    brief: ["months", "--output"],
    history: ["first_month", "last_month", "--data", "--output", "--settings"],
    feed: ["--table", "--order", "--output", "--registry", "--settings"],
    correct: ["--data", "--output", "--settings"],
    replay: ["--output", "--settings"],
    rebuild: ["--output"],
    stream: ["job", "--data", "--output", "--settings", "--every"],
    restate: ["--registry", "--output"],
    audit: ["--output"],
    sql: ["query", "--output", "--month", "--database", "--csv"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="fieldtally",
        description="Load, check and report monthly team submissions.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **CLI_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (AuditFailed, FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _load_settings(args: argparse.Namespace) -> Settings:
    return (
        Settings.from_dict(json.loads(args.settings.read_text(encoding="utf-8")))
        if args.settings
        else DEFAULT_SETTINGS
    )


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, OutputFolder(args.output).tables)
    if not warehouse.storage.exists(warehouse.root):
        raise FileNotFoundError(f"Nothing has been loaded into {args.output}")
    return warehouse
