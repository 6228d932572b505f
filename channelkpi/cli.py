"""Command-line interface for running jobs and streams and inspecting daily run output."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from channelkpi.config import Run
from channelkpi.jobs import discover_jobs
from channelkpi.kpis.catalog import KPIS
from channelkpi.plans.archive import (
    archive_overview,
    profile_history,
    publish_past_runs,
    status_changes,
)
from channelkpi.plans.daily_run import RunFailed, kpi_statuses
from channelkpi.plans.report import read_report
from channelkpi.plans.snapshot import archived_runs, open_snapshot
from channelkpi.session import build_session
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.schemas import SchemaError
from channelkpi.sources.store import NotPublished, Store
from channelkpi.streaming.catalog import STREAMS

# Maps a command function's parameter name to its argparse argument name and options.
_ARGUMENTS = {
    "name": ("name", {"choices": STREAMS}),
    "input_dir": (
        "input_dir",
        {"help": "folder of the input tables, or catalog:<database>"},
    ),
    "store_dir": ("store_dir", {"help": "output folder of the daily run"}),
    "kpi": ("kpi", {"choices": KPIS}),
    "output_dir": ("--output-dir", {"required": True, "help": "where to publish"}),
    "run_id": ("--run-id", {"help": "names a run in the archive"}),
    "earlier_id": ("earlier_id", {"help": "id of an archived run"}),
    "later_id": ("later_id", {"help": "id of an archived run"}),
    "days": (
        "days",
        {"type": date.fromisoformat, "nargs": "+", "help": "past run dates"},
    ),
    "region": (
        "--region",
        {"action": "append", "help": "repeatable; default: all regions"},
    ),
    "tables_dir": (
        "--tables-dir",
        {"help": "store with precomputed basket and mix tables"},
    ),
    "published_dir": (
        "--published-dir",
        {"help": "store to read in place of the logs"},
    ),
    "captures_dir": (
        "--captures-dir",
        {"help": "store in which another job keeps the captures"},
    ),
    "cut_offs": (
        "--cut-offs",
        {
            "type": datetime.fromisoformat,
            "nargs": "+",
            "help": "UTC times that divide the cycles",
        },
    ),
    "on_demand": (
        "--on-demand",
        {"action": "store_true", "help": "only what a lookup missed"},
    ),
    "include_baskets": (
        "--include-baskets",
        {"action": "store_true", "help": "add basket gaps"},
    ),
    "every": ("--every", {"help": "keep running at an interval such as '5 minutes'"}),
    "files_per_batch": ("--files-per-batch", {"type": int}),
}


def stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    run: Run,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Ingest new files from the input table directories into a stream's store."""
    query = STREAMS[name].start(
        Inputs(spark, input_dir), output_dir, run, every, files_per_batch
    )
    query.awaitTermination()


def backfill(
    spark: SparkSession,
    input_dir: str,
    days: list[date],
    output_dir: str,
    region: list[str] | None,
) -> DataFrame:
    """Backfill runs for past dates using point-in-time data, and list all archived runs."""
    past_runs = [Run(day, tuple(region) if region else None) for day in days]
    publish_past_runs(Inputs(spark, input_dir), output_dir, past_runs)
    return archive_overview(Store(spark, output_dir))


def runs(spark: SparkSession, store_dir: str) -> None:
    """Print the ids of all archived runs."""
    print(*sorted(archived_runs(Store(spark, store_dir))), sep="\n")


def changes(
    spark: SparkSession, store_dir: str, earlier_id: str, later_id: str
) -> DataFrame:
    """Show dealers whose tier, health or risk label changed between two archived runs."""
    return status_changes(Store(spark, store_dir), earlier_id, later_id)


def history(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Show each dealer's sales figures as published by each archived run."""
    return profile_history(Store(spark, store_dir), Inputs(spark, input_dir).categories)


def status(spark: SparkSession, store_dir: str, run_id: str | None) -> DataFrame:
    """Show each KPI's status and any failure reason for the latest or a named run."""
    return kpi_statuses(Store(spark, store_dir), run_id)


def section(
    spark: SparkSession, store_dir: str, kpi: str, run_id: str | None
) -> DataFrame:
    """Show one KPI's dealer list from the latest or a named run."""
    return open_snapshot(Store(spark, store_dir), run_id).section(kpi)


def report(spark: SparkSession, store_dir: str, run_id: str | None) -> None:
    """Print the text report of the latest or a named run."""
    print(read_report(open_snapshot(Store(spark, store_dir), run_id)), end="")


def _add_arguments(subparser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function, eval_str=True)
    for parameter in signature.parameters:
        if parameter in _ARGUMENTS:
            flag, kwargs = _ARGUMENTS[parameter]
            subparser.add_argument(flag, **kwargs)
    if "run" in signature.parameters:
        today = datetime.now(UTC).date()
        subparser.add_argument("--run-date", type=date.fromisoformat, default=today)
        flag, kwargs = _ARGUMENTS["region"]
        subparser.add_argument(flag, **kwargs)
    if signature.return_annotation is DataFrame:
        subparser.add_argument(
            "--save", metavar="DIR", help="write the returned rows as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each built-in command and each discovered job."""
    parser = argparse.ArgumentParser(
        prog="channelkpi", description="Dealer network analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    builtin_commands = (
        stream,
        backfill,
        runs,
        changes,
        history,
        status,
        section,
        report,
    )
    for function in (*builtin_commands, *discover_jobs().values()):
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0]
        subparser = subparsers.add_parser(
            function.__name__, help=summary, description=docstring
        )
        subparser.set_defaults(function=function)
        _add_arguments(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save or print the rows that it returns."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_dir = options.pop("save", "")
    show_rows = options.pop("show", 0)
    if "run_date" in options:
        regions = options.pop("region")
        options["run"] = Run(
            options.pop("run_date"), tuple(regions) if regions else None
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(f"channelkpi {function.__name__}").getOrCreate()
    try:
        result = function(spark, **options)
    except (NotPublished, RunFailed, SchemaError) as error:
        raise SystemExit(f"channelkpi: {error}") from error
    if save_dir:
        result.write.parquet(save_dir)
        result = spark.read.parquet(save_dir)
    if show_rows:
        result.show(show_rows, truncate=60)
