"""Argument parsing helpers shared by the CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from logtally.sinks.folders import save_parquet
from logtally.sources.archive import read_csv_archive
from logtally.sources.records import with_event_time
from logtally.streaming.watermarks import DEFAULT_DELAY

Handler = Callable[[SparkSession, Namespace], int | None]
Report = Callable[[SparkSession, Namespace], DataFrame]

ARCHIVE_HELP = "the CSV archive's folder"
METRICS_ROOT_HELP = "the folder that holds the three metric folders"
SOURCE_HELP = "kafka://host:port/topic, or the path of a Parquet table of messages"
LABELS_HELP = "a Parquet table of ip, is_bot and reviewed_at"


def add_command(
    subparsers, handler: Handler, **required_options: str
) -> ArgumentParser:
    """Add a subcommand with the name and docstring of ``handler`` and the required options."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for option, help_text in required_options.items():
        parser.add_argument(
            f"--{option.replace('_', '-')}", required=True, help=help_text
        )
    return parser


def add_report(subparsers, report: Report, **required_options: str) -> ArgumentParser:
    """Like ``add_command``, but preview the returned DataFrame, or save it if --output is set."""

    @wraps(report)
    def run_report(spark: SparkSession, args: Namespace) -> None:
        if args.output:
            save_parquet(report(spark, args), args.output)
        else:
            report(spark, args).show(truncate=60)

    parser = add_command(subparsers, run_report, **required_options)
    parser.add_argument(
        "--output", help="save the whole result as Parquet instead of a preview"
    )
    return parser


def add_delay_argument(parser: ArgumentParser) -> ArgumentParser:
    help_text = "seconds that a window waits for late records (default 60)"
    parser.add_argument("--delay", type=seconds, default=DEFAULT_DELAY, help=help_text)
    return parser


def read_archived_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return with_event_time(read_csv_archive(spark, args.archive))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
