"""Streaming commands. Each runs until it is interrupted, or with --once until it catches up."""

import signal
import threading
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.cli.arguments import (
    ARCHIVE_HELP,
    LABELS_HELP,
    SOURCE_HELP,
    Handler,
    add_command,
    add_delay_argument,
    read_archived_records,
    instant,
    seconds,
)
from logtally.functions.times import MINUTE
from logtally.sinks.versioned import by_day, by_hour
from logtally.sources.archive import read_csv_archive
from logtally.sources.topics import StartingOffsets, Topic, open_topic
from logtally.streaming import activity, alerts, intake, live_tables
from logtally.streaming.csv_metrics import run_csv_metrics
from logtally.streaming.hourly_table import hourly_upsert_output, run_hourly_table
from logtally.streaming.json_tables import run_json_tables
from logtally.streaming.outputs import Output, default_checkpoint_path
from logtally.streaming.supervisor import run_outputs

_OUTPUT_HELP = "the folder to write; its checkpoint is kept beside it"
_ROOT_HELP = "the folder that holds the outputs and their checkpoints"


def csv_metrics(spark: SparkSession, args: Namespace) -> None:
    """Archive CSV messages and append per-minute counts by IP and user agent, plus daily counts."""
    topic = _topic(args, "csv")
    tolerance = args.clock_tolerance
    with _stop_on_signal() as stop_event:
        run_csv_metrics(
            spark, topic, args.root, args.every, stop_event, args.delay, tolerance
        )


def json_tables(spark: SparkSession, args: Namespace) -> None:
    """Maintain complete five-minute and daily count tables from JSON messages."""
    table_options = {"table_format": args.format, "partitioning": args.partitioning}
    with _stop_on_signal() as stop_event:
        run_json_tables(
            spark,
            _topic(args, "json"),
            args.root,
            args.every,
            stop_event,
            **table_options,
        )


def hourly_table(spark: SparkSession, args: Namespace) -> None:
    """Maintain the complete hourly counts per IP in a plain Parquet directory."""
    topic = _topic(args, "json")
    with _stop_on_signal() as stop_event:
        run_hourly_table(
            spark, topic, args.output, args.checkpoint, args.every, stop_event
        )


def hourly_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert hourly counts per IP, writing only each micro-batch's incremental counts."""
    history = None
    if args.history:
        history = spark.read.parquet(args.history).withColumns(
            {"window_start": F.col("window.start"), "connection_count": F.col("count")}
        )
    messages = _read_message_stream(spark, args, "json")
    _run_streams(
        args, hourly_upsert_output(messages, args.output, history, args.partitioning)
    )


def unify(spark: SparkSession, args: Namespace) -> None:
    """Append records from both topics, in either format, to a single typed table."""
    _run_streams(
        args, intake.unified_output(*_read_topic_streams(spark, args), args.output)
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Split both topics into accepted records and quarantined messages with rejection reasons."""
    _run_streams(
        args, intake.validation_output(*_read_topic_streams(spark, args), args.output)
    )


def cross_feed(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table showing whether each IP appears in one topic or both."""
    topic_streams = _read_topic_streams(spark, args)
    _run_streams(
        args,
        live_tables.cross_feed_output(*topic_streams, args.output, args.partitioning),
    )


def distinct_counts(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate resent records and append per-minute counts by IP."""
    messages = _read_message_stream(spark, args, "csv")
    _run_streams(
        args, activity.distinct_counts_output(messages, args.output, args.delay)
    )


def hourly_peaks(spark: SparkSession, args: Namespace) -> None:
    """Append hourly totals and peak rates per IP."""
    messages = _read_message_stream(spark, args, "csv")
    _run_streams(args, activity.hourly_peaks_output(messages, args.output, args.delay))


def sessions(spark: SparkSession, args: Namespace) -> None:
    """Append each IP's session once it closes after 30 minutes of inactivity."""
    _run_streams(
        args,
        activity.sessions_output(
            _read_message_stream(spark, args, "csv"), args.output, args.delay
        ),
    )


def flood_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on IPs whose connection count reaches a threshold within five minutes."""
    messages = _read_message_stream(spark, args, "csv")
    _run_streams(
        args,
        alerts.flood_alerts_output(messages, args.output, args.delay, args.threshold),
    )


def surge_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert when hourly traffic exceeds twice the archive baseline for that hour of the week."""
    archive_df = read_archived_records(spark, args)
    baseline = alerts.weekly_baseline(
        archive_df, args.baseline_start, args.baseline_weeks
    )
    messages = _read_message_stream(spark, args, "csv")
    _run_streams(
        args, alerts.surge_alerts_output(messages, args.output, baseline, args.delay)
    )


def new_addresses(spark: SparkSession, args: Namespace) -> None:
    """Maintain a registry of IPs that do not appear in the archive."""
    messages = _read_message_stream(spark, args, "csv")
    archive_df = read_csv_archive(spark, args.archive)
    _run_streams(
        args, live_tables.NewAddressRegistry(messages, args.output, archive_df)
    )


def top_agents(spark: SparkSession, args: Namespace) -> None:
    """Maintain a leaderboard of the most frequent user agents per hour."""
    messages = _read_message_stream(spark, args, "json")
    _run_streams(
        args, live_tables.AgentLeaderboard(messages, args.output, args.partitioning)
    )


def bot_traffic(spark: SparkSession, args: Namespace) -> None:
    """Maintain five-minute counts of bot, human and unknown traffic."""
    messages = _read_message_stream(spark, args, "json")
    labels = spark.read.parquet(args.labels)
    _run_streams(args, live_tables.bot_traffic_output(messages, args.output, labels))


def hourly_reach(spark: SparkSession, args: Namespace) -> None:
    """Maintain approximate distinct IP counts per hour."""
    _run_streams(
        args,
        live_tables.hourly_reach_output(
            _read_message_stream(spark, args, "json"), args.output
        ),
    )


def add_commands(subparsers) -> None:
    add_delay_argument(
        _add_stream_command(subparsers, csv_metrics, csv=SOURCE_HELP, root=_ROOT_HELP)
    ).add_argument(
        "--clock-tolerance",
        type=seconds,
        help="do not count records dated more than this many seconds after their arrival",
    )
    tables_parser = _add_stream_command(
        subparsers, json_tables, "latest", json=SOURCE_HELP, root=_ROOT_HELP
    )
    _add_partitioning_arguments(tables_parser).add_argument(
        "--format",
        choices=["parquet", "delta"],
        default="parquet",
        help="of the tables",
    )
    _add_stream_command(
        subparsers,
        hourly_table,
        "latest",
        json=SOURCE_HELP,
        output="the Parquet folder to keep",
        checkpoint="the folder for the query's progress and state",
    )
    upsert_parser = _add_stream_command(
        subparsers, hourly_upsert, json=SOURCE_HELP, output=_OUTPUT_HELP
    )
    _add_partitioning_arguments(upsert_parser).add_argument(
        "--history",
        help="a folder written by hourly-table, to take over at the first start",
    )
    for handler in (unify, validate):
        _add_stream_command(
            subparsers, handler, csv=SOURCE_HELP, json=SOURCE_HELP, output=_OUTPUT_HELP
        )
    for handler in (distinct_counts, hourly_peaks, sessions):
        add_delay_argument(
            _add_stream_command(
                subparsers, handler, csv=SOURCE_HELP, output=_OUTPUT_HELP
            )
        )
    _add_partitioning_arguments(
        _add_stream_command(
            subparsers,
            cross_feed,
            csv=SOURCE_HELP,
            json=SOURCE_HELP,
            output=_OUTPUT_HELP,
        )
    )
    _add_partitioning_arguments(
        _add_stream_command(
            subparsers, top_agents, json=SOURCE_HELP, output=_OUTPUT_HELP
        )
    )
    _add_stream_command(subparsers, hourly_reach, json=SOURCE_HELP, output=_OUTPUT_HELP)

    flood_parser = add_delay_argument(
        _add_stream_command(
            subparsers, flood_alerts, csv=SOURCE_HELP, output=_OUTPUT_HELP
        )
    )
    flood_parser.add_argument(
        "--threshold", type=int, default=40, help="connections (default 40)"
    )
    archive_options = {
        "csv": SOURCE_HELP,
        "output": _OUTPUT_HELP,
        "archive": ARCHIVE_HELP,
    }
    surge_parser = add_delay_argument(
        _add_stream_command(subparsers, surge_alerts, **archive_options)
    )
    surge_parser.add_argument(
        "--baseline-start", type=instant, required=True, help="a UTC date"
    )
    surge_parser.add_argument("--baseline-weeks", type=int, default=4, help="default 4")
    _add_stream_command(subparsers, new_addresses, **archive_options)
    _add_stream_command(
        subparsers,
        bot_traffic,
        json=SOURCE_HELP,
        output=_OUTPUT_HELP,
        labels=LABELS_HELP,
    )


def _add_stream_command(
    subparsers,
    handler: Handler,
    start: StartingOffsets = "earliest",
    **required_options: str,
) -> ArgumentParser:
    parser = add_command(subparsers, handler, **required_options)
    parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default=start,
        help="where to begin when there is no checkpoint yet (default %(default)s)",
    )
    parser.add_argument(
        "--tolerate-loss",
        action=BooleanOptionalAction,
        default=start == "latest",
        help="carry on when unread messages have expired (default %(default)s)",
    )
    parser.add_argument(
        "--max-batch", type=int, help="most Kafka messages, or files, per batch"
    )
    parser.add_argument(
        "--partitions", type=int, help="spread each batch over this many tasks"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        type=seconds,
        default=MINUTE,
        help="seconds between batches (default 60)",
    )
    trigger_group.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="work through what has arrived, then exit",
    )
    return parser


def _add_partitioning_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--by-hour",
        dest="partitioning",
        action="store_const",
        const=by_hour,
        default=by_day,
        help="partition by hour, not by day, for readers of single hours; cannot change later",
    )
    return parser


def _topic(args: Namespace, feed: str) -> Topic:
    limits = args.max_batch, args.partitions
    return open_topic(getattr(args, feed), args.start, args.tolerate_loss, *limits)


def _read_message_stream(spark: SparkSession, args: Namespace, feed: str) -> DataFrame:
    return _topic(args, feed).stream(
        spark, f"{default_checkpoint_path(args.output)}/{feed}_topic"
    )


def _read_topic_streams(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_message_stream(spark, args, "csv"), _read_message_stream(
        spark, args, "json"
    )


def _run_streams(args: Namespace, *outputs: Output) -> None:
    with _stop_on_signal() as stop_event:
        run_outputs(outputs, args.every, stop_event)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that Ctrl-C or a cluster manager's SIGTERM sets instead of exiting."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
