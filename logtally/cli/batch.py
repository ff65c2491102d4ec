"""Batch maintenance commands. Each runs once and exits, so any scheduler can run it."""

import logging
from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from logtally.cli.arguments import (
    ARCHIVE_HELP,
    METRICS_ROOT_HELP,
    add_command,
    read_archived_records,
    instant,
)
from logtally.maintenance import daily_archive, erasure
from logtally.maintenance.compaction import compact_subfolders
from logtally.maintenance.live_compaction import compact_new_files
from logtally.maintenance.metric_tables import backfill_metrics, save_rollups
from logtally.maintenance.reclaim import find_obsolete_paths, get_storage_usage
from logtally.maintenance.recount import run_recount
from logtally.maintenance.replay import replay_archive
from logtally.maintenance.restate import apply_delivery
from logtally.maintenance.totals import update_ip_totals
from logtally.sinks.versioned import VersionedTable
from logtally.sources.archive import read_csv_archive
from logtally.sources.metric_files import folder_lines
from logtally.streaming.json_tables import ParquetTableExporter

log = logging.getLogger(__name__)


def recount(spark: SparkSession, args: Namespace) -> None:
    """Recount the archive by IP, user agent and day into three sorted CSV reports."""
    run_recount(spark, args.archive, args.root, args.run_time or datetime.now(UTC))


def compact(spark: SparkSession, args: Namespace) -> int:
    """Compact the small Parquet or JSON files in each subdirectory of the given roots."""
    results = compact_subfolders(spark, args.roots, args.target_bytes)
    for result in results:
        log.info("%s", result)
    return int(any(result.status == "failed" for result in results))


def compact_live(spark: SparkSession, args: Namespace) -> None:
    """Compact the new files in a JSON metric directory while its stream keeps running."""
    log.info("merged %d files", compact_new_files(spark, args.folder))


def update_totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the all-time totals per IP from new archive files."""
    log.info("added %d files", update_ip_totals(spark, args.archive, args.totals))


def partition_archive(spark: SparkSession, args: Namespace) -> None:
    """Convert the CSV archive into a typed Parquet table partitioned by day."""
    daily_archive.write_daily_archive(read_archived_records(spark, args), args.table)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Aggregate expired daily partitions by user agent, then remove them from the archive."""
    expired_days = daily_archive.expire_days(
        spark, args.table, args.summary, args.keep_from
    )
    log.info("expired %d days", expired_days)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three metric directories from the archive, including late records."""
    backfill_metrics(read_archived_records(spark, args), args.root)


def roll_up(spark: SparkSession, args: Namespace) -> None:
    """Roll up the stored per-minute counts into a table of five-minute, hourly and daily totals."""
    save_rollups(folder_lines(spark, args.metrics), args.table)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of records into the daily user agent report, rewriting only affected days."""
    apply_delivery(read_archived_records(spark, args), args.report, args.delivery)


def publish_tables(spark: SparkSession, args: Namespace) -> None:
    """Export the three json-tables outputs as plain Parquet directories for external tools."""
    ParquetTableExporter(spark, args.root, args.target).publish()


def fold_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a live table's increments into one row per key. Its stream must be stopped."""
    VersionedTable(spark, args.table).fold()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Write the archive as a table of JSON messages in time order, for the JSON jobs to read."""
    replay_archive(read_csv_archive(spark, args.archive), args.topic)


def erase_addresses(spark: SparkSession, args: Namespace) -> None:
    """Redact the requested IPs in Parquet stores, rewriting only the files that contain them."""
    for result in erasure.erase_addresses(
        args.stores, spark.read.parquet(args.requests)
    ):
        log.info("%s", result)


def list_outdated(spark: SparkSession, args: Namespace) -> None:
    """Print the replaced, expired and superseded paths in the stores, which are safe to delete."""
    paths = find_obsolete_paths(spark, args.stores)
    for path in paths:
        print(path)
    log.info(
        "erasing these frees %d files and %d bytes", *get_storage_usage(spark, paths)
    )


def add_commands(subparsers) -> None:
    add_command(
        subparsers, recount, archive=ARCHIVE_HELP, root="where the reports go"
    ).add_argument(
        "--run-time",
        type=instant,
        help="names the run (default now); repeat it to retry that run",
    )
    compact_parser = add_command(subparsers, compact)
    compact_parser.add_argument("roots", nargs="+", metavar="ROOT")
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        help="files near this size, instead of four Parquet or one JSON",
    )
    add_command(subparsers, compact_live, folder="the folder that a stream appends to")
    add_command(
        subparsers,
        update_totals,
        archive=ARCHIVE_HELP,
        totals="the folder of the totals",
    )
    add_command(
        subparsers, partition_archive, archive=ARCHIVE_HELP, table="the table to write"
    )
    add_command(
        subparsers,
        expire,
        table="the partitioned archive",
        summary="where the counts of expired days are kept",
    ).add_argument(
        "--keep-from", type=date.fromisoformat, required=True, help="a UTC date"
    )
    add_command(
        subparsers, backfill, archive=ARCHIVE_HELP, root="where the rebuilt folders go"
    )
    add_command(
        subparsers, roll_up, metrics=METRICS_ROOT_HELP, table="the table to write"
    )
    add_command(
        subparsers,
        restate,
        archive="a CSV archive of the delivery's records",
        report="the report's folder",
        delivery="the delivery's name; it is applied once",
    )
    add_command(
        subparsers,
        publish_tables,
        root="the root of json-tables",
        target="where copies go",
    )
    add_command(subparsers, fold_table, table="the table's folder")
    add_command(
        subparsers, replay, archive=ARCHIVE_HELP, topic="the table of messages to write"
    )
    erase_parser = add_command(
        subparsers, erase_addresses, requests="a Parquet table with a column ip"
    )
    for parser in (erase_parser, add_command(subparsers, list_outdated)):
        parser.add_argument("stores", nargs="+", metavar="STORE")
