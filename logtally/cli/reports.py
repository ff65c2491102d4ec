"""Read-only commands: archive reports, audits, and readers for job outputs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.catalog import QUERIES
from logtally.cli.arguments import (
    ARCHIVE_HELP,
    METRICS_ROOT_HELP,
    SOURCE_HELP,
    add_delay_argument,
    add_report,
    read_archived_records,
    instant,
)
from logtally.functions.times import DAY
from logtally.maintenance.daily_archive import read_expired_summary
from logtally.maintenance.live_compaction import read_compacted
from logtally.maintenance.totals import read_ip_totals
from logtally.models import families, outliers
from logtally.plans import (
    addresses,
    agents,
    archive_audits,
    clients,
    estimates,
    feeds,
    metric_audits,
    networks,
    traffic,
)
from logtally.sinks.versioned import read_versioned
from logtally.sources.archive import read_csv_archive
from logtally.sources.metric_files import folder_lines, stored_counts
from logtally.sources.records import parse_csv, parse_json
from logtally.sources.topics import open_topic
from logtally.streaming import intake, reconciliation
from logtally.streaming.csv_metrics import read_lag, read_open_windows

ARCHIVE_REPORTS = {
    "ranking": addresses.rank_addresses,
    "top-addresses": addresses.busiest_per_day,
    "active-addresses": addresses.daily_reach,
    "weekly-movers": addresses.weekly_movers,
    "weekly-cohorts": addresses.weekly_cohorts,
    "canonical-addresses": archive_audits.merge_spellings,
    "trend": traffic.daily_trend,
    "peak-load": traffic.minute_load,
    "gaps": traffic.silent_stretches,
    "platforms": agents.platform_shares,
    "linked-addresses": agents.link_addresses,
    "subnets": networks.roll_up_networks,
    "heavy-networks": networks.heavy_networks,
    "sessions": clients.sessionize,
    "concurrent-visits": lambda records: clients.concurrent_visits(
        clients.sessionize(records)
    ),
    "profiles": clients.profile_addresses,
    "rate-breaches": clients.find_breaches,
    "heavy-hitters": estimates.frequent_values,
    "rate-quantiles": estimates.rate_quantiles,
    "agent-families": families.discover_families,
    "outliers": outliers.score_address_days,
}
TOPIC_AUDITS = {
    "offset-gaps": feeds.missing_offsets,
    "resends": feeds.resends_per_day,
    "health": feeds.hourly_health,
    "lateness": feeds.losses_per_delay,
}
METRIC_AUDITS = {
    "schemas": metric_audits.merged_schemas,
    "consistency": lambda lines: metric_audits.compare_folders(stored_counts(lines)),
}
READERS = {
    "table": read_versioned,
    "open-windows": read_open_windows,
    "accepted": intake.read_accepted,
    "quarantine": intake.read_quarantine,
    "totals": read_ip_totals,
    "expired-summary": read_expired_summary,
    "compacted-lines": read_compacted,
}
_PARSERS = {"csv": parse_csv, "json": parse_json}


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the named report on the CSV archive."""
    return ARCHIVE_REPORTS[args.name](read_archived_records(spark, args))


def local_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the archive's counts per local calendar day with those per UTC day."""
    return traffic.compare_local_days(read_archived_records(spark, args), args.zone)


def unusual_hours(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag the hours in a period with anomalously high or low traffic."""
    return traffic.score_hours(
        read_archived_records(spark, args), args.start, args.days * DAY
    )


def audit_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit the messages currently in a topic."""
    messages = (
        open_topic(args.source).read(spark).withColumn("feed", F.lit(args.format))
    )
    return TOPIC_AUDITS[args.name](_PARSERS[args.format](messages))


def audit_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit the committed files in the three metric directories."""
    return METRIC_AUDITS[args.name](folder_lines(spark, args.metrics))


def audit_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the archive files whose timestamps are in the wrong time zone."""
    archive_df = read_csv_archive(spark, args.archive)
    return archive_audits.find_time_shifted_files(
        archive_df.withColumn("file_id", F.col("_metadata.file_name"))
    )


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile streamed per-minute counts with the archive and explain each day's shortfall."""
    return reconciliation.reconcile(spark, args.root, args.delay)


def lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the consumer lag of each csv-metrics output, per topic partition."""
    return read_lag(spark, open_topic(args.csv), args.root)


def salvage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover connection records from quarantined messages."""
    return intake.recover_quarantined(intake.read_quarantine(spark, args.folder))


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a job's stored data, whether or not the job is running."""
    return READERS[args.name](spark, args.folder)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the named job end to end on a directory of Parquet tables."""
    return QUERIES[args.name](spark, args.data_dir)


def add_commands(subparsers) -> None:
    _add_name_argument(
        add_report(subparsers, report, archive=ARCHIVE_HELP), ARCHIVE_REPORTS
    )
    add_report(
        subparsers, local_days, archive=ARCHIVE_HELP, zone="such as Europe/Paris"
    )
    hours_parser = add_report(subparsers, unusual_hours, archive=ARCHIVE_HELP)
    hours_parser.add_argument(
        "--start", type=instant, required=True, help="the period's first UTC date"
    )
    hours_parser.add_argument(
        "--days", type=int, default=28, help="its length (default 28)"
    )

    topic_parser = _add_name_argument(
        add_report(subparsers, audit_topic, source=SOURCE_HELP), TOPIC_AUDITS
    )
    topic_parser.add_argument(
        "--format", choices=_PARSERS, required=True, help="of the topic's records"
    )
    _add_name_argument(
        add_report(subparsers, audit_metrics, metrics=METRICS_ROOT_HELP), METRIC_AUDITS
    )
    add_report(subparsers, audit_zones, archive=ARCHIVE_HELP)
    add_delay_argument(
        add_report(subparsers, reconcile, root="the root of csv-metrics")
    )
    add_report(subparsers, lag, csv=SOURCE_HELP, root="the root of csv-metrics")
    add_report(subparsers, salvage, folder="the output of validate")

    _add_name_argument(
        add_report(subparsers, read, folder="the folder that the job wrote"), READERS
    )
    _add_name_argument(
        add_report(subparsers, query, data_dir="the folder of the tables"), QUERIES
    )


def _add_name_argument(parser: ArgumentParser, choices: Mapping) -> ArgumentParser:
    parser.add_argument(
        "name", choices=choices, metavar="NAME", help="one of: %(choices)s"
    )
    return parser
