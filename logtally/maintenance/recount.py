"""Batch recount of connections per IP, user agent and day over the whole archive.

This corrects the streaming counts, since the archive also contains records that arrived too late
for the stream. Each run writes its own folders; call it from any scheduler.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import utc_date
from logtally.metrics import BY_AGENT, BY_DAY, BY_IP, METRICS, Metric
from logtally.operators.counts import count_by, sum_where
from logtally.operators.frames import union_all
from logtally.session import map_concurrently
from logtally.sinks.folders import replacing
from logtally.sources.archive import (
    CSV_OPTIONS,
    archive_records,
    archive_rows,
    read_csv_archive,
)
from logtally.sources.records import with_event_time
from logtally.workspace import materialize

log = logging.getLogger(__name__)

RUN_PREFIX = "batch_"


def run_id(run_time: datetime) -> str:
    """Format the run time in UTC as ``yyyyMMdd_HHmmss``. Naive datetimes are treated as UTC."""
    utc_time = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    return f"{utc_time:%Y%m%d_%H%M%S}"


def run_folder(root: str, metric: Metric, run_time: datetime) -> str:
    return f"{root}/{metric.folder}/{RUN_PREFIX}{run_id(run_time)}"


def count_archive(archive: DataFrame) -> DataFrame:
    """Compute (report, dimension, connection_count) for all three reports in a single pass."""
    dimensions = with_event_time(archive).select(
        F.col("ip").alias(BY_IP.name),
        F.col("browser").alias(BY_AGENT.name),
        utc_date("event_time").cast("string").alias(BY_DAY.name),
    )
    return count_by(
        dimensions.unpivot([], None, "report", "dimension"), "report", "dimension"
    )


def sort_report(counts: DataFrame, metric: Metric) -> DataFrame:
    """Sort the daily report by ascending date, nulls first, and the others by descending count.

    Breaking ties by key makes the order deterministic across runs. It also avoids skew by letting
    the sort split the large group of keys with a count of one.
    """
    if metric.key is None:
        return counts.orderBy(F.asc_nulls_first("date"))
    return counts.orderBy(F.desc("connection_count"), metric.key)


def write_report(
    counts: DataFrame, metric: Metric, root: str, run_time: datetime
) -> None:
    """Write one ``count_archive`` report as sorted CSV, overwriting the run's previous attempt."""
    dimension = F.col("dimension")
    key = (
        dimension.alias(metric.key)
        if metric.key
        else dimension.cast("date").alias("date")
    )
    report = counts.filter(F.col("report") == metric.name).select(
        key, "connection_count"
    )
    with replacing(
        counts.sparkSession, run_folder(root, metric, run_time)
    ) as staging_path:
        sort_report(report, metric).write.options(**CSV_OPTIONS).csv(staging_path)


def run_recount(
    spark: SparkSession, archive_folder: str, root: str, run_time: datetime
) -> int:
    """Write the three reports of one run under ``root``, and return the number of rows read."""
    counts = materialize(count_archive(read_csv_archive(spark, archive_folder)))
    map_concurrently(
        spark, lambda metric: write_report(counts, metric, root, run_time), METRICS
    )
    row_count = counts.select(sum_where(F.col("report") == BY_DAY.name)).first()[0]
    log.info("recounted %d rows of %s", row_count, archive_folder)
    return row_count


def read_reports(spark: SparkSession, root: str, run_time: datetime) -> DataFrame:
    """Read a run's three reports as (report, dimension, connection_count)."""
    return union_all(
        spark.read.schema(f"{metric.key or 'date'} string, connection_count long")
        .options(**CSV_OPTIONS)
        .csv(run_folder(root, metric, run_time))
        .select(F.lit(metric.name), "*")
        .toDF("report", "dimension", "connection_count")
        for metric in METRICS
    )


def describe_run(spark: SparkSession, root: str, run_time: datetime) -> DataFrame:
    """Return each report's row count, connection total and maximum count, for comparing runs."""
    reports = read_reports(spark, root, run_time)
    return union_all(
        reports.filter(F.col("report") == metric.name).select(
            F.lit(run_id(run_time)).alias("run_id"),
            F.lit(metric.name).alias("report"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("connection_count")).alias("connection_total"),
            F.zeroifnull(F.max("connection_count")).alias("largest_count"),
        )
        for metric in METRICS
    )


def archive_counts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per IP directly from the archive table."""
    return sort_report(count_by(archive_rows(spark, data_dir), "ip"), BY_IP)


def archive_counts_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per user agent directly from the archive table."""
    return sort_report(count_by(archive_rows(spark, data_dir), "browser"), BY_AGENT)


def archive_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per day directly from the archive table."""
    counts = count_by(
        archive_records(spark, data_dir), utc_date("event_time").alias("date")
    )
    return sort_report(counts, BY_DAY)


def archive_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the archive table. Each report's counts sum to this total."""
    return archive_rows(spark, data_dir).agg(F.count("*").alias("row_count"))
