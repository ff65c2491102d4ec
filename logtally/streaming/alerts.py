"""Streaming alerts on the CSV topic. Each alert is emitted once, when its window closes."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import HOUR, MINUTE, WEEK, hour_of_week, is_in_period
from logtally.operators.frames import filter_not_null
from logtally.sources.archive import archive_records
from logtally.sources.metric_files import JSON_OPTIONS
from logtally.sources.records import parse_csv
from logtally.sources.topics import stream_table
from logtally.streaming.outputs import AppendOutput
from logtally.streaming.supervisor import run_available_now
from logtally.streaming.watermarks import DEFAULT_DELAY, closed_window_counts
from logtally.workspace import materialize, scratch_path


def flood_alerts_output(
    messages: DataFrame,
    folder: str,
    delay: timedelta = DEFAULT_DELAY,
    threshold: int = 40,
    window_duration: timedelta = 5 * MINUTE,
) -> AppendOutput:
    """Alert on IPs that reach ``threshold`` connections in a window that slides every minute."""
    records = filter_not_null(parse_csv(messages), "ip")
    counts = closed_window_counts(records, window_duration, ["ip"], delay, slide=MINUTE)
    alerts = counts.filter(F.col("connection_count") >= threshold)
    return AppendOutput(alerts, folder, "json", JSON_OPTIONS)


def weekly_baseline(records: DataFrame, start: datetime, weeks: int) -> DataFrame:
    """Return (hour_of_week, baseline), the mean count per hour of the week over ``weeks`` weeks."""
    period_records = records.filter(is_in_period("event_time", start, weeks * WEEK))
    grouped_by_hour = period_records.groupBy(
        hour_of_week("event_time").alias("hour_of_week")
    )
    return grouped_by_hour.agg((F.count("*") / weeks).alias("baseline"))


def surge_alerts_output(
    messages: DataFrame,
    folder: str,
    baseline: DataFrame,
    delay: timedelta = DEFAULT_DELAY,
    factor: float = 2,
    min_count: int = 10,
) -> AppendOutput:
    """Alert on hourly counts that reach ``min_count`` and exceed ``factor`` times the baseline."""
    hourly_counts = closed_window_counts(
        parse_csv(messages), HOUR, delay=delay
    ).withColumn("hour_of_week", hour_of_week("window_start"))
    # The baseline has at most 168 rows. Materialize it to avoid rereading the archive every batch.
    joined_df = hourly_counts.join(
        F.broadcast(materialize(baseline)), "hour_of_week", "left"
    ).select(
        F.col("window_start").alias("hour_start"),
        "connection_count",
        F.zeroifnull("baseline").alias("baseline"),
    )
    count = F.col("connection_count")
    alerts = joined_df.filter(
        (count >= min_count) & (count > factor * F.col("baseline"))
    )
    return AppendOutput(alerts, folder, "json", JSON_OPTIONS)


def stream_sliding_ip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic, alerting on IPs with at least 40 connections in five minutes."""
    messages = stream_table(spark, data_dir, "csv_messages")
    return run_available_now(
        flood_alerts_output(messages, scratch_path(spark, "flood_alerts"))
    )


def stream_baseline_alerts(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 10, tzinfo=UTC),
    weeks: int = 4,
) -> DataFrame:
    """Stream the CSV topic, alerting when hourly traffic exceeds twice the archive baseline."""
    baseline = weekly_baseline(archive_records(spark, data_dir), start, weeks)
    messages = stream_table(spark, data_dir, "csv_messages")
    return run_available_now(
        surge_alerts_output(messages, scratch_path(spark, "surge_alerts"), baseline)
    )
