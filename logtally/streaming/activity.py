"""Per-IP streaming aggregations of the CSV topic: distinct connections, hourly peaks, sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import HOUR, MINUTE, format_duration, shift_time
from logtally.operators.counts import count_by
from logtally.operators.frames import filter_not_null
from logtally.sources.metric_files import JSON_OPTIONS
from logtally.sources.records import parse_csv
from logtally.sources.topics import stream_table
from logtally.streaming.outputs import AppendOutput
from logtally.streaming.supervisor import run_available_now
from logtally.streaming.watermarks import DEFAULT_DELAY, to_event_time, with_watermark
from logtally.workspace import scratch_path

# Without this, Spark shuffles all records for an IP to one task before merging sessions.
_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def distinct_counts_output(
    messages: DataFrame, folder: str, delay: timedelta = DEFAULT_DELAY
) -> AppendOutput:
    """Count deduplicated connections per IP in each closed one-minute window.

    Deduplication uses grouping rather than ``dropDuplicates``: duplicates are combined before the
    shuffle, and a record stays in state for exactly as long as its window is open.
    """
    records = with_watermark(parse_csv(messages), delay)
    minute_window = F.window("clock", format_duration(MINUTE))
    connections = count_by(records, minute_window, "event_time", "ip", "browser")
    counts = count_by(
        connections, F.window("window", format_duration(MINUTE)), "ip"
    ).select(
        to_event_time("window.start").alias("window_start"), "ip", "connection_count"
    )
    return AppendOutput(counts, folder, "json", JSON_OPTIONS)


def hourly_peaks_output(
    messages: DataFrame, folder: str, delay: timedelta = DEFAULT_DELAY
) -> AppendOutput:
    """Compute the total, active minutes and earliest peak minute per IP for each closed hour.

    Minute and hour aggregations are chained in one query, so an open hour is one state row per IP.
    """
    records = with_watermark(parse_csv(messages), delay)
    minute_counts = count_by(
        records, F.window("clock", format_duration(MINUTE)), "ip"
    ).withColumn("minute", to_event_time("window.start"))
    hourly_stats = minute_counts.groupBy(
        F.window("window", format_duration(HOUR)), "ip"
    ).agg(
        F.sum("connection_count").alias("connection_count"),
        F.count("*").alias("active_minutes"),
        F.max("connection_count").alias("peak_minute_count"),
        F.min(F.struct(-F.col("connection_count"), "minute"))["minute"].alias(
            "peak_minute"
        ),
    )
    peaks = hourly_stats.select(
        to_event_time("window.start").alias("hour_start"), *hourly_stats.columns[1:]
    )
    return AppendOutput(peaks, folder, "json", JSON_OPTIONS)


def sessions_output(
    messages: DataFrame,
    folder: str,
    delay: timedelta = DEFAULT_DELAY,
    session_gap: timedelta = 30 * MINUTE,
) -> AppendOutput:
    """Sessionize records by IP, emitting each session after ``session_gap`` of inactivity."""
    records = with_watermark(filter_not_null(parse_csv(messages), "ip"), delay)
    sessions = count_by(
        records, F.session_window("clock", format_duration(session_gap)), "ip"
    ).select(
        "ip",
        to_event_time("session_window.start").alias("session_start"),
        shift_time(to_event_time("session_window.end"), -session_gap).alias(
            "last_seen"
        ),
        "connection_count",
    )
    return AppendOutput(sessions, folder, settings=_MERGE_SESSIONS_BEFORE_SHUFFLE)


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic into deduplicated connection counts per minute and IP."""
    messages = stream_table(spark, data_dir, "csv_messages")
    return run_available_now(
        distinct_counts_output(messages, scratch_path(spark, "distinct_connections"))
    )


def stream_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic into hourly totals and peak rates per IP."""
    messages = stream_table(spark, data_dir, "csv_messages")
    return run_available_now(
        hourly_peaks_output(messages, scratch_path(spark, "hourly_peaks"))
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic into sessions per IP, using a 30-minute inactivity gap."""
    messages = stream_table(spark, data_dir, "csv_messages")
    return run_available_now(sessions_output(messages, scratch_path(spark, "sessions")))
