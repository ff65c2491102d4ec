"""Hourly counts per IP from the JSON topic, maintained by snapshot or by upsert.

The snapshot job writes a plain Parquet folder that any tool can read, but rewrites the full history
after every batch. The upsert job writes only each batch's counts and can be seeded with existing
history; prefer it once the history is large.
"""

import threading
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import HOUR, floor_time
from logtally.operators.counts import count_by, flatten_window, sum_by, window_counts
from logtally.operators.frames import filter_not_null
from logtally.sinks.versioned import UpdateId, TimePartitioning, by_day, sum_rollup
from logtally.sources.records import parse_json
from logtally.sources.tables import read_table
from logtally.sources.topics import Topic, open_table_topic, stream_table
from logtally.streaming.outputs import SnapshotOutput, TableOutput
from logtally.streaming.supervisor import run_available_now, run_outputs
from logtally.workspace import create_scratch_folder, scratch_path

_SNAPSHOT_SCHEMA = (
    "window struct<start:timestamp, end:timestamp>, ip string, count long"
)
_HOURLY_ROLLUP = sum_rollup(
    "window_start",
    "ip",
    row_status="if(min(row_status) = max(row_status), min(row_status), 'updated')",
)


def hourly_snapshot_output(
    messages: DataFrame, folder: str, checkpoint: str
) -> SnapshotOutput:
    """Build an output that writes full (window, ip, count) snapshots to a plain Parquet folder."""
    counts = window_counts(parse_json(messages), HOUR, ["ip"])
    return SnapshotOutput(
        counts.withColumnRenamed("connection_count", "count"), folder, checkpoint
    )


def run_hourly_table(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    checkpoint: str,
    interval: timedelta | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Run the snapshot job or resume from ``checkpoint``; see ``run_outputs`` for when it stops."""
    output = hourly_snapshot_output(topic.stream(spark, checkpoint), folder, checkpoint)
    run_outputs([output], interval, stop)


def hourly_upsert_output(
    messages: DataFrame,
    folder: str,
    history: DataFrame | None = None,
    partitioning: TimePartitioning = by_day,
) -> TableOutput:
    """Build an output that upserts (window_start, ip, connection_count, row_status) by hour and IP.

    ``history`` contains earlier counts per window_start and ip, and is loaded only once. row_status
    is 'kept' or 'updated' for historical rows, and 'inserted' for rows added by the stream.
    """
    output = TableOutput(
        filter_not_null(parse_json(messages), "event_time").select("event_time", "ip"),
        folder,
        summarise=_count_hours,
        rollup=_HOURLY_ROLLUP,
        partition_by=partitioning("window_start"),
    )
    if history is not None:
        history_counts = sum_by(history, "window_start", "ip").withColumn(
            "row_status", F.lit("kept")
        )
        output.table.create(history_counts.schema, _HOURLY_ROLLUP)
        output.table.add(history_counts, UpdateId("history"))
    return output


def _count_hours(records: DataFrame) -> DataFrame:
    counts = count_by(
        records, floor_time("event_time", HOUR).alias("window_start"), "ip"
    )
    return counts.withColumn("row_status", F.lit("inserted"))


def hourly_ip_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic into a Parquet snapshot of hourly counts per IP."""
    root = create_scratch_folder(spark, "hourly_table")
    topic = open_table_topic(spark, data_dir, "json_messages")
    run_hourly_table(spark, topic, f"{root}/output", f"{root}/checkpoint")
    return flatten_window(spark.read.schema(_SNAPSHOT_SCHEMA).parquet(f"{root}/output"))


def upsert_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON topic into the stored hourly history, and return the full table."""
    history = read_table(spark, data_dir, "hourly_history").withColumn(
        "window_start", F.col("time_window.start_time")
    )
    messages = stream_table(spark, data_dir, "json_messages")
    return run_available_now(
        hourly_upsert_output(messages, scratch_path(spark, "hourly_counts"), history)
    )
