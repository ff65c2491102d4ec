"""Streaming job for the JSON topic: three count tables that are complete after every batch.

Unlike the CSV job, it never drops late data: a late record updates the window it belongs to.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.functions.times import DAY, MINUTE, utc_date
from logtally.metrics import BY_AGENT, BY_DAY, BY_IP, Metric
from logtally.operators.counts import flatten_window, window_counts
from logtally.operators.frames import union_all
from logtally.session import map_concurrently
from logtally.sinks.folders import SnapshotFolder
from logtally.sinks.versioned import (
    TimePartitioning,
    by_day,
    read_versioned,
    sum_rollup,
)
from logtally.sources.records import parse_json
from logtally.sources.topics import Topic, open_table_topic, stream_table
from logtally.streaming.outputs import DeltaOutput, Output, TableOutput
from logtally.streaming.supervisor import run_available_now, run_outputs
from logtally.workspace import create_scratch_folder

TableFormat = Literal["parquet", "delta"]


@dataclass(frozen=True)
class CountTable:
    """A table of (window, the metric's key, connection_count) for windows of ``length``."""

    name: str
    metric: Metric
    length: timedelta


IP_COUNTS = CountTable("ip_counts", BY_IP, 5 * MINUTE)
AGENT_COUNTS = CountTable("agent_counts", BY_AGENT, 5 * MINUTE)
DAILY_COUNTS = CountTable("daily_counts", BY_DAY, DAY)
COUNT_TABLES = (IP_COUNTS, AGENT_COUNTS, DAILY_COUNTS)


def count_table_output(
    records: DataFrame,
    root: str,
    table: CountTable,
    table_format: TableFormat = "parquet",
    partitioning: TimePartitioning = by_day,
) -> Output:
    """Build the output for one count table. With Parquet, each batch writes only its own counts."""
    folder = f"{root}/{table.name}"
    keys = table.metric.keys
    if table_format == "delta":
        return DeltaOutput(window_counts(records, table.length, keys), folder)
    return TableOutput(
        records.select("event_time", *keys),
        folder,
        summarise=lambda batch: window_counts(batch, table.length, keys),
        rollup=sum_rollup("window", *keys),
        partition_by=partitioning("window.start") if keys else None,
    )


def run_json_tables(
    spark: SparkSession,
    topic: Topic,
    root: str,
    interval: timedelta | None = None,
    stop: threading.Event | None = None,
    tables: Sequence[CountTable] = COUNT_TABLES,
    table_format: TableFormat = "parquet",
    partitioning: TimePartitioning = by_day,
) -> None:
    """Run the job or resume it from its checkpoints; see ``run_outputs`` for stop conditions."""
    records = parse_json(topic.stream(spark, root))
    outputs = [
        count_table_output(records, root, table, table_format, partitioning)
        for table in tables
    ]
    run_outputs(outputs, interval, stop)


def read_count_table(spark: SparkSession, root: str, table: CountTable) -> DataFrame:
    """Read the latest version of a table, whether it is stored as Delta or versioned Parquet."""
    folder = f"{root}/{table.name}"
    if FileStore(spark).exists(f"{folder}/_delta_log"):
        return spark.read.load(folder, "delta")
    return read_versioned(spark, folder)


class ParquetTableExporter:
    """Exports the job's three tables as plain Parquet folders under ``target``.

    Any tool can read them by path. Each export is a full rewrite, so publish only as often as
    readers need, not after every batch. A failed export leaves each table intact at either its old
    or its new version.
    """

    def __init__(self, spark: SparkSession, root: str, target: str):
        self._spark, self._root = spark, root
        self._copies = {
            table: SnapshotFolder(spark, f"{target}/{table.name}")
            for table in COUNT_TABLES
        }

    def publish(self) -> None:
        def export_table(table: CountTable) -> None:
            self._copies[table].replace(
                read_count_table(self._spark, self._root, table)
            )

        map_concurrently(self._spark, export_table, COUNT_TABLES)

    def read(self) -> DataFrame:
        """Read the exported tables with the same schema as ``read_json_tables``."""
        return _union_count_tables(
            lambda table: self._spark.read.parquet(self._copies[table].folder)
        )


def read_json_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all three tables as (metric, window_start, window_end, dimension, connection_count)."""
    return _union_count_tables(lambda table: read_count_table(spark, root, table))


def _union_count_tables(read: Callable[[CountTable], DataFrame]) -> DataFrame:
    return union_all(
        flatten_window(read(table)).select(
            F.lit(table.metric.name).alias("metric"),
            "window_start",
            "window_end",
            table.metric.dimension,
            "connection_count",
        )
        for table in COUNT_TABLES
    )


def describe_json_tables(spark: SparkSession, root: str) -> DataFrame:
    """Return each table's daily row count and connection total.

    The totals match across tables once all of them have caught up.
    """
    event_date = utc_date("window_start").alias("event_date")
    daily_groups = read_json_tables(spark, root).groupBy("metric", event_date)
    return daily_groups.agg(
        F.count("*").alias("row_count"),
        F.sum("connection_count").alias("connection_total"),
    )


def json_stream_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic into its three count tables, and return their contents."""
    root = create_scratch_folder(spark, "json_tables")
    run_json_tables(spark, open_table_topic(spark, data_dir, "json_messages"), root)
    return read_json_tables(spark, root)


def _run_single_table(
    spark: SparkSession, data_dir: str, table: CountTable
) -> DataFrame:
    records = parse_json(stream_table(spark, data_dir, "json_messages"))
    root = create_scratch_folder(spark, table.name)
    return flatten_window(run_available_now(count_table_output(records, root, table)))


def five_minute_ip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic and return five-minute counts per IP."""
    return _run_single_table(spark, data_dir, IP_COUNTS)


def five_minute_agent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic and return five-minute counts per user agent."""
    return _run_single_table(spark, data_dir, AGENT_COUNTS)


def daily_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic and return daily counts."""
    return _run_single_table(spark, data_dir, DAILY_COUNTS)
