"""Streaming job for the CSV topic: a raw archive and append-only counts by IP, user agent and day.

The job writes ``raw`` and three ``metrics`` folders under its root. The archive retains every
record, including the malformed and late records excluded from the counts, so the batch recount can
correct the streaming results.
"""

import threading
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.metrics import BY_AGENT, BY_DAY, BY_IP, METRICS, Metric
from logtally.operators.counts import count_by
from logtally.operators.frames import union_all
from logtally.sources.archive import CSV_OPTIONS, read_csv_archive
from logtally.sources.metric_files import (
    JSON_OPTIONS,
    as_metric_rows,
    read_metric_folders,
)
from logtally.sources.records import RECORD_COLUMNS, parse_csv
from logtally.sources.topics import Topic, open_table_topic, stream_table
from logtally.streaming.lag import lag_report
from logtally.streaming.outputs import AppendOutput, default_checkpoint_path
from logtally.streaming.supervisor import run_available_now, run_outputs
from logtally.streaming.watermarks import (
    DEFAULT_DELAY,
    closed_window_counts,
    is_future_dated,
    open_window_counts,
)
from logtally.workspace import create_scratch_folder

# Fields may contain line breaks, so archive files are not splittable. This caps their size.
_RECORDS_PER_ARCHIVE_FILE = 1_000_000
_FUTURE_RECORD_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "broker_time",
    "event_time",
    "ip",
)


def archive_folder(root: str) -> str:
    return f"{root}/raw"


def metrics_folder(root: str) -> str:
    return f"{root}/metrics"


def archive_output(records: DataFrame, root: str) -> AppendOutput:
    """Build an output that appends every record to CSV files with a header."""
    options = CSV_OPTIONS | {"maxRecordsPerFile": str(_RECORDS_PER_ARCHIVE_FILE)}
    return AppendOutput(
        records.select(RECORD_COLUMNS), archive_folder(root), "csv", options
    )


def metric_output(
    records: DataFrame, root: str, metric: Metric, delay: timedelta = DEFAULT_DELAY
) -> AppendOutput:
    """Build an output that appends a metric's closed windows as JSON Lines.

    The watermark delay is the larger of ``delay`` and the window length.
    """
    counts = closed_window_counts(
        records, metric.length, metric.keys, max(delay, metric.length)
    )
    folder = f"{metrics_folder(root)}/{metric.folder}"
    return AppendOutput(as_metric_rows(counts, metric), folder, "json", JSON_OPTIONS)


def csv_metrics_outputs(
    messages: DataFrame,
    root: str,
    delay: timedelta = DEFAULT_DELAY,
    clock_tolerance: timedelta | None = None,
) -> list[AppendOutput]:
    """Parse CSV messages and build the job's outputs; see ``record_outputs``."""
    return record_outputs(parse_csv(messages), root, METRICS, delay, clock_tolerance)


def record_outputs(
    records: DataFrame,
    root: str,
    metrics: Sequence[Metric] = METRICS,
    delay: timedelta = DEFAULT_DELAY,
    clock_tolerance: timedelta | None = None,
) -> list[AppendOutput]:
    """Build the archive output and one output per metric from parsed CSV or JSON records.

    If ``clock_tolerance`` is set, records whose event time exceeds their arrival time by more than
    the tolerance are archived but not counted, so they cannot advance the watermark. An additional
    output writes these future-dated records to the ``ahead`` folder.
    """
    outputs, metric_records = [archive_output(records, root)], records
    if clock_tolerance is not None:
        is_future = is_future_dated(clock_tolerance)
        metric_records = records.filter(~is_future)
        outputs.append(
            AppendOutput(
                records.filter(is_future).select(*_FUTURE_RECORD_COLUMNS),
                f"{root}/ahead",
            )
        )
    return [
        *outputs,
        *(metric_output(metric_records, root, metric, delay) for metric in metrics),
    ]


def run_csv_metrics(
    spark: SparkSession,
    topic: Topic,
    root: str,
    interval: timedelta | None = None,
    stop: threading.Event | None = None,
    delay: timedelta = DEFAULT_DELAY,
    clock_tolerance: timedelta | None = None,
) -> None:
    """Run the job or resume it from its checkpoints; see ``run_outputs`` for stop conditions."""
    outputs = csv_metrics_outputs(
        topic.stream(spark, root), root, delay, clock_tolerance
    )
    run_outputs(outputs, interval, stop)


def read_csv_metrics(
    spark: SparkSession, root: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Read the job's metrics, plus a 'raw' metric with the archive's row count.

    If the job ran with a clock tolerance, 'ahead' is the number of records that exceeded it.
    """
    dfs_by_name = {"raw": read_csv_archive(spark, archive_folder(root))}
    if FileStore(spark).exists(f"{root}/ahead"):
        dfs_by_name["ahead"] = spark.read.schema("msg_offset long").parquet(
            f"{root}/ahead"
        )
    totals = (
        count_by(df).withColumn("metric", F.lit(name))
        for name, df in dfs_by_name.items()
    )
    counts = read_metric_folders(spark, metrics_folder(root), metrics)
    return counts.unionByName(union_all(totals), allowMissingColumns=True)


def read_lag(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Return the consumer lag of the archive ('raw') and each metric; see ``lag_report``."""
    folders = {"raw": archive_folder(root)}
    folders |= {
        metric.name: f"{metrics_folder(root)}/{metric.folder}" for metric in METRICS
    }
    return lag_report(
        spark, topic, {name: default_checkpoint_path(folders[name]) for name in folders}
    )


def read_open_windows(spark: SparkSession, root: str) -> DataFrame:
    """Read the counts of windows not yet emitted, with the same column names as the metrics.

    A daily window is emitted only after the next day ends, so use this to see today's total.
    """

    def read_metric_state(metric: Metric) -> DataFrame:
        checkpoint = default_checkpoint_path(f"{metrics_folder(root)}/{metric.folder}")
        return open_window_counts(spark, checkpoint, metric.keys).select(
            F.lit(metric.name).alias("metric"),
            "window_start",
            metric.dimension,
            "connection_count",
        )

    return union_all(map(read_metric_state, METRICS))


def csv_stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic into its archive and metric folders, and return the resulting counts."""
    root = create_scratch_folder(spark, "csv_metrics")
    run_csv_metrics(spark, open_table_topic(spark, data_dir, "csv_messages"), root)
    return read_csv_metrics(spark, root)


def raw_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic into an archive, and read back all archived records."""
    records = parse_csv(stream_table(spark, data_dir, "csv_messages"))
    return run_available_now(
        archive_output(records, create_scratch_folder(spark, "archive"))
    )


def stream_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic's three metrics, and return the windows that are still open."""
    root = create_scratch_folder(spark, "open_windows")
    records = parse_csv(stream_table(spark, data_dir, "csv_messages"))
    run_outputs([metric_output(records, root, metric) for metric in METRICS])
    return read_open_windows(spark, root)


def _run_single_metric(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    records = parse_csv(stream_table(spark, data_dir, "csv_messages"))
    return run_available_now(
        metric_output(records, create_scratch_folder(spark, metric.folder), metric)
    )


def minute_counts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic and return counts per IP for closed one-minute windows."""
    return _run_single_metric(spark, data_dir, BY_IP)


def minute_counts_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic and return counts per user agent for closed one-minute windows."""
    return _run_single_metric(spark, data_dir, BY_AGENT)


def closed_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic and return counts for closed daily windows."""
    return _run_single_metric(spark, data_dir, BY_DAY)
