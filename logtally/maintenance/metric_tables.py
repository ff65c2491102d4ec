"""Batch metric tables: backfilled from the archive, or rolled up from stored minute counts."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.functions.times import DAY, HOUR, MINUTE, floor_time
from logtally.maintenance.recount import RUN_PREFIX
from logtally.metrics import BY_AGENT, BY_IP, METRICS, Metric
from logtally.operators.counts import count_by, sum_by
from logtally.operators.frames import filter_not_null
from logtally.session import map_concurrently
from logtally.sinks.folders import list_backups, replacing, save_parquet
from logtally.sources.archive import archive_records
from logtally.sources.metric_files import (
    JSON_OPTIONS,
    as_metric_rows,
    committed_lines,
    read_metric_folders,
    stored_counts,
)
from logtally.streaming.outputs import default_checkpoint_path
from logtally.workspace import materialize, create_scratch_folder, scratch_path

GRAINS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}


def backfill_metrics(records: DataFrame, metrics_root: str) -> None:
    """Overwrite the three metric folders under ``metrics_root`` with counts of all ``records``.

    The output has the same fields as the streaming output, but includes every window and all late
    records. The input is scanned once; daily counts are summed from the per-agent minute counts.
    Folders with a streaming checkpoint are rejected, because the stream's commit log would hide
    the rebuilt files from readers. Recount reports in subfolders are preserved.
    """
    spark = records.sparkSession
    for metric in METRICS:
        checkpoint = default_checkpoint_path(f"{metrics_root}/{metric.folder}")
        if FileStore(spark).exists(checkpoint):
            raise ValueError(
                f"{checkpoint} belongs to a stream; backfill into another root"
            )
    dimensions = filter_not_null(records, "event_time").select(
        floor_time("event_time", MINUTE).alias("window_start"),
        *(F.col(metric.key).alias(metric.name) for metric in (BY_IP, BY_AGENT)),
    )
    unpivoted = dimensions.unpivot("window_start", None, "metric", "dimension")
    minute_counts = materialize(count_by(unpivoted, *unpivoted.columns))

    def write_metric(metric: Metric) -> None:
        if metric.key:
            metric_counts = minute_counts.filter(F.col("metric") == metric.name)
            counts = metric_counts.withColumnRenamed("dimension", metric.key)
        else:
            agent_counts = minute_counts.filter(F.col("metric") == BY_AGENT.name)
            counts = sum_by(
                agent_counts,
                floor_time("window_start", metric.length).alias("window_start"),
            )
        folder = f"{metrics_root}/{metric.folder}"
        with replacing(spark, folder) as staging_path:
            as_metric_rows(counts, metric).write.options(**JSON_OPTIONS).json(
                staging_path
            )
        _restore_reports(FileStore(spark), folder)

    map_concurrently(spark, write_metric, METRICS)


def _restore_reports(file_store: FileStore, folder: str) -> None:
    """Restore recount reports from every backup, so a rerun also recovers from a crash here."""
    for backup in reversed(list_backups(file_store, folder)):
        for name in file_store.names(backup):
            if name.startswith(RUN_PREFIX) and not file_store.exists(
                f"{folder}/{name}"
            ):
                file_store.move(f"{backup}/{name}", f"{folder}/{name}")


def roll_up(counts: DataFrame, grains: Mapping[str, timedelta] = GRAINS) -> DataFrame:
    """Sum stored minute counts per IP and user agent into coarser windows, at every grain."""
    keyed_counts = counts.filter(F.col("metric").isin(BY_IP.name, BY_AGENT.name))
    minute_counts = sum_by(
        keyed_counts, "metric", "dimension", floor_time("time", MINUTE).alias("minute")
    )
    window_starts = {
        grain: floor_time("minute", duration) for grain, duration in grains.items()
    }
    windows = minute_counts.withColumns(window_starts).unpivot(
        ["metric", "dimension", "connection_count"],
        list(grains),
        "grain",
        "window_start",
    )
    return windows.groupBy("metric", "grain", "window_start", "dimension").agg(
        F.sum("connection_count").alias("connection_count"),
        F.count("*").alias("active_minutes"),
    )


def save_rollups(metric_lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with rollups of ``metric_lines``, partitioned by metric and grain."""
    return save_parquet(
        roll_up(stored_counts(metric_lines)), folder, ["metric", "grain"]
    )


def backfill_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three metric folders from the archive, and return their contents."""
    metrics_root = create_scratch_folder(spark, "backfill")
    backfill_metrics(archive_records(spark, data_dir), metrics_root)
    return read_metric_folders(spark, metrics_root)


def rollup_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save five-minute, hourly and daily rollups of the minute counts, by metric and grain."""
    return save_rollups(
        committed_lines(spark, data_dir), scratch_path(spark, "rollups")
    )
