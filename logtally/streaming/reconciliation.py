"""Reconcile the CSV job's per-minute counts against its raw archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import MINUTE, floor_time, shift_time, utc_date
from logtally.metrics import BY_IP
from logtally.operators.counts import sum_where
from logtally.sources.archive import read_csv_archive
from logtally.sources.metric_files import read_metric_folder
from logtally.sources.records import with_event_time
from logtally.streaming.csv_metrics import archive_folder, metrics_folder
from logtally.streaming.watermarks import DEFAULT_DELAY
from logtally.workspace import materialize


def reconcile(
    spark: SparkSession, root: str, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Break down each day's archived records into streamed, late and pending counts.

    Pending records belong to windows that are still open. Late records are those missing from a
    closed window's emitted counts. Records without an event time are grouped under a null date.
    Both outputs should be at the same source offset, as they are once the job has caught up or
    finished.
    """
    archive = with_event_time(read_csv_archive(spark, archive_folder(root)))
    archive_counts = materialize(
        archive.groupBy(floor_time("event_time", MINUTE).alias("window_start")).agg(
            F.count("*").alias("archived"), F.max("event_time").alias("latest")
        )
    )
    watermark = archive_counts.select(shift_time(F.max("latest"), -delay)).scalar()
    archive_windows = archive_counts.withColumn(
        "is_closed", shift_time("window_start", MINUTE) <= watermark
    )
    emitted_counts = read_metric_folder(spark, metrics_folder(root), BY_IP).drop("ip")
    streamed_count = F.zeroifnull(F.sum("connection_count"))
    combined = archive_windows.unionByName(emitted_counts, allowMissingColumns=True)
    return combined.groupBy(utc_date("window_start").alias("event_date")).agg(
        F.zeroifnull(F.sum("archived")).alias("batch_count"),
        streamed_count.alias("streamed_count"),
        (sum_where(F.col("is_closed"), "archived") - streamed_count).alias(
            "late_count"
        ),
        sum_where(~F.col("is_closed"), "archived").alias("pending_count"),
    )
