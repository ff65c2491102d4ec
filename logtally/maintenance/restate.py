"""Maintain a report of connections per day and user agent, restating days as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import utc_date
from logtally.operators.counts import count_by, sum_where
from logtally.operators.frames import filter_not_null
from logtally.sinks.versioned import UpdateId, Partitioning, VersionedTable
from logtally.sources.archive import archive_records
from logtally.sources.records import parse_csv
from logtally.sources.tables import read_messages
from logtally.workspace import scratch_path


def apply_delivery(records: DataFrame, folder: str, delivery_id: str) -> DataFrame:
    """Merge ``records`` into the report in ``folder``, rewriting only the affected day partitions.

    The merge is idempotent per ``delivery_id``. Returns the days last restated by this delivery,
    with each user agent's count before and after.
    """
    group_keys = ["event_date", "browser"]
    dated = filter_not_null(records, "event_time").withColumn(
        "event_date", utc_date("event_time")
    )
    new_counts = count_by(dated, *group_keys).withColumns(
        {"previous_count": F.lit(0).cast("long"), "delivery": F.lit(delivery_id)}
    )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(
            F.sum("connection_count").alias("connection_count"),
            sum_where(F.col("delivery") != delivery_id).alias("previous_count"),
            F.lit(delivery_id).alias("delivery"),
        )

    partitioning = Partitioning("utc_day", F.col("event_date"))
    report = VersionedTable(records.sparkSession, folder, partitioning)
    report.create(new_counts.schema)
    report.merge(new_counts, merge_counts, UpdateId(f"delivery {delivery_id}"))
    restated = report.read().filter(F.col("delivery") == delivery_id)
    return restated.select(*group_keys, "previous_count", "connection_count")


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from the archive, then correct it with the CSV topic's records."""
    folder = scratch_path(spark, "daily_agents")
    apply_delivery(archive_records(spark, data_dir), folder, "archive")
    late_records = parse_csv(read_messages(spark, data_dir, "csv_messages"))
    return apply_delivery(late_records, folder, "topic")
