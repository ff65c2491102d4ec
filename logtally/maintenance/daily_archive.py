"""Storage and retention of the archive as a typed, date-partitioned Parquet table."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore, list_files
from logtally.functions.times import utc_date
from logtally.maintenance.reclaim import reclaim_storage
from logtally.operators.counts import count_by, sum_by
from logtally.sinks.folders import make_backup_path, save_parquet
from logtally.sinks.ledger import Ledger
from logtally.sources.archive import archive_records
from logtally.sources.records import RECORD_COLUMNS
from logtally.workspace import create_scratch_staging, scratch_path

_SCHEMA = (
    "timestamp string, ip string, browser string, event_time timestamp, event_date date"
)
_SUMMARY_SCHEMA = "event_date date, browser string, connection_count long"
_DAY_FOLDER = re.compile(r"event_date=(\d{4}-\d\d-\d\d)")


def write_daily_archive(records: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with the records partitioned by event_date and return the table."""
    dated_df = records.select(
        *RECORD_COLUMNS, utc_date("event_time").alias("event_date")
    )
    return save_parquet(dated_df, folder, ["event_date"])


def read_daily_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive table. Filters on event_date benefit from partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(folder)


def describe_days(archive_df: DataFrame) -> DataFrame:
    """Return each partition's row count, distinct IP and user agent counts, and time range."""
    return archive_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ip").alias("ip_count"),
        F.count_distinct("browser").alias("agent_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def expire_days(
    spark: SparkSession, folder: str, summary_folder: str, cutoff_date: date
) -> int:
    """Expire partitions before ``cutoff_date``, retaining their counts per user agent.

    The counts are committed first, along with a table of the files they cover. Only then is each
    partition moved to ``_replaced`` for its owner to delete. A rerun after an interruption therefore
    never double-counts, and late-arriving records for an expired day are added to the summary.
    Retained partitions are never read. Returns the number of partitions expired.
    """
    store = FileStore(spark)
    expired_partitions = [
        name
        for name in store.names(folder)
        if (match := _DAY_FOLDER.fullmatch(name)) and match[1] < cutoff_date.isoformat()
    ]
    if expired_partitions:
        _summarise_new_files(spark, folder, summary_folder, cutoff_date)
        backup_path = make_backup_path(folder)
        for partition in expired_partitions:
            store.move(f"{folder}/{partition}", f"{backup_path}/{partition}")
        # Pick up files that arrived between the aggregation and the move.
        _summarise_new_files(spark, backup_path, summary_folder, cutoff_date)
    return len(expired_partitions)


def _summarise_new_files(
    spark: SparkSession, folder: str, summary_folder: str, cutoff_date: date
) -> None:
    ledger = Ledger.load(spark, summary_folder)
    day = F.regexp_extract("file", _DAY_FOLDER.pattern, 1)
    expired_files = list_files(spark, folder).filter(
        (day != "") & (day < cutoff_date.isoformat())
    )
    if unprocessed_files := ledger.uncovered(expired_files):
        reader = spark.read.schema(_SCHEMA).option("basePath", folder)
        df = reader.parquet(*(f"{folder}/{name}" for name in unprocessed_files))
        with ledger.adding(unprocessed_files) as segment:
            count_by(df, "event_date", "browser").write.parquet(segment)


def read_expired_summary(spark: SparkSession, summary_folder: str) -> DataFrame:
    """Return (event_date, browser, connection_count) for all expired data, with no IP addresses."""
    segments = Ledger.load(spark, summary_folder).segments
    return sum_by(
        spark.read.schema(_SUMMARY_SCHEMA).parquet(*segments), "event_date", "browser"
    )


def partition_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the text archive to a date-partitioned table and return per-partition statistics."""
    records = archive_records(spark, data_dir)
    return describe_days(
        write_daily_archive(records, scratch_path(spark, "daily_archive"))
    )


def archive_retention(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 24)
) -> DataFrame:
    """Purge expired partitions from an archive copy and count both tiers by day and user agent."""
    staging = create_scratch_staging(spark, "retention")
    archive_path = f"{staging.path}/archive"
    summary_path = f"{staging.path}/summary"
    write_daily_archive(archive_records(spark, data_dir), archive_path)
    expire_days(spark, archive_path, summary_path, cutoff_date)
    reclaim_storage(spark, staging, [archive_path])
    retained_counts = count_by(
        read_daily_archive(spark, archive_path), "event_date", "browser"
    )
    expired_counts = read_expired_summary(spark, summary_path)
    return expired_counts.select(F.lit("summary").alias("tier"), "*").union(
        retained_counts.select(F.lit("raw"), "*")
    )
