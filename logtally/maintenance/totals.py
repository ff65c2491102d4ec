"""All-time totals per IP, updated incrementally from new archive files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import list_files
from logtally.sinks.ledger import Ledger
from logtally.sources.archive import read_csv_archive
from logtally.sources.records import with_event_time

ArchiveReader = Callable[[SparkSession, str | list[str]], DataFrame]

_SCHEMA = "ip string, connection_count long, added_count long, first_seen timestamp, last_seen timestamp"


def update_ip_totals(
    spark: SparkSession,
    archive_folder: str,
    totals_folder: str,
    read_archive: ArchiveReader = read_csv_archive,
) -> int:
    """Merge unprocessed archive files into the totals, and return the number of files added.

    The new totals and the list of processed files are committed atomically, so a repeated or
    interrupted run never counts a file twice. Only the latest segment is ever read again.
    """
    ledger = Ledger.load(spark, totals_folder)
    new_files = ledger.uncovered(list_files(spark, archive_folder))
    new_rows = read_archive(spark, [f"{archive_folder}/{name}" for name in new_files])
    increments = with_event_time(new_rows).select(
        "ip",
        F.lit(1).alias("connection_count"),
        F.lit(1).alias("added_count"),
        F.col("event_time").alias("first_seen"),
        F.col("event_time").alias("last_seen"),
    )
    previous_totals = _read_totals(ledger).withColumn("added_count", F.lit(0))
    totals = (
        previous_totals.unionByName(increments)
        .groupBy("ip")
        .agg(
            F.sum("connection_count").alias("connection_count"),
            F.sum("added_count").alias("added_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    with ledger.adding(new_files, absorbing=len(ledger.segments)) as segment_path:
        totals.write.parquet(segment_path)
    return len(new_files)


def read_ip_totals(spark: SparkSession, totals_folder: str) -> DataFrame:
    """Read each IP's connection total, count added by the last run, and first/last seen times."""
    return _read_totals(Ledger.load(spark, totals_folder))


def _read_totals(ledger: Ledger) -> DataFrame:
    return ledger.spark.read.schema(_SCHEMA).parquet(*ledger.segments)
