"""Archive data quality checks for inconsistent IP formats and time zone errors that distort reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.addresses import normalize_address
from logtally.functions.times import parse_time
from logtally.operators.counts import count_by
from logtally.operators.frames import with_columns_once
from logtally.sources.archive import archive_rows


def merge_spellings(rows: DataFrame) -> DataFrame:
    """Count connections per normalized IP address, grouping invalid addresses under null.

    scattered_count covers all but the most frequent raw form: the connections a report on the raw ip
    would miss. Rows are pre-aggregated by raw value, so each distinct value is normalized once.
    """
    raw_ip_counts = count_by(rows, "ip").withColumn(
        "address", normalize_address(F.col("ip"))
    )
    return raw_ip_counts.groupBy("address").agg(
        F.sum("connection_count").alias("connection_count"),
        F.count("*").alias("spelling_count"),
        (F.sum("connection_count") - F.max("connection_count")).alias(
            "scattered_count"
        ),
    )


def find_time_shifted_files(rows: DataFrame) -> DataFrame:
    """Find files whose stored event_time differs from the logged time, with the offset in seconds.

    An archiver that parsed timestamps in its local time zone shifts a whole file by a fixed offset.
    This project's jobs ignore the stored column, but other consumers get incorrect hours and dates.
    """
    stored_time = parse_time(F.col("event_time"))
    logged_time = parse_time(F.col("timestamp"))
    with_shift = with_columns_once(
        rows, {"shift": F.unix_seconds(stored_time) - F.unix_seconds(logged_time)}
    )
    nonzero_shift = F.nullifzero("shift")
    file_stats = with_shift.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count(nonzero_shift).alias("shifted_count"),
        F.min(nonzero_shift).alias("least_shift_seconds"),
        F.max(nonzero_shift).alias("greatest_shift_seconds"),
    )
    return file_stats.filter(F.col("shifted_count") > 0)


def canonical_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived connections per IP after stripping ports, padding and proxy lists."""
    return merge_spellings(archive_rows(spark, data_dir))


def archive_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archive files whose stored timestamps were written in the wrong time zone."""
    return find_time_shifted_files(archive_rows(spark, data_dir))
