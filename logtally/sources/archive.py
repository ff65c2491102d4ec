"""Readers for the raw archive: unmodified log records in CSV files or the raw_archive table."""

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.records import RECORD_COLUMNS, with_event_time
from logtally.sources.tables import read_table

# Spark's CSV defaults trim whitespace, rewrite line breaks and split records on them. Using these
# options for both writes and reads lets strings round-trip unchanged, except that empty strings
# are read back as null.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
ARCHIVE_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)


def read_csv_archive(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a CSV archive folder, or selected files, with every column as a string.

    In a streaming sink's folder, Spark reads only committed files, so the result is a consistent
    snapshot even while the stream is running.
    """
    return spark.read.schema(ARCHIVE_SCHEMA).options(**CSV_OPTIONS).csv(paths)


def read_parquet_archive(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the raw log fields from a Parquet archive folder, or from selected files."""
    return spark.read.load(
        paths, "parquet", "timestamp string, ip string, browser string"
    )


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw_archive table with the CSV archive's column names, plus file_id."""
    return read_table(spark, data_dir, "raw_archive").withColumnRenamed(
        "log_time", "timestamp"
    )


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw_archive table and recompute event_time from the logged timestamp.

    The stored event_time depends on the time zone of the machine that archived the row.
    """
    return with_event_time(archive_rows(spark, data_dir))
