"""The Parquet tables of a data folder, each stored as ``<name>.parquet`` (a file or a folder)."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "msg_partition long, msg_offset long, broker_time timestamp, payload binary"
)

SCHEMAS = {
    "csv_messages": MESSAGE_SCHEMA,
    "json_messages": MESSAGE_SCHEMA,
    "raw_archive": "file_id long, log_time string, ip string, browser string, event_time string",
    "metric_lines": "file_id long, line_no long, line_text string",
    "hourly_history": (
        "file_id long, time_window struct<start_time:timestamp, end_time:timestamp>, "
        "ip string, connection_count long"
    ),
    "stored_files": (
        "file_id long, folder string, file_name string, byte_size long, "
        "modified_at timestamp, is_committed boolean"
    ),
    "ip_labels": "ip string, is_bot boolean, reviewed_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the CSV or JSON topic table, repartitioned so that parsing uses all cores."""
    return repartition_messages(
        read_table(spark, data_dir, name), spark.sparkContext.defaultParallelism
    )


def repartition_messages(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition messages evenly. Parsing costs about ten times as much as the shuffle."""
    return messages.repartition(num_partitions, "msg_partition", "msg_offset")
