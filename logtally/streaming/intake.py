"""Ingest both topics into typed tables: unified across formats, or validated with a quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import is_blank
from logtally.functions.times import parse_epoch
from logtally.operators.frames import filter_not_null
from logtally.sources.records import union_feeds, parse_csv, parse_json, parse_mixed
from logtally.sources.topics import stream_both_tables
from logtally.streaming.outputs import AppendOutput
from logtally.streaming.supervisor import run_available_now, run_outputs
from logtally.streaming.watermarks import is_future_dated
from logtally.workspace import scratch_path

_MESSAGE_KEY = ["feed", "msg_partition", "msg_offset"]
_TYPED_FIELDS = ["event_time", "ip", "browser"]


def unified_output(
    csv_messages: DataFrame, json_messages: DataFrame, folder: str
) -> AppendOutput:
    """Build one output for all messages with an event time, regardless of format or topic."""
    records = filter_not_null(
        parse_mixed(union_feeds(csv_messages, json_messages)), "event_time"
    )
    return AppendOutput(
        records.select(*_MESSAGE_KEY, "record_format", *_TYPED_FIELDS), folder
    )


def rejection_reason() -> Column:
    """Return the first validation failure for a parsed message, or null if it is valid."""
    return (
        F.when(F.zeroifnull(F.octet_length("payload")) == 0, "no_payload")
        .when(~F.col("is_well_formed"), "malformed")
        .when(F.isnull("event_time"), "bad_time")
        .when(is_future_dated(), "future_time")
        .when(is_blank(F.col("ip")), "no_ip")
        .when(is_blank(F.col("browser")), "no_agent")
    )


def validation_output(
    csv_messages: DataFrame, json_messages: DataFrame, folder: str
) -> AppendOutput:
    """Build an output that splits both topics into a table's accepted and quarantined partitions.

    Both are committed atomically, so every processed message is in exactly one partition.
    Quarantined messages retain their raw payload so they can be repaired and replayed.
    """
    records = union_feeds(parse_csv(csv_messages), parse_json(json_messages))
    is_accepted = F.isnull("reason")
    validated = records.withColumn("reason", rejection_reason()).select(
        *_MESSAGE_KEY,
        "broker_time",
        *_TYPED_FIELDS,
        "reason",
        F.when(~is_accepted, F.col("payload")).alias("payload"),
        F.when(is_accepted, "accepted").otherwise("quarantined").alias("outcome"),
    )
    return AppendOutput(validated, folder, partition_by=["outcome"])


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed records accepted by ``validation_output``."""
    columns_ddl = "event_time timestamp, ip string, browser string"
    return _read_outcome(spark, folder, "accepted", columns_ddl)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages rejected by ``validation_output``, with their reason and raw payload."""
    return _read_outcome(spark, folder, "quarantined", "reason string, payload binary")


def _read_outcome(
    spark: SparkSession, folder: str, outcome: str, columns_ddl: str
) -> DataFrame:
    metadata_ddl = (
        "feed string, msg_partition long, msg_offset long, broker_time timestamp"
    )
    table = spark.read.schema(f"{metadata_ddl}, {columns_ddl}, outcome string").parquet(
        folder
    )
    return table.filter(F.col("outcome") == outcome).drop("outcome")


def recover_quarantined(quarantined: DataFrame) -> DataFrame:
    """Return the connection records that can be recovered from quarantined messages.

    Each payload is reparsed in its detected format and must yield a well-formed record with an IP.
    time_source is 'logged' for a valid timestamp, 'epoch' for an epoch number, or 'broker' if the
    timestamp is unusable and broker time is the fallback. Rows with a non-blank timestamp that has
    no digits are dropped as header or comment lines.
    """
    records = parse_mixed(quarantined).filter(
        F.col("is_well_formed")
        & ~is_blank(F.col("ip"))
        & (is_blank(F.col("timestamp")) | F.col("timestamp").rlike(r"\d"))
    )
    with_parsed_time = records.withColumns(
        {
            "time_source": F.when(F.isnotnull("event_time"), "logged").otherwise(
                "epoch"
            ),
            "event_time": F.coalesce("event_time", parse_epoch(F.col("timestamp"))),
        }
    )
    has_valid_time = ~is_future_dated()
    return with_parsed_time.select(
        *_MESSAGE_KEY,
        "reason",
        F.when(has_valid_time, F.col("time_source"))
        .otherwise("broker")
        .alias("time_source"),
        F.when(has_valid_time, F.col("event_time"))
        .otherwise(F.col("broker_time"))
        .alias("event_time"),
        "ip",
        "browser",
    )


def unify_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into one typed table with normalized user agent strings."""
    topics = stream_both_tables(spark, data_dir)
    return run_available_now(unified_output(*topics, scratch_path(spark, "records")))


def _build_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = scratch_path(spark, "validation")
    run_outputs([validation_output(*stream_both_tables(spark, data_dir), folder)])
    return read_quarantine(spark, folder)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both topics, and return quarantined messages with their reason and payload size."""
    payload_bytes = (
        F.zeroifnull(F.octet_length("payload")).cast("long").alias("payload_bytes")
    )
    return _build_quarantine(spark, data_dir).select(
        *_MESSAGE_KEY, "reason", payload_bytes
    )


def salvage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both topics, then recover connection records from the quarantined messages."""
    return recover_quarantined(_build_quarantine(spark, data_dir))
