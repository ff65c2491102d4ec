"""Replay the archive as a time-ordered JSON topic, to run the JSON jobs on historical data."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.functions.text import unquote
from logtally.operators.fingerprints import compute_fingerprint
from logtally.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from logtally.sinks.folders import replacing
from logtally.sources.archive import archive_rows
from logtally.sources.records import RECORD_COLUMNS, parse_json, with_event_time
from logtally.sources.topics import TableTopic
from logtally.workspace import scratch_path

_SOURCE_MARKER_FILE = "_replayed_from"
_RAW_COLUMNS = ["timestamp", "ip", "browser"]


def as_json_messages(archive: DataFrame) -> DataFrame:
    """Convert each row to a message in partition 0, ordered by event time and then the raw columns.

    The broker time is the event time. Messages without an event time get the last offsets and use
    the latest preceding event time.
    """
    records = with_event_time(archive.select(_RAW_COLUMNS))
    # This tiebreaker only prevents skew: it lets many duplicate rows be split across tasks.
    records = records.withColumn("copy", F.monotonically_increasing_id())
    sort_keys = [
        F.asc_nulls_last(name) for name in ("event_time", *_RAW_COLUMNS, "copy")
    ]
    aggregates = {
        "number": running_sum(F.lit(1)),
        "latest": running_max(F.col("event_time")),
    }
    device = F.struct(
        unquote(F.col("ip")).alias("ip_address"),
        unquote(F.col("browser")).alias("browser"),
    )
    record = F.struct("timestamp", device.alias("device_info"))
    payload = F.to_json(record, {"ignoreNullFields": False})
    return with_running_aggregates(records, sort_keys, aggregates).select(
        F.lit(0).cast("long").alias("msg_partition"),
        (F.col("number") - 1).alias("msg_offset"),
        F.coalesce("latest", F.timestamp_seconds(F.lit(0))).alias("broker_time"),
        payload.cast("binary").alias("payload"),
    )


def replay_archive(archive: DataFrame, folder: str) -> TableTopic:
    """Atomically write the archive to ``folder`` as a topic table.

    If the folder already contains this archive, its files are left unchanged so that streaming
    readers see no duplicates. Raises ``FileExistsError`` if it contains anything else.
    """
    file_store = FileStore(archive.sparkSession)
    fingerprint = json.dumps(compute_fingerprint(archive.select(_RAW_COLUMNS)))
    marker_path = f"{folder}/{_SOURCE_MARKER_FILE}"
    if not file_store.names(folder):
        with replacing(archive.sparkSession, folder) as staging_path:
            as_json_messages(archive).write.parquet(staging_path)
            file_store.write_text(f"{staging_path}/{_SOURCE_MARKER_FILE}", fingerprint)
    elif (
        not file_store.exists(marker_path)
        or file_store.read_text(marker_path) != fingerprint
    ):
        raise FileExistsError(
            f"{folder} holds other messages; replay into a new folder"
        )
    return TableTopic(folder)


def replay_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as JSON messages, and return them as the JSON jobs would read them."""
    topic = replay_archive(archive_rows(spark, data_dir), scratch_path(spark, "replay"))
    return parse_json(topic.read(spark)).select("msg_offset", *RECORD_COLUMNS)
