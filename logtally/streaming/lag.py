"""Consumer lag for each output of a streaming job, based on its checkpointed offsets.

Checkpoints are never modified, so this works whether or not the job is running.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.operators.frames import union_all
from logtally.sources.topics import TableTopic, Topic
from logtally.workspace import materialize

# A checkpoint's offsets file has a version line, a metadata line, and then one line per source.
_FIRST_SOURCE_LINE = 2


def lag_report(
    spark: SparkSession, topic: Topic, checkpoints: Mapping[str, str]
) -> DataFrame:
    """Return consumed and pending message counts and the time lag per output and partition.

    Only messages in committed batches count as consumed. Lag is the time from the oldest pending
    message to the topic's latest message. The topic is scanned once, without reading payloads.
    """
    store = FileStore(spark)
    committed_offsets = {
        name: _read_committed_offset(store, path) for name, path in checkpoints.items()
    }
    if isinstance(topic, TableTopic):
        group_key = F.col("_metadata.file_name")
    else:
        group_key = F.array(
            *(_is_before_offset(offset) for offset in committed_offsets.values())
        )
    # Within a group, each output has consumed either all of the messages or none.
    group_stats = materialize(
        topic.read(spark)
        .groupBy("msg_partition", group_key.alias("stretch"))
        .agg(
            F.count("*").alias("messages"),
            F.max("msg_offset").alias("last_offset"),
            F.unix_micros(F.min("broker_time")).alias("oldest"),
            F.unix_micros(F.max("broker_time")).alias("newest"),
        )
    )
    latest_micros = F.lit(group_stats.agg(F.max("newest")).first()[0]).cast("long")

    def compute_output_lag(index: int, name: str) -> DataFrame:
        if isinstance(topic, TableTopic):
            consumed_files = _read_consumed_files(
                spark, checkpoints[name], committed_offsets[name]
            )
            flagged = group_stats.join(
                consumed_files.withColumn("taken", F.lit(True)), "stretch", "left"
            )
        else:
            flagged = group_stats.withColumn("taken", F.col("stretch")[index])
        is_consumed = F.coalesce("taken", F.lit(False))
        lag_seconds = (
            latest_micros - F.min(F.when(~is_consumed, F.col("oldest")))
        ) / 1e6
        return flagged.groupBy(F.lit(name).alias("output_name"), "msg_partition").agg(
            F.sum(F.when(is_consumed, F.col("messages")).otherwise(0)).alias(
                "taken_count"
            ),
            F.max(F.when(is_consumed, F.col("last_offset"))).alias("last_offset"),
            F.sum(F.when(~is_consumed, F.col("messages")).otherwise(0)).alias(
                "pending_count"
            ),
            F.zeroifnull(lag_seconds).alias("lag_seconds"),
        )

    return union_all(
        compute_output_lag(index, name) for index, name in enumerate(checkpoints)
    )


def _read_committed_offset(store: FileStore, checkpoint: str) -> dict:
    """Return the source offset of the last committed batch, or an empty dict if there is none."""
    batch_ids = [
        int(name) for name in store.names(f"{checkpoint}/commits") if name.isdigit()
    ]
    if not batch_ids:
        return {}
    line = store.read_text(f"{checkpoint}/offsets/{max(batch_ids)}").splitlines()[
        _FIRST_SOURCE_LINE
    ]
    return json.loads(line)


def _is_before_offset(source_offset: dict) -> Column:
    """Check whether a message precedes the committed Kafka offset for its partition.

    ``source_offset`` maps each topic and partition to the offset of the next message to consume.
    """
    map_args = [
        int(value)
        for offsets in source_offset.values()
        for pair in offsets.items()
        for value in pair
    ]
    next_offsets = F.create_map(*map(F.lit, map_args)).cast("map<long, long>")
    return F.col("msg_offset") < next_offsets[F.col("msg_partition")]


def _read_consumed_files(
    spark: SparkSession, checkpoint: str, source_offset: dict
) -> DataFrame:
    """Return the names of the files that a file source has consumed up to ``source_offset``.

    The offset points into the source's metadata log, which is compacted every tenth entry.
    """
    log_dir = f"{checkpoint}/sources/0"
    log_offset = source_offset.get("logOffset", -1)
    log_files = {
        int(batch_id): name
        for name in FileStore(spark).names(log_dir)
        if (batch_id := name.removesuffix(".compact")).isdigit()
    }
    last_compact_id = max(
        (batch_id for batch_id in log_files if not log_files[batch_id].isdigit()),
        default=0,
    )
    paths = [
        f"{log_dir}/{name}"
        for batch_id, name in log_files.items()
        if batch_id >= last_compact_id
    ]
    entries = spark.read.schema("path string, batchId long").json(paths)
    file_names = entries.filter(F.col("batchId") <= log_offset).select(
        F.substring_index("path", "/", -1)
    )
    return file_names.toDF("stretch").distinct()
