"""Streaming sources of log messages: (msg_partition, msg_offset, broker_time, payload)."""

import json
import posixpath
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.sources.tables import MESSAGE_SCHEMA, repartition_messages, table_path

StartingOffsets = Literal["earliest", "latest"]

_KAFKA_SCHEME = "kafka://"
_FILE_KEY = "xxhash64(_metadata.file_name, _metadata.file_size)"


class Topic(Protocol):
    """A source of messages.

    ``start`` sets the starting offsets of a job's first run; later runs resume from the checkpoint.
    With ``tolerate_loss``, the job continues even if unread messages have expired.
    """

    start: StartingOffsets
    tolerate_loss: bool

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        """Return the message stream for a job that persists its state under ``job_folder``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the spark-sql-kafka package on the classpath.

    ``max_batch_messages`` splits a backlog across micro-batches, and ``max_task_messages`` splits
    a large topic partition across tasks.
    """

    servers: str
    name: str
    start: StartingOffsets = "earliest"
    tolerate_loss: bool = False
    max_batch_messages: int | None = None
    max_task_messages: int = 1_000_000
    partitions: int | None = None

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "failOnDataLoss": "false" if self.tolerate_loss else "true",
            "maxOffsetsPerTrigger": self.max_batch_messages,
            "maxRecordsPerPartition": self.max_task_messages,
            "minPartitions": self.partitions,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        return as_messages(spark.readStream.load(format="kafka", **self.options()))

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.options() | {"startingOffsets": "earliest"}
        return as_messages(spark.read.load(format="kafka", **options))


def as_messages(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class TableTopic:
    """A topic backed by Parquet: a single file, or a folder that receives new files.

    If ``partitions`` is set, each micro-batch gets that many partitions regardless of file count.
    """

    path: str
    start: StartingOffsets = "earliest"
    tolerate_loss: bool = False
    max_batch_files: int | None = None
    partitions: int | None = None

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        messages = self._files_as_stream(spark)
        if skipped_keys := self._backlog(spark, job_folder):
            # Spark pushes metadata filters down to the file listing, so these are never opened.
            messages = messages.filter(
                f"{_FILE_KEY} NOT IN ({', '.join(map(str, skipped_keys))})"
            )
        return self._dealt(messages)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def all_messages(self, spark: SparkSession) -> DataFrame:
        return self._dealt(self._files_as_stream(spark))

    def _dealt(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.partitions is None
            else repartition_messages(messages, self.partitions)
        )

    def _files_as_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        reader = reader.option("ignoreMissingFiles", self.tolerate_loss)
        if self.max_batch_files is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_batch_files)
        store = FileStore(spark)
        if store.is_folder(self.path):
            return reader.parquet(self.path)
        if not store.exists(self.path):
            raise FileNotFoundError(self.path)
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        parent, name = posixpath.split(self.path)
        return reader.parquet(posixpath.join(parent, f"{{{name}}}"))

    def _backlog(self, spark: SparkSession, job_folder: str) -> list[int]:
        """Return the keys of files to skip: those present when the job first started from 'latest'.

        All messages in later files are processed, regardless of broker time and partition.
        """
        store = FileStore(spark)
        skip_list_path = posixpath.join(
            job_folder, f"_skipped_{posixpath.basename(self.path.rstrip('/'))}"
        )
        if not store.exists(skip_list_path):
            keys = []
            if self.start == "latest":
                files = spark.read.format("binaryFile").load(self.path)
                keys = files.selectExpr(_FILE_KEY).toArrow()[0].to_pylist()
            store.write_text(skip_list_path, json.dumps(keys))
        return json.loads(store.read_text(skip_list_path))


def open_topic(
    source: str,
    start: StartingOffsets = "earliest",
    tolerate_loss: bool = False,
    max_batch_size: int | None = None,
    min_partitions: int | None = None,
) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/topic`` URI or a table path.

    ``max_batch_size`` limits the number of Kafka messages or table files per micro-batch, and
    ``min_partitions`` sets the minimum number of partitions per micro-batch.
    """
    if not source.startswith(_KAFKA_SCHEME):
        return TableTopic(source, start, tolerate_loss, max_batch_size, min_partitions)
    servers, _, name = source.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {source}")
    return KafkaTopic(
        servers, name, start, tolerate_loss, max_batch_size, partitions=min_partitions
    )


def open_table_topic(spark: SparkSession, data_dir: str, name: str) -> TableTopic:
    """Open a topic table in ``data_dir``, partitioned so that parsing uses all cores."""
    return TableTopic(
        table_path(data_dir, name), partitions=spark.sparkContext.defaultParallelism
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream all messages from a topic table in ``data_dir``."""
    return open_table_topic(spark, data_dir, name).all_messages(spark)


def stream_both_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return streams of the CSV and JSON topic tables in ``data_dir``."""
    csv_messages = stream_table(spark, data_dir, "csv_messages")
    return csv_messages, stream_table(spark, data_dir, "json_messages")
