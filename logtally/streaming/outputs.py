"""Output types for streaming jobs. Each runs as a separate query with its own checkpoint."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from logtally.files import FileStore
from logtally.sinks.folders import SnapshotFolder
from logtally.sinks.versioned import UpdateId, Partitioning, Rollup, VersionedTable

Transform = Callable[[DataFrame], DataFrame]

_STREAM_ORIGIN = "stream "


def default_checkpoint_path(folder: str) -> str:
    return f"{folder.rstrip('/')}_checkpoint"


class Output(ABC):
    """Base class for writing a streaming DataFrame to ``folder``.

    The checkpoint defaults to a sibling folder. ``settings`` are session settings that apply only
    to this output's query.
    """

    def __init__(
        self,
        df: DataFrame,
        folder: str,
        checkpoint: str | None = None,
        settings: Mapping[str, str] | None = None,
    ):
        self.rows = df
        self.spark = df.sparkSession
        self.folder = folder.rstrip("/")
        self.name = posixpath.basename(self.folder)
        self.checkpoint = checkpoint or default_checkpoint_path(folder)
        self.settings = dict(settings or {})

    def is_first_start(self) -> bool:
        return not FileStore(self.spark).exists(f"{self.checkpoint}/offsets")

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, configured except for its checkpoint and trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output's current contents."""


class AppendOutput(Output):
    """Appends finalized rows exactly once using Spark's file sink."""

    def __init__(
        self,
        df: DataFrame,
        folder: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        settings: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(df, folder, settings=settings)
        self.file_format = file_format
        self.options = dict(options or {})
        self.partition_by = list(partition_by)

    def writer(self) -> DataStreamWriter:
        store = FileStore(self.spark)
        if self.is_first_start() and store.data_files(f"{self.folder}/_spark_metadata"):
            raise ValueError(
                f"{self.folder} was filled under another checkpoint; "
                "Spark would silently skip as many batches as it already holds"
            )
        writer = self.rows.writeStream.outputMode("append").format(self.file_format)
        return writer.partitionBy(self.partition_by).options(
            path=self.folder, **self.options
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.folder, self.file_format, self.rows.schema, **self.options
        )


class TableOutput(Output):
    """Maintains a table with the complete result after every batch, including all late records.

    Spark's complete mode keeps all history as query state and rewrites it after every batch. This
    output stores its state in the table instead: each batch writes only its partial aggregates from
    ``summarise``, one row per key, and ``rollup`` defines how they are merged across batches.
    """

    def __init__(
        self,
        df: DataFrame,
        folder: str,
        summarise: Transform,
        rollup: Rollup,
        partition_by: Partitioning | None,
    ):
        super().__init__(df, folder)
        self.summarise = summarise
        self.rollup = rollup
        self.table = VersionedTable(self.spark, folder, partition_by)

    def writer(self) -> DataStreamWriter:
        self.table.create(self.summarise(self.rows).schema, self.rollup)
        return self.rows.writeStream.foreachBatch(self.write_batch)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(self.summarise(batch), self.change(batch_id))

    def change(self, batch_id: int) -> UpdateId:
        """Build a batch's update ID from the query ID, which is stable for a given checkpoint."""
        origin = _STREAM_ORIGIN + self.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        stream_origins = {
            name
            for name in self.table.version().changes
            if name.startswith(_STREAM_ORIGIN)
        }
        if stream_origins - {origin}:
            raise ValueError(
                f"{self.folder} was filled under another checkpoint; "
                "going on with this one could count messages twice"
            )
        return UpdateId(origin, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class SnapshotOutput(Output):
    """Writes a complete-mode aggregation to a plain Parquet folder that any tool can read.

    Spark's file sink does not support complete mode, so each batch replaces the previous snapshot.
    Snapshots contain totals rather than increments, so replaying a batch is idempotent.
    """

    def writer(self) -> DataStreamWriter:
        snapshots = SnapshotFolder(self.spark, self.folder)
        if self.is_first_start() and not snapshots.exists():
            snapshots.replace(self.spark.read.schema(self.rows.schema).parquet())
        writer = self.rows.writeStream.outputMode("complete")
        return writer.foreachBatch(lambda result, batch_id: snapshots.replace(result))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.rows.schema).parquet(self.folder)


class DeltaOutput(Output):
    """Writes a complete-mode aggregation to a Delta Lake table. Requires the Delta package."""

    def writer(self) -> DataStreamWriter:
        writer = self.rows.writeStream.outputMode("complete")
        return writer.format("delta").options(path=self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.load(self.folder, "delta")
