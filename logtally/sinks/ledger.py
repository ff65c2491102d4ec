"""Track processed input files alongside their results so that no file is processed twice.

Each run of an incremental job adds one segment: a folder containing its output and a manifest of
its input files. A single rename commits both atomically. A segment may compact the most recent
segments before it, which are then superseded and no longer read.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logtally.files import StagingDirectory, FileStore
from logtally.sinks.folders import STAGING_MARKER

_SEGMENT_PREFIX = "segment_"
_COVERED_FILES = "_covered_files"
# Per-segment metadata file listing the earlier segments that are still active.
_EARLIER_SEGMENTS = "_earlier_segments"


@dataclass(frozen=True)
class Ledger:
    """A snapshot of the active segments (oldest first) and superseded segments in ``folder``."""

    spark: SparkSession
    folder: str
    segments: list[str]
    outdated: list[str]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ledger":
        store = FileStore(spark)
        names = [
            name for name in store.names(folder) if name.startswith(_SEGMENT_PREFIX)
        ]
        active = set(names[-1:])
        if names:
            active.update(
                store.read_text(f"{folder}/{names[-1]}/{_EARLIER_SEGMENTS}").split()
            )
        segments = [f"{folder}/{name}" for name in sorted(active)]
        outdated = [f"{folder}/{name}" for name in names if name not in active]
        return cls(spark, folder, segments, outdated)

    def uncovered(self, listing: DataFrame) -> list[str]:
        """Return unprocessed names from the ``file`` column. Only these reach the driver."""
        new_files = listing.select("file").join(
            self._covered_by(self.segments), "file", "anti"
        )
        return sorted(new_files.toArrow()["file"].to_pylist())

    @contextmanager
    def adding(self, files: list[str], absorbing: int = 0) -> Iterator[str]:
        """Yield a staging path, then commit it as the next segment and mark ``files`` as processed.

        The new segment supersedes the latest ``absorbing`` segments. Raises FileExistsError if
        another run has committed a segment since this ledger was loaded.
        """
        store = FileStore(self.spark)
        segment_id = (
            int(self.segments[-1].rpartition("_")[2]) + 1 if self.segments else 1
        )
        num_retained = len(self.segments) - absorbing
        staging = StagingDirectory(self.spark, f"{self.folder}/next{STAGING_MARKER}")
        try:
            yield staging.path
            new_files = self.spark.createDataFrame(
                pa.table({"file": pa.array(files, pa.string())})
            )
            manifest = self._covered_by(self.segments[num_retained:]).union(new_files)
            manifest.hint("rebalance").write.parquet(
                f"{staging.path}/{_COVERED_FILES}/names"
            )
            retained = "\n".join(
                path.rpartition("/")[2] for path in self.segments[:num_retained]
            )
            store.write_text(f"{staging.path}/{_EARLIER_SEGMENTS}", retained)
            store.move(
                staging.path, f"{self.folder}/{_SEGMENT_PREFIX}{segment_id:010d}"
            )
        finally:
            staging.discard()

    def _covered_by(self, segments: Sequence[str]) -> DataFrame:
        manifest_paths = (f"{segment}/{_COVERED_FILES}/names" for segment in segments)
        return self.spark.read.schema("file string").parquet(*manifest_paths)
