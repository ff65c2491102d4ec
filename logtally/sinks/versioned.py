"""A versioned Parquet table with incremental, exactly-once updates.

An update writes its rows to a new folder and then commits a small JSON manifest, which lists the
folders of each partition and the updates applied so far. Readers see the previous version until the
manifest is committed, and a replayed update is skipped if the manifest already records it.
Readers aggregate a partition's increments into one row per key. To limit their number, every eight
increments of one generation are compacted into one of the next. The cost of an update therefore
scales with its own size, not with the table's history.

A table supports only one writer at a time.
"""

import itertools
import json
import re
import time
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.files import StagingDirectory, FileStore, MarkerFile
from logtally.functions.times import HOUR, hour_of_day, utc_date

COMPACTION_THRESHOLD = 8

# update_<version>_<generation>_<random>
_UPDATE_FOLDER = re.compile(r"update_(\d+)_(\d+)_")
_FULL_PARTITION_GENERATION = 99
_DEFAULT_PARTITION = "rows"

# Maps each partition to the update folders that contain its rows.
PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class Partitioning:
    """Assigns rows to ``name=value`` partitions. Values must be non-null dates or plain words."""

    name: str
    value: Column


TimePartitioning = Callable[[str], Partitioning]


def by_day(time: str) -> Partitioning:
    return Partitioning("utc_day", utc_date(time))


def by_hour(time: str) -> Partitioning:
    return Partitioning("utc_hour", F.concat_ws("_", utc_date(time), hour_of_day(time)))


@dataclass(frozen=True)
class Rollup:
    """Aggregates rows by key, using one SQL aggregate expression per value column.

    The result must not depend on how the rows were previously grouped and partially aggregated.
    """

    keys: Sequence[str]
    values: Mapping[str, str]

    def __call__(self, df: DataFrame) -> DataFrame:
        aggregates = (F.expr(sql).alias(name) for name, sql in self.values.items())
        return df.groupBy(*self.keys).agg(*aggregates)


def sum_rollup(*keys: str, **extra_aggregates: str) -> Rollup:
    return Rollup(
        keys, {"connection_count": "sum(connection_count)", **extra_aggregates}
    )


@dataclass(frozen=True)
class UpdateId:
    """Identifies an update by origin and sequence number, such as a stream and its batch ID."""

    origin: str
    sequence: int = 0


@dataclass(frozen=True)
class Version:
    """A table version, as recorded in its manifest."""

    number: int
    schema: dict
    rollup: dict | None
    folders: PartitionFolders = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)

    def contains(self, update_id: UpdateId) -> bool:
        return self.changes.get(update_id.origin, -1) >= update_id.sequence

    def including(self, update_id: UpdateId) -> "Version":
        return replace(
            self, changes=self.changes | {update_id.origin: update_id.sequence}
        )

    def folders_of(self, partitions: Iterable[str]) -> PartitionFolders:
        return {name: self.folders[name] for name in partitions if name in self.folders}


class VersionedTable:
    """A table stored at ``path``, with one folder per update and manifests in ``_versions``.

    ``partition_by`` is required only to add rows. Files that this instance wrote and later
    superseded are retained for ``grace`` so that in-flight reads can finish, and then deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Partitioning | None = None,
        grace: timedelta = HOUR,
    ):
        self.path = path.rstrip("/")
        self._spark = spark
        self._store = FileStore(spark)
        self._partitioning = partition_by
        self._grace = grace
        self._drafts: dict[str, StagingDirectory] = {}
        self._note: MarkerFile | None = None
        self._removals: deque[tuple[float, Callable[[], None]]] = deque()

    def exists(self) -> bool:
        return bool(self._notes())

    def create(self, schema: StructType, rollup: Rollup | None = None) -> None:
        """Commit an empty initial version, or validate the partitioning of an existing table."""
        prefix = self._partitioning.name if self._partitioning else _DEFAULT_PARTITION
        if not self.exists():
            self._publish(Version(0, schema.jsonValue(), rollup and asdict(rollup)))
        elif any(not name.startswith(prefix) for name in self.version().folders):
            raise ValueError(f"{self.path} is not partitioned by {prefix}")

    def version(self) -> Version:
        """Return the latest committed version."""
        if not (manifests := self._notes()):
            raise FileNotFoundError(f"no table at {self.path}")
        return Version(**json.loads(self._store.read_text(manifests[-1])))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version with one row per key, optionally limited to ``partitions``."""
        version = self.version()
        folders = (
            version.folders if partitions is None else version.folders_of(partitions)
        )
        fragmented = _find_fragmented_partitions(folders, 2)
        compacted_df = self._scan(
            version, {name: folders[name] for name in folders.keys() - fragmented}
        )
        if not fragmented:
            return compacted_df
        return compacted_df.unionByName(
            Rollup(**version.rollup)(self._scan(version, fragmented))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the partitions ``df`` touches. Their number grows with time range, not volume."""
        if self._partitioning is None:
            return [_DEFAULT_PARTITION]
        values = df.select(self._partitioning.value.cast("string")).distinct()
        return [f"{self._partitioning.name}={value}" for (value,) in values.collect()]

    def add(self, increment: DataFrame, update_id: UpdateId) -> None:
        """Append rows, one per key, to a table with a rollup. Only compaction reads stored rows."""
        version = self.version()
        if not version.contains(update_id):
            version = self._write(
                version.including(update_id), self._placed(increment), {}, 0
            )
        for generation in itertools.count():
            candidates = {
                name: [
                    folder
                    for folder in folders
                    if _parse_generation(folder) == generation
                ]
                for name, folders in version.folders.items()
            }
            if not (
                fragmented := _find_fragmented_partitions(
                    candidates, COMPACTION_THRESHOLD
                )
            ):
                break
            version = self._fold(version, fragmented, generation + 1)

    def fold(self) -> None:
        """Compact each partition's increments into one, so that reads avoid a shuffle."""
        version = self.version()
        if fragmented := _find_fragmented_partitions(version.folders, 2):
            self._fold(version, fragmented, _FULL_PARTITION_GENERATION)

    def merge(
        self,
        source_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        update_id: UpdateId,
    ) -> None:
        """Merge ``source_df``, which has one row per key, by rewriting the affected partitions.

        ``combine`` receives the union of those partitions' rows and ``source_df``, and returns one
        row per key. Use this for infrequent updates that cannot be expressed as a rollup.
        """
        version = self.version()
        if version.contains(update_id):
            return
        if not version.folders:
            self._write(
                version.including(update_id),
                self._placed(source_df),
                {},
                _FULL_PARTITION_GENERATION,
            )
            return
        source_df.persist()
        try:
            affected = version.folders_of(self.partitions_of(source_df))
            merged_df = combine(self._scan(version, affected).unionByName(source_df))
            self._write(
                version.including(update_id),
                self._placed(merged_df),
                affected,
                _FULL_PARTITION_GENERATION,
            )
        finally:
            source_df.unpersist()

    def missing_folders(self) -> list[str]:
        """List the folders that the latest version references but that do not exist."""
        paths = self._paths(self.version().folders)
        return [path for path in paths if not self._store.exists(path)]

    def outdated(self) -> list[str]:
        """List the superseded manifests and folders that have not been deleted yet.

        A writer cleans up only its own files. The table's owner must delete those left by earlier
        runs, once all reads that started before they were superseded have finished.
        """
        old_manifests = self._notes()[:-1]
        version = self.version()
        stored_paths = {
            f"{self.path}/{folder}/{partition}"
            for folder in self._store.names(self.path)
            if (match := _UPDATE_FOLDER.match(folder))
            and int(match[1]) <= version.number
            for partition in self._partitions_in(f"{self.path}/{folder}")
        }
        return old_manifests + sorted(
            stored_paths.difference(self._paths(version.folders))
        )

    def _notes(self) -> list[str]:
        folder = f"{self.path}/_versions"
        return [
            f"{folder}/{name}"
            for name in self._store.names(folder)
            if name.endswith(".json")
        ]

    def _partitions_in(self, update_path: str) -> list[str]:
        return [
            name
            for name in self._store.names(update_path)
            if not name.startswith(("_", "."))
        ]

    def _paths(self, folders: PartitionFolders) -> list[str]:
        return [
            f"{self.path}/{folder}/{name}"
            for name in folders
            for folder in folders[name]
        ]

    def _scan(self, version: Version, folders: PartitionFolders) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(version.schema))
        return reader.option("recursiveFileLookup", True).parquet(*self._paths(folders))

    def _fold(
        self, version: Version, folders: PartitionFolders, generation: int
    ) -> Version:
        """Compact ``folders``. Partition values come from file paths, not ``partition_by``."""
        rollup = Rollup(**version.rollup)
        df = self._scan(version, folders)
        name, is_partitioned, _ = next(iter(folders)).partition("=")
        if is_partitioned:
            value = F.regexp_extract("_metadata.file_path", r"=([^/=]*)/[^/]*\z", 1)
            rollup = replace(rollup, keys=[*rollup.keys, name])
            df = df.withColumn(name, value)
        return self._write(version, rollup(df), folders, generation)

    def _placed(self, df: DataFrame) -> DataFrame:
        if self._partitioning is None:
            return df
        return df.withColumn(
            self._partitioning.name, self._partitioning.value.cast("string")
        )

    def _write(
        self,
        base: Version,
        df: DataFrame,
        superseded: PartitionFolders,
        generation: int,
    ) -> Version:
        """Commit the version after ``base``, replacing the ``superseded`` folders with ``df``.

        A column of ``df`` that is not in the table schema is used as the partition column.
        """
        staging_dir = StagingDirectory(
            self._spark, f"{self.path}/update_{base.number + 1}_{generation}_"
        )
        partition_cols = [
            name
            for name in df.columns
            if name not in StructType.fromJson(base.schema).names
        ]
        try:
            writer = df.hint("rebalance", *partition_cols).write.partitionBy(
                *partition_cols
            )
            writer.parquet(
                staging_dir.path
                if partition_cols
                else f"{staging_dir.path}/{_DEFAULT_PARTITION}"
            )
        except Exception:
            staging_dir.discard()
            raise
        self._drafts[staging_dir.name] = staging_dir
        folders = dict(base.folders)
        for name in self._partitions_in(staging_dir.path):
            retained = [
                folder
                for folder in folders.get(name, [])
                if folder not in superseded.get(name, [])
            ]
            folders[name] = [*retained, staging_dir.name]
        version = replace(base, number=base.number + 1, folders=folders)
        self._publish(version)

        self._discard_if_empty(staging_dir)
        for name, update_folders in superseded.items():
            for owned_dir in filter(None, map(self._drafts.get, update_folders)):
                self._remove_later(partial(owned_dir.discard, name))
                self._remove_later(partial(self._discard_if_empty, owned_dir))
        while self._removals and self._removals[0][0] <= time.monotonic():
            self._removals.popleft()[1]()
        return version

    def _publish(self, version: Version) -> None:
        path = f"{self.path}/_versions/{version.number:010d}.json"
        previous_manifest, self._note = self._note, MarkerFile(
            self._store, path, json.dumps(asdict(version))
        )
        if previous_manifest is not None:
            self._remove_later(previous_manifest.discard)

    def _remove_later(self, cleanup: Callable[[], None]) -> None:
        self._removals.append((time.monotonic() + self._grace.total_seconds(), cleanup))

    def _discard_if_empty(self, staging_dir: StagingDirectory) -> None:
        if not self._partitions_in(staging_dir.path):
            self._drafts.pop(staging_dir.name, None)
            staging_dir.discard()


def _parse_generation(update_folder: str) -> int:
    return int(_UPDATE_FOLDER.match(update_folder)[2])


def _find_fragmented_partitions(
    folders: PartitionFolders, min_folders: int
) -> PartitionFolders:
    return {
        name: updates
        for name, updates in folders.items()
        if len(updates) >= min_folders
    }


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version, whether the writer is running, stopped or has crashed."""
    return VersionedTable(spark, path).read()
