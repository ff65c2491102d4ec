"""Overwrite a non-transactional folder by writing to a sibling staging folder and swapping it in.

Spark's overwrite mode clears the target before writing, so a failed job loses the existing data.
Here the existing folder stays in place until the write completes, and is then backed up under
``_replaced`` for the user to restore or delete.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logtally.files import StagingDirectory, FileStore

STAGING_MARKER = "_tmp_"
REPLACED_FOLDER = "_replaced"
# Once a column's dictionary is full, Parquet uses plain encoding for the rest of the row group.
# Small row groups reset the dictionary before that, so bytes per row do not grow with file size.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "100000"}


def create_staging_folder(spark: SparkSession, folder: str) -> StagingDirectory:
    return StagingDirectory(spark, folder.rstrip("/") + STAGING_MARKER)


def make_backup_path(folder: str) -> str:
    parent, name = posixpath.split(folder.rstrip("/"))
    suffix = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    return posixpath.join(
        parent, REPLACED_FOLDER, f"{name.partition(STAGING_MARKER)[0]}_{suffix}"
    )


def list_backups(store: FileStore, folder: str) -> list[str]:
    """Return the backup paths for ``folder``, oldest first."""
    parent, name = posixpath.split(folder.rstrip("/"))
    backup_dir = posixpath.join(parent, REPLACED_FOLDER)
    regex = re.compile(rf"{re.escape(name)}_\d{{8}}_\d{{6}}_[0-9a-f]{{8}}")
    return [
        f"{backup_dir}/{entry}"
        for entry in store.names(backup_dir)
        if regex.fullmatch(entry)
    ]


def move_to_backup(store: FileStore, folder: str) -> str:
    """Move ``folder`` into the sibling ``_replaced`` folder and return the backup path."""
    backup_path = make_backup_path(folder)
    store.move(folder, backup_path)
    return backup_path


def swap_in(
    store: FileStore, staging_path: str, folder: str, backup_path: str | None = None
) -> None:
    """Move ``staging_path`` to ``folder``, rolling back to the existing folder on failure.

    On success, any existing folder is left at ``backup_path``, by default under ``_replaced``.
    """
    backup_path = backup_path or make_backup_path(folder)
    target_existed = store.exists(folder)
    if target_existed:
        store.move(folder, backup_path)
    try:
        store.move(staging_path, folder)
    except BaseException:
        if target_existed and not store.exists(folder):
            store.move(backup_path, folder)
        raise


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block exits without an error."""
    staging = create_staging_folder(spark, folder)
    try:
        yield staging.path
        swap_in(FileStore(spark), staging.path, folder)
    finally:
        staging.discard()


def save_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as Parquet and return the table read back from it.

    Rebalancing keeps the file count per partition low while splitting large ones across tasks.
    """
    spark = df.sparkSession
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    with replacing(spark, folder) as staging_path:
        output_df.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(folder).select(df.columns)


class SnapshotFolder:
    """A plain Parquet folder that is fully overwritten by each new snapshot.

    Each snapshot is written to a staging folder and renamed into place, so readers never see a
    partial snapshot. To limit disk usage, the previous snapshot is deleted after the swap if this
    instance wrote it and its file listing is unchanged. Otherwise it is backed up under
    ``_replaced``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark = spark
        self._store = FileStore(spark)
        self._current: StagingDirectory | None = None
        self._current_names: list[str] = []

    def exists(self) -> bool:
        return self._store.exists(self.folder)

    def replace(self, df: DataFrame) -> None:
        staging = create_staging_folder(self._spark, self.folder)
        try:
            df.write.parquet(staging.path)
            file_names = self._store.names(staging.path)
            owned_snapshot = (
                self._current
                if self._store.names(self.folder) == self._current_names
                else None
            )
            swap_in(
                self._store,
                staging.path,
                self.folder,
                owned_snapshot and owned_snapshot.path,
            )
        finally:
            staging.discard()
        self._current, self._current_names = staging, file_names
        if owned_snapshot is not None:
            owned_snapshot.discard()
