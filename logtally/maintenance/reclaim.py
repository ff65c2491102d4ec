"""Find obsolete data in a store and reclaim its storage.

Jobs keep backups of replaced folders and expired days, and leave old versions in place.
``find_obsolete_paths`` lists these for any store, after verifying that their replacements exist.
Deleting them is up to the store's owner: the library itself only frees space in a
``StagingDirectory``, a folder created by the same run.
"""

import posixpath
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import StagingDirectory, FileStore
from logtally.maintenance.erasure import JOURNAL_FOLDER
from logtally.maintenance.live_compaction import load_segment_ledger
from logtally.maintenance.recount import RUN_PREFIX
from logtally.sinks.folders import REPLACED_FOLDER, list_backups
from logtally.sinks.ledger import Ledger
from logtally.sinks.versioned import VersionedTable


class IncompleteStoreError(RuntimeError):
    """Raised when a store is incomplete, so its backups may hold the only copy of its rows."""


class StorageUsage(NamedTuple):
    files: int
    byte_size: int


def find_obsolete_paths(spark: SparkSession, store_paths: Iterable[str]) -> list[str]:
    """Return the paths that readers of the stores no longer need. Checkpoints are never included.

    Raises ``IncompleteStoreError`` if any store is missing, incomplete or partially updated.
    """
    file_store = FileStore(spark)
    obsolete_paths = []
    for store_path in (path.rstrip("/") for path in store_paths):
        table = VersionedTable(spark, store_path)
        if not file_store.is_folder(store_path) or (
            table.exists() and table.missing_folders()
        ):
            raise IncompleteStoreError(f"{store_path} is missing or incomplete")
        if file_store.exists(f"{store_path}/{JOURNAL_FOLDER}"):
            raise IncompleteStoreError(
                f"an erasure in {store_path} was interrupted; run it again"
            )
        backups = list_backups(file_store, store_path)
        if any(
            name.startswith(RUN_PREFIX)
            for backup in backups
            for name in file_store.names(backup)
        ):
            raise IncompleteStoreError(
                f"a backfill of {store_path} was interrupted; run it again"
            )
        if file_store.exists(f"{store_path}/{REPLACED_FOLDER}"):
            for name in file_store.names(store_path):
                if "." not in name:
                    backups += list_backups(file_store, f"{store_path}/{name}")
        obsolete_paths += (
            backups
            + Ledger.load(spark, store_path).outdated
            + load_segment_ledger(spark, store_path).outdated
        )
        if table.exists():
            obsolete_paths += table.outdated()
    return obsolete_paths


def get_storage_usage(spark: SparkSession, paths: Iterable[str]) -> StorageUsage:
    usages = list(map(FileStore(spark).usage, paths))
    return StorageUsage(
        sum(count for count, _ in usages), sum(size for _, size in usages)
    )


def reclaim_storage(
    spark: SparkSession, staging_dir: StagingDirectory, store_paths: Iterable[str]
) -> StorageUsage:
    """Delete obsolete data from stores this run wrote to ``staging_dir``; return the storage freed.

    Nothing is deleted unless every store is complete and every obsolete path is in ``staging_dir``.
    """
    obsolete_paths = {
        path: staging_dir.relative(path)
        for path in find_obsolete_paths(spark, store_paths)
    }
    freed = get_storage_usage(spark, obsolete_paths)
    file_store = FileStore(spark)
    for path, relative_path in obsolete_paths.items():
        staging_dir.discard(relative_path)
        parent = posixpath.dirname(path)
        if posixpath.basename(parent) == REPLACED_FOLDER and not file_store.names(
            parent
        ):
            staging_dir.discard(posixpath.dirname(relative_path))
    return freed


def describe_store(df: DataFrame, folder: str) -> DataFrame:
    """Return one row with the row count and connection total of ``df``, and the on-disk row count.

    The on-disk count covers every Parquet file in ``folder`` and its backups, including hidden
    ones. It exceeds the visible row count by the number of obsolete rows.
    """
    spark = df.sparkSession
    file_store = FileStore(spark)
    pending_dirs = [folder, *list_backups(file_store, folder)]
    parquet_globs = []
    while pending_dirs:
        directory = pending_dirs.pop()
        non_parquet = [
            name
            for name in file_store.names(directory)
            if not name.endswith(".parquet")
        ]
        pending_dirs += filter(
            file_store.is_folder, (f"{directory}/{name}" for name in non_parquet)
        )
        parquet_globs += [f"{directory}/*.parquet"] * (
            len(non_parquet) < len(file_store.names(directory))
        )
    on_disk = (
        spark.read.schema("ip string")
        .option("recursiveFileLookup", True)
        .parquet(*parquet_globs)
    )
    connections = (
        F.col("connection_count") if "connection_count" in df.columns else F.lit(1)
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(connections)).alias("connection_total"),
        F.lit(on_disk.count()).cast("long").alias("stored_rows"),
    )
