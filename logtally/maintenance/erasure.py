"""Erase requested client IP addresses from Parquet stores, rewriting only the affected files.

New files are staged and verified in a hidden folder, along with a list of the files they replace.
A single rename commits that folder as the store's journal, after which any run can complete the
swap. Replaced files are moved to ``_replaced``, so erasure is complete only once the store's owner
deletes the paths from ``reclaim.find_obsolete_paths``. Do not read a store during the swap.
"""

import json
import posixpath
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.files import StagingDirectory, FileStore, list_input_files, relative_paths
from logtally.functions.text import ascii_lower
from logtally.operators.fingerprints import compute_fingerprint
from logtally.operators.frames import filter_not_null
from logtally.session import map_concurrently
from logtally.sinks.folders import (
    STAGING_MARKER,
    SMALL_ROW_GROUP_OPTIONS,
    make_backup_path,
)
from logtally.workspace import Workspace

JOURNAL_FOLDER = "_erasure"

_PLAN_FILE = "_plan.json"
_ADDRESS_DELIMITER = r'[,"\[\] \t\r\n]'
_DOTTED_QUAD = r"\A[0-9]++(?:\.[0-9]++){3}(?::[0-9]++)?\z"
_PORT_OR_LEADING_ZEROS = r":[0-9]++|(?<![0-9])0+(?=[0-9])"


@dataclass(frozen=True)
class ErasureResult:
    """Outcome of one erasure run on one store. Contains no IP addresses, so it is safe to log."""

    store: str
    rows_changed: int
    files_rewritten: int


def address_variants(ip: Column) -> Column:
    """Return the match keys for ``ip``: each listed address, normalized, plus the full value."""

    def normalize_ipv4(token: Column) -> Column:
        normalized = F.regexp_replace(token, _PORT_OR_LEADING_ZEROS, "")
        return F.when(token.rlike(_DOTTED_QUAD), normalized).otherwise(token)

    tokens = F.array_remove(F.split(ascii_lower(ip), _ADDRESS_DELIMITER), "")
    return F.array_append(F.transform(tokens, normalize_ipv4), ascii_lower(ip))


def erase_addresses(stores: Iterable[str], requests: DataFrame) -> list[ErasureResult]:
    """Set ip to null wherever it matches an address in the ip column of ``requests``.

    All rows and other columns are preserved, so totals are unchanged. Stores may be partitioned.
    """
    spark = requests.sparkSession
    with Workspace(spark) as workspace:
        requested_ips = filter_not_null(requests, "ip").select(
            ascii_lower(F.col("ip")).alias("spelling")
        )
        requested_ips = workspace.keep(requested_ips.distinct())
        return [
            _erase_from_store(store.rstrip("/"), requested_ips, workspace)
            for store in stores
        ]


def count_addresses(df: DataFrame) -> DataFrame:
    """Count rows and connections per IP address, to audit what remains after an erasure."""
    connections = (
        F.col("connection_count") if "connection_count" in df.columns else F.lit(1)
    )
    return df.groupBy("ip").agg(
        F.count("*").alias("row_count"), F.sum(connections).alias("connection_total")
    )


def _erase_from_store(
    store: str, requested_ips: DataFrame, workspace: Workspace
) -> ErasureResult:
    spark = requested_ips.sparkSession
    fs = FileStore(spark)
    if fs.exists(f"{store}/_spark_metadata"):
        raise ValueError(f"the files of {store} are fixed by a stream's commit log")
    _apply_pending_moves(fs, store)

    df = spark.read.schema("ip string").parquet(store)
    variants = df.distinct().withColumn(
        "spelling", F.explode(address_variants(F.col("ip")))
    )
    matches = variants.join(requested_ips, "spelling", "semi")
    ips_to_erase = workspace.keep(
        matches.select("ip", F.lit(True).alias("_erased")).distinct()
    )
    ip_counts = df.groupBy(F.col("_metadata.file_path").alias("uri"), "ip").count()
    per_file = (
        ip_counts.join(ips_to_erase, "ip", "semi")
        .groupBy("uri")
        .agg(F.sum("count"))
        .collect()
    )
    if not per_file:
        return ErasureResult(store, 0, 0)

    affected_files = relative_paths(fs, store, [uri for uri, _ in per_file])
    staging = StagingDirectory(spark, f"{store}/{JOURNAL_FOLDER}{STAGING_MARKER}")
    try:
        new_files = _rewrite_files(
            store, affected_files, ips_to_erase, f"{staging.path}/new"
        )
        plan = {"replaced": affected_files, "new": new_files}
        plan["kept_as"] = posixpath.relpath(
            make_backup_path(store), posixpath.dirname(store)
        )
        fs.write_text(f"{staging.path}/{_PLAN_FILE}", json.dumps(plan))
        fs.move(staging.path, f"{store}/{JOURNAL_FOLDER}")
    finally:
        staging.discard()
    _apply_pending_moves(fs, store)
    return ErasureResult(
        store, sum(count for _, count in per_file), len(affected_files)
    )


def _rewrite_files(
    store: str, names: list[str], ips_to_erase: DataFrame, target: str
) -> dict[str, str]:
    """Rewrite files with matching IPs nulled. Return a map of paths in ``target`` to store paths."""
    spark = ips_to_erase.sparkSession
    files_by_folder = defaultdict(list)
    for name in names:
        files_by_folder[posixpath.dirname(name)].append(f"{store}/{name}")

    def rewrite_folder(indexed_folder: tuple[int, str]) -> dict[str, str]:
        index, folder = indexed_folder
        source_df = spark.read.option("mergeSchema", True).parquet(
            *files_by_folder[folder]
        )
        redacted_df = source_df.join(ips_to_erase, "ip", "left").withColumn(
            "ip", F.when(F.isnull("_erased"), F.col("ip"))
        )
        redacted_df.to(source_df.schema).write.options(
            **SMALL_ROW_GROUP_OPTIONS
        ).parquet(f"{target}/{index}")
        staged_df = spark.read.schema(source_df.schema).parquet(f"{target}/{index}")
        before, after = (
            compute_fingerprint(df.withColumn("ip", F.lit(0)))
            for df in (source_df, staged_df)
        )
        if before != after:
            raise RuntimeError(
                f"the rewritten files of {store} differ in more than addresses"
            )
        staged_files = list_input_files(staged_df, f"{target}/{index}")
        return {
            f"{index}/{name}": posixpath.join(folder, name) for name in staged_files
        }

    path_maps = map_concurrently(spark, rewrite_folder, enumerate(files_by_folder))
    return {source: dest for path_map in path_maps for source, dest in path_map.items()}


def _apply_pending_moves(fs: FileStore, store: str) -> None:
    """Apply any pending file moves from the store's journal, if it exists."""
    journal = f"{store}/{JOURNAL_FOLDER}"
    if not fs.exists(journal):
        return
    plan = json.loads(fs.read_text(f"{journal}/{_PLAN_FILE}"))
    backup_path = posixpath.join(posixpath.dirname(store), plan["kept_as"])
    moves = [(f"{store}/{name}", f"{backup_path}/{name}") for name in plan["replaced"]]
    moves += [
        (f"{journal}/new/{name}", f"{store}/{dest}")
        for name, dest in plan["new"].items()
    ]
    for source, target in [*moves, (journal, f"{backup_path}/{JOURNAL_FOLDER}")]:
        if fs.exists(source):
            fs.move(source, target)
