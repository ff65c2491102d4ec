"""Small-file compaction for streaming output.

Compacted output is always staged and verified against its source before it is published. Parquet
folders are replaced in place; JSON folders keep their files and get a ``compacted`` subfolder.
"""

import hashlib
import json
import logging
import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import StagingDirectory, FileStore, list_input_files
from logtally.maintenance.layouts import (
    FileCountLayout,
    FileSizeLayout,
    Layout,
    Source,
    get_file_size_stats,
)
from logtally.operators.fingerprints import Fingerprint, compute_fingerprint, row_hash
from logtally.operators.strict_json import skeleton, with_member_types
from logtally.session import map_concurrently
from logtally.sinks.folders import STAGING_MARKER, move_to_backup, swap_in
from logtally.sources.metric_files import TEXT_MEMBERS, parse_metric_lines, read_lines

log = logging.getLogger(__name__)

PARQUET_FILES = 4
JSON_FILES = 1
JSON_COPY_FOLDER = "compacted"
# Limits only the field names reported in a result. Compaction preserves every field.
LISTED_MEMBERS = 1000

_COMPACTION_TEMP_MARKER = f"{STAGING_MARKER}compaction_"
_MANIFEST_FILE = "_compacted_from"
_MARKER_FILES = ("_SUCCESS", _MANIFEST_FILE)


@dataclass(frozen=True)
class CompactionResult:
    """Outcome for one folder. ``copy`` is the output path and ``files_after`` its file count."""

    folder: str
    status: Literal["compacted", "unchanged", "skipped", "failed"]
    file_format: str | None = None
    copy: str | None = None
    files_after: int = 0
    members: tuple[str, ...] = ()
    reason: str | None = None


class NotCompactableError(ValueError):
    """The folder is not a flat set of data files that can be safely rewritten."""


class CopyMismatchError(RuntimeError):
    """The compacted copy does not match its source. The source is left unchanged."""


@dataclass(frozen=True)
class _Manifest:
    """Metadata written to a verified copy. ``sources`` is a hash of the source file names."""

    sources: str
    row_count: int
    members: list[str]


def compact_subfolders(
    spark: SparkSession, roots: Iterable[str], target_file_bytes: int | None = None
) -> list[CompactionResult]:
    """Compact every subfolder of ``roots``. A failure is reported and does not stop the others."""
    store = FileStore(spark)
    # Map staged copies to their source folder, which is missing if an earlier run crashed mid-swap.
    folders = {
        posixpath.join(root, entry.name.partition(_COMPACTION_TEMP_MARKER)[0])
        for root in roots
        for entry in store.entries(root)
        if entry.is_folder and not entry.is_hidden
    }

    def try_compact(folder: str) -> CompactionResult:
        try:
            compact = {"parquet": compact_parquet, "json": compact_json}[
                _detect_format(store, folder)
            ]
            return compact(spark, folder, target_file_bytes=target_file_bytes)
        except NotCompactableError as exc:
            return CompactionResult(folder, "skipped", reason=str(exc))
        except Exception as error:
            log.error("could not compact %s: %s", folder, error)
            return CompactionResult(folder, "failed", reason=str(error))

    return map_concurrently(spark, try_compact, sorted(folders))


def compact_parquet(
    spark: SparkSession,
    folder: str,
    files: int = PARQUET_FILES,
    target_file_bytes: int | None = None,
) -> CompactionResult:
    """Compact a flat Parquet folder in place into ``files`` files, capped at one per row.

    Each file is written by a single task, so for large folders set ``target_file_bytes`` to scale
    the file count with the data size. The original is moved to ``_replaced``. A verified copy of
    the same files left by an interrupted run is reused.
    """
    folder = folder.rstrip("/")
    store = FileStore(spark)
    layout = _choose_layout(files, target_file_bytes)

    def list_current_files() -> list[str] | None:
        return (
            _filter_visible_files(store.names(folder)) if store.exists(folder) else None
        )

    copy = _recover_verified_copy(spark, folder, list_current_files, layout)
    if copy is None:
        copy = write_parquet_copy(spark, folder, layout)
    if copy is None:
        status = "unchanged"
        columns = spark.read.parquet(folder, mergeSchema=True).columns
    elif manifest := _read_matching_manifest(store, copy, list_current_files()):
        swap_in(store, copy, folder)
        status, columns = "compacted", manifest.members
    else:
        move_to_backup(store, copy)
        raise CopyMismatchError(f"{folder} changed while it was being compacted")
    return CompactionResult(
        folder, status, "parquet", folder, len(list_current_files()), tuple(columns)
    )


def write_parquet_copy(
    spark: SparkSession, folder: str, layout: Layout = FileCountLayout(PARQUET_FILES)
) -> str | None:
    """Stage a verified copy next to ``folder`` for ``compact_parquet``, leaving the source intact.

    Returns the copy's path, or None if the folder already satisfies the layout.
    """
    store = FileStore(spark)
    names = store.names(folder)
    df = spark.read.parquet(folder, mergeSchema=True)
    for name in set(names).difference(list_input_files(df, folder), _MARKER_FILES):
        # Replacing the folder would flatten partitions, leave a commit log pointing at missing
        # files, or drop another job's metadata.
        if name.startswith("_") or store.is_folder(f"{folder}/{name}"):
            raise NotCompactableError(
                f"cannot be replaced in place, as it holds {name}"
            )
    expected = compute_fingerprint(df)
    if layout.holds_for(
        spark, folder, len(_filter_visible_files(names)), expected.row_count
    ):
        return None

    def write_and_reload(repartitioned_df: DataFrame, path: str) -> DataFrame:
        repartitioned_df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    source = Source(
        folder, df, expected.row_count, F.octet_length(F.to_json(F.struct("*")))
    )
    manifest = _Manifest(
        _hash_file_names(_filter_visible_files(names)), expected.row_count, df.columns
    )
    return _write_verified_copy(
        source, folder, layout, write_and_reload, expected, manifest
    )


def compact_json(
    spark: SparkSession,
    folder: str,
    files: int = JSON_FILES,
    target_file_bytes: int | None = None,
) -> CompactionResult:
    """Merge a folder's JSON Lines files into ``files`` files in its ``compacted`` subfolder.

    If ``target_file_bytes`` is set, the file count scales with the data size instead. Lines are
    copied as raw text, which needs no schema and preserves what parsing would lose: rare fields,
    mixed-type values and malformed lines. A folder with no new files is not read.
    """
    folder = folder.rstrip("/")
    store = FileStore(spark)
    layout = _choose_layout(files, target_file_bytes)
    target = f"{folder}/{JSON_COPY_FOLDER}"
    lines = read_lines(spark, folder)
    source_files = list_input_files(lines, folder)

    def write_and_reload(repartitioned_df: DataFrame, path: str) -> DataFrame:
        repartitioned_df.write.text(path)
        for name in _filter_visible_files(store.names(path)):
            store.move(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.json")
        return read_lines(spark, path)

    status = "unchanged"
    if not _is_usable(spark, target, source_files, layout):
        copy = _recover_verified_copy(spark, target, lambda: source_files, layout)
        if copy is None:
            expected, field_names = _inspect_lines(lines)
            source = Source(
                folder, lines, expected.row_count, F.octet_length("line_text") + 1
            )
            manifest = _Manifest(
                _hash_file_names(source_files), expected.row_count, field_names
            )
            copy = _write_verified_copy(
                source, target, layout, write_and_reload, expected, manifest
            )
        swap_in(store, copy, target)
        status = "compacted"
    field_names = tuple(_read_matching_manifest(store, target, source_files).members)
    return CompactionResult(
        folder,
        status,
        "json",
        target,
        len(_filter_visible_files(store.names(target))),
        field_names,
    )


def read_compacted(spark: SparkSession, result: CompactionResult) -> DataFrame:
    """Read a compacted metric folder. JSON yields the known fields, or broken_line if malformed."""
    if result.file_format == "parquet":
        return spark.read.parquet(result.copy)
    broken_line = F.when(F.col("is_broken"), F.col("line_text")).alias("broken_line")
    records = parse_metric_lines(read_lines(spark, result.copy))
    return records.select(*TEXT_MEMBERS, "connection_count", broken_line)


def describe_compacted(spark: SparkSession, result: CompactionResult) -> DataFrame:
    """Return one row with the file, row and connection counts of a compacted metric folder."""
    return read_compacted(spark, result).select(
        F.lit(result.folder).alias("folder"),
        F.lit(result.file_format).alias("file_format"),
        F.lit(result.files_after).alias("files_after"),
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum("connection_count")).alias("connection_total"),
    )


def describe_sizes(spark: SparkSession, result: CompactionResult) -> DataFrame:
    """Extend ``describe_compacted`` with the total and largest file sizes in bytes."""
    sizes = get_file_size_stats(spark, result.copy).first()
    return describe_compacted(spark, result).select(
        "folder",
        "file_format",
        "row_count",
        "connection_total",
        F.col("files_after").cast("long"),
        *(
            F.lit(sizes[name]).cast("long").alias(name)
            for name in ("total_bytes", "largest_bytes")
        ),
    )


def _choose_layout(files: int, target_file_bytes: int | None) -> Layout:
    return (
        FileCountLayout(files)
        if target_file_bytes is None
        else FileSizeLayout(target_file_bytes)
    )


def _detect_format(store: FileStore, folder: str) -> str:
    name = posixpath.basename(folder)
    if not store.exists(folder):
        return "parquet"
    names = store.names(folder)
    if name.endswith("checkpoint") or {"offsets", "commits"} <= set(names):
        raise NotCompactableError("a stream's checkpoint")
    if STAGING_MARKER in name:
        raise NotCompactableError("an unfinished copy of another folder")
    if "=" in name:
        raise NotCompactableError(
            "a partition, whose table would show the copy as a second one"
        )
    entry_by_ext = {
        entry.rpartition(".")[2]: entry for entry in _filter_visible_files(names)
    }
    formats = {
        ext
        for ext, entry in entry_by_ext.items()
        if not store.is_folder(f"{folder}/{entry}")
    }
    if formats not in ({"parquet"}, {"json"}):
        raise NotCompactableError(
            f"holds {sorted(formats) or 'no'} files, not just Parquet or JSON"
        )
    return formats.pop()


def _write_verified_copy(
    source: Source,
    target: str,
    layout: Layout,
    write_and_reload: Callable[[DataFrame, str], DataFrame],
    expected: Fingerprint,
    manifest: _Manifest,
) -> str:
    spark = source.rows.sparkSession
    staging = StagingDirectory(spark, target + _COMPACTION_TEMP_MARKER)
    attempts = []

    def write_to_staging(repartitioned_df: DataFrame) -> str:
        staging.discard()
        attempts.append(write_and_reload(repartitioned_df, staging.path))
        return staging.path

    try:
        layout.lay_out(source, write_to_staging)
        if (actual := compute_fingerprint(attempts[-1])) != expected:
            raise CopyMismatchError(
                f"the copy for {target} has {actual}, its source {expected}"
            )
        FileStore(spark).write_text(
            f"{staging.path}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
    except Exception:
        staging.discard()
        raise
    return staging.path


def _recover_verified_copy(
    spark: SparkSession,
    target: str,
    list_sources: Callable[[], list[str] | None],
    layout: Layout,
) -> str | None:
    """Return a reusable verified copy from an interrupted run, if any. Move the rest to backup."""
    store = FileStore(spark)
    parent, name = posixpath.split(target)
    recovered = None
    for entry in store.names(parent or "."):
        if not entry.startswith(name + _COMPACTION_TEMP_MARKER):
            continue
        copy = posixpath.join(parent, entry)
        if recovered is None and _is_usable(spark, copy, list_sources(), layout):
            recovered = copy
        else:
            move_to_backup(store, copy)
    return recovered


def _is_usable(
    spark: SparkSession, copy: str, source_files: list[str] | None, layout: Layout
) -> bool:
    store = FileStore(spark)
    if (manifest := _read_matching_manifest(store, copy, source_files)) is None:
        return False
    num_files = len(_filter_visible_files(store.names(copy)))
    return source_files is None or layout.holds_for(
        spark, copy, num_files, manifest.row_count
    )


def _read_matching_manifest(
    store: FileStore, copy: str, source_files: Sequence[str] | None
) -> _Manifest | None:
    """Return the manifest of ``copy`` if it is a verified copy of ``source_files``, else None.

    ``source_files`` is None if a run crashed mid-swap, in which case any verified copy matches.
    """
    manifest_path = f"{copy}/{_MANIFEST_FILE}"
    if not store.exists(manifest_path):
        return None
    manifest = _Manifest(**json.loads(store.read_text(manifest_path)))
    return (
        manifest
        if source_files is None or manifest.sources == _hash_file_names(source_files)
        else None
    )


def _hash_file_names(names: Sequence[str]) -> str:
    return hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest()


def _filter_visible_files(names: Iterable[str]) -> list[str]:
    return [name for name in names if not name.startswith(("_", "."))]


def _inspect_lines(lines: DataFrame) -> tuple[Fingerprint, list[str]]:
    """Compute the fingerprint and distinct top-level JSON field names in a single pass."""
    per_skeleton = lines.groupBy(skeleton(F.col("line_text")).alias("kind")).agg(
        F.count("*").alias("lines"), F.sum(row_hash(lines)).alias("checksum")
    )
    # Add a null field name to every line so that the null group holds the grand totals.
    names = F.array_append(
        F.coalesce("members.name", F.array()), F.lit(None).cast("string")
    )
    per_field = (
        with_member_types(per_skeleton, "members", F.col("kind"))
        .select(F.explode_outer(names).alias("name"), "lines", "checksum")
        .groupBy("name")
        .agg(F.sum("lines"), F.sum("checksum"))
    )
    rows = per_field.orderBy(F.asc_nulls_first("name")).take(LISTED_MEMBERS + 1)
    (_, row_count, checksum), *fields = rows or [(None, 0, 0)]
    return Fingerprint(row_count, int(checksum)), [field.name for field in fields]
