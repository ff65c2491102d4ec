"""Helpers for running this package's NumPy code in Spark tasks on size-bounded batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.files import FileStore
from logtally.llm.arrays import run_offsets, slice_by_size
from logtally.workspace import create_scratch_folder

# Intermediate arrays use tens of bytes per byte of text, so this keeps task memory near 100 MB.
CHUNK_BYTES = 2 * 1024**2
# Per-row overhead added to the text size, which caps the row count of chunks with tiny texts.
_ROW_BYTES = 512
_LIBRARY_ARCHIVE = "logtally-library.zip"
_ship_lock = threading.Lock()

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Iterable[list]], ddl: str
) -> DataFrame:
    """Run ``step`` via ``mapInArrow``. It must yield column lists matching the ``ddl`` schema."""
    ship_library(rows.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in step(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], list],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``step`` to chunks of rows with about ``chunk_bytes`` bytes in the ``text`` column."""
    return map_batches(
        rows, lambda batches: map(step, iter_text_chunks(batches, chunk_bytes)), ddl
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.RecordBatch], list],
    ddl: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``step``. The caller must ensure each group fits in memory."""

    def process_groups(batches: Batches) -> Iterator[list]:
        for batch in align_batches_to_groups(batches, *keys):
            for start, end in pairwise(
                run_offsets(*(batch[key].to_numpy() for key in keys))
            ):
                yield step(batch[start:end])

    return map_batches(
        repartition_for_compute(rows, *keys).sortWithinPartitions(*keys),
        process_groups,
        ddl,
    )


def iter_text_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries. A text larger than ``chunk_bytes`` is not split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, chunk_bytes
        ):
            yield batch[row_slice]


def align_batches_to_groups(batches: Batches, *keys: str) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    buffered = []
    for batch in batches:
        last_group_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        if last_group_start or (
            buffered and any(buffered[-1][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a step that is compute-heavy relative to its input size.

    The partition count is explicit because AQE would otherwise coalesce the partitions by size.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, *keys)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, even on executors that do not have it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files("logtally"), "logtally")
        store = FileStore(spark)
        path = f"{create_scratch_folder(spark, 'library')}/{_LIBRARY_ARCHIVE}"
        store.write_bytes(path, buffer.getvalue())
        sc.addPyFile(store.qualified(path))


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, archive_dir: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_dir}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_dir}/{entry.name}", entry.read_bytes())
