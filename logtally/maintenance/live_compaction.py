"""Online compaction of a JSON metric folder with concurrent streaming writes and reads.

The stream's files and commit log are never modified, so the writer and direct readers are
unaffected. Each compaction merges newly committed files into a new ledger segment, together with
any recent segments that are not much larger. Segments therefore at least double in size from newest
to oldest, and their count grows logarithmically with the data until they reach full size.

``read_compacted`` reads the segments plus any committed files not yet compacted. Each file is either
fully covered by a segment or not at all, so every committed line is always read exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import FileStore, list_files
from logtally.sinks.ledger import Ledger
from logtally.sources.metric_files import read_lines

FULL_SEGMENT_BYTES = 1024**3


def compact_new_files(
    spark: SparkSession, folder: str, full_segment_bytes: int = FULL_SEGMENT_BYTES
) -> int:
    """Merge the files committed since the last compaction and return their count."""
    ledger = load_segment_ledger(spark, folder)
    files_df = list_files(spark, folder)
    new_files = ledger.uncovered(files_df)
    if not new_files:
        return 0
    store = FileStore(spark)
    sizes = [
        sum(file.byte_size for file in store.data_files(path))
        for path in ledger.segments
    ]
    merged_bytes = files_df.agg(F.sum("byte_size")).first()[0] - sum(sizes)
    while sizes and sizes[-1] < min(2 * merged_bytes, full_segment_bytes):
        merged_bytes += sizes.pop()
    segments_to_merge = ledger.segments[len(sizes) :]
    lines = read_lines(
        spark, [*segments_to_merge, *(f"{folder}/{name}" for name in new_files)]
    )
    with ledger.adding(new_files, absorbing=len(segments_to_merge)) as segment:
        lines.hint("rebalance").write.text(segment)
    return len(new_files)


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Read every committed line as line_text, using as few files as possible.

    The result is a snapshot, unaffected by later batches and compactions.
    """
    ledger = load_segment_ledger(spark, folder)
    new_files = ledger.uncovered(list_files(spark, folder))
    return read_lines(
        spark, [*ledger.segments, *(f"{folder}/{name}" for name in new_files)]
    )


def load_segment_ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.load(spark, f"{folder}/_segments")
