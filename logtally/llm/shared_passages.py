"""Detection of passages that appear verbatim in multiple documents, regardless of byte length.

A word is shared if it lies in a *window* of ``min_words`` words that also occurs in another
document. As in ``repeats``, Spark only processes the suffixes at anchors, and identical windows
have the same anchor.

1. Group suffixes by their leading words, and drop groups confined to a single document.
2. Compare *tiles*, the text spanned by all of an anchor's windows. If all tiles in a group are
   identical, they are shared.
3. Compare every window in the remaining groups, which makes the result exact at the word level.

Words are compared by 64-bit hashes, and tiles and windows by two 64-bit fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import mix64, concat_ranges, run_offsets
from logtally.llm.corpus import join_texts, prepare_texts
from logtally.llm.repeats import (
    GRAM_SIZE,
    MAX_STRIDE,
    merge_spans,
    compute_anchor_distances,
    unnest,
)
from logtally.llm.tasks import map_texts
from logtally.llm.words import WHITESPACE_DELIMITED, split_words
from logtally.workspace import Workspace

MIN_WORDS = 51

_SPAN_COLUMNS = ("doc_id", "start", "end")
# ``prefix`` fingerprints the words starting at the anchor; ``whole`` fingerprints the entire span.
_SPAN_SCHEMA = "doc_id long, start int, end int, prefix long, whole long"


def find_shared_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return (doc_id, passages) for texts sharing ``min_words`` consecutive words with another.

    ``passages`` holds the maximal shared ranges as (start, end) word offsets. Words are delimited
    by ASCII spaces or control characters, so case and punctuation matter but line breaks do not. A
    passage repeated only within its own document is not shared. Irregular rows are handled by
    ``corpus.prepare_texts``.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    texts = prepare_texts(documents)
    with Workspace(texts.sparkSession) as work:
        tiles = map_texts(texts, partial(_extract_tiles, min_words), _SPAN_SCHEMA)
        all_equal = (F.min("whole") == F.max("whole")).alias("all_equal")
        candidates = _filter_shared_spans(tiles, ["prefix"], work, all_equal)

        tiles_agg = F.collect_list(F.struct("start", "end", "prefix")).alias("tiles")
        unresolved = candidates.filter("not all_equal").groupBy("doc_id").agg(tiles_agg)
        windows = map_texts(
            join_texts(texts, unresolved),
            partial(_extract_windows, min_words),
            _SPAN_SCHEMA,
        )
        confirmed = _filter_shared_spans(windows, ["whole", "prefix"], work)

        shared_spans = merge_spans(
            candidates.filter("all_equal")
            .select(*_SPAN_COLUMNS)
            .union(confirmed.select(*_SPAN_COLUMNS))
        )
        sorted_passages = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "passages"
        )
        return work.result(shared_spans.groupBy("doc_id").agg(sorted_passages))


def _filter_shared_spans(
    spans: DataFrame, keys: list[str], work: Workspace, *agg_exprs: Column
) -> DataFrame:
    """Return spans whose ``keys`` occur in multiple documents, with per-key aggregates.

    The groups are materialized before the join so that Spark can split a skewed key across tasks.
    """
    spans = work.keep(spans)
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("in_several")
    groups = spans.groupBy(*keys).agg(in_multiple_docs, *agg_exprs)
    groups = work.keep(groups.filter("in_several").drop("in_several"))
    shared_spans = work.keep(spans.join(groups.hint("merge"), keys).drop("whole"))
    work.release(spans, groups)
    return shared_spans


def _extract_tiles(min_words: int, chunk: pa.RecordBatch) -> list:
    """Extract each anchor's tile from a chunk. Its first and last windows together cover it."""
    prefix_words = min(min_words, max(GRAM_SIZE, min_words // 3))
    stride = min(MAX_STRIDE, min_words - prefix_words + 1)
    words = split_words(chunk["text"], WHITESPACE_DELIMITED)
    hashes = words.hashes()
    prefix_hashes = _extend_fingerprints(hashes, 1, prefix_words)
    window_hashes = _extend_fingerprints(prefix_hashes, prefix_words, min_words)

    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    anchors = starts + compute_anchor_distances(hashes.astype(np.uint8), stride)[starts]
    runs = run_offsets(anchors)
    first = starts[runs[:-1]]
    last = starts[runs[1:] - 1]
    tile_hashes = (
        mix64(window_hashes[first] + (last - first).astype(np.uint64))
        + window_hashes[last]
    )
    row_idx = np.searchsorted(words.bounds, first, "right") - 1
    doc_offset = words.bounds[row_idx]
    span_cols = [
        chunk["doc_id"].take(row_idx),
        first - doc_offset,
        last + min_words - doc_offset,
    ]
    return [
        *span_cols,
        prefix_hashes[anchors[runs[:-1]]].view(np.int64),
        tile_hashes.view(np.int64),
    ]


def _extract_windows(min_words: int, chunk: pa.RecordBatch) -> list:
    """Explode each text's ``tiles`` into one row per window."""
    words = split_words(chunk["text"], WHITESPACE_DELIMITED)
    row_idx, start, end, prefix = unnest(chunk["tiles"])
    counts = end - start - min_words + 1
    row_idx = np.repeat(row_idx, counts)
    start = concat_ranges(start, counts)
    window_hashes = _extend_fingerprints(words.hashes(), 1, min_words)[
        words.bounds[row_idx] + start
    ]
    span_cols = [chunk["doc_id"].take(row_idx), start, start + min_words]
    return [*span_cols, np.repeat(prefix, counts), window_hashes.view(np.int64)]


def _extend_fingerprints(
    fingerprints: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend the fingerprint at each position from ``width`` words to ``target_width`` words."""
    while width < target_width:
        offset = min(width, target_width - width)
        fingerprints = mix64(fingerprints[:-offset]) + fingerprints[offset:]
        width += offset
    return fingerprints
