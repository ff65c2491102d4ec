"""Exact substring deduplication using a suffix array built in Spark by prefix doubling.

A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs elsewhere
(Lee et al., "Deduplicating training data makes language models better", 2022).

One row per byte would shuffle hundreds of times the corpus size, so the array is sparse. It holds
only the suffixes at content-defined *anchors* (Schleimer et al., "Winnowing", 2003), which fall at
the same relative positions in every copy of a passage.

1. Rank the anchors by a short prefix.
2. Pair each rank with the rank at an offset that doubles on every pass, then sort and re-rank the
   pairs. Suffixes with a unique rank are dropped. Those still tied once the prefix exceeds
   ``min_length`` are repeats.
3. Repeats rarely start or end at an anchor, so compare the substrings that cross a repeat's
   boundaries with those whose anchors have the same rank. This makes the result byte-exact.

Substrings are represented by 128-bit fingerprints when sorted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from logtally.llm.corpus import join_texts, prepare_texts
from logtally.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    iter_text_chunks,
    align_batches_to_groups,
)
from logtally.workspace import Workspace

MIN_LENGTH = 400
DOUBLINGS = 2
GRAM_SIZE = 4
MAX_STRIDE = 256

_TILES_AT_ONCE = 2048
_CACHE_BYTES = 256 * 1024
# ``start`` and ``end`` delimit the prefix of a suffix compared so far. The suffix anchors the
# substrings that start ``lead // 256`` down to ``lead % 256`` bytes before it. Its sort key is the
# pair (major, minor).
_POSITION_COLUMNS = ("doc_id", "start", "end", "lead")
_PAIR_SCHEMA = "doc_id long, start int, end int, lead int, major long, minor long"


@dataclass(frozen=True)
class _DoublingSchedule:
    """Prefix-doubling sizes, chosen so that only the final pass exceeds ``min_length``."""

    min_length: int
    doublings: int

    @property
    def stride(self) -> int:
        """Winnowing window size: any ``stride`` consecutive positions include an anchor."""
        return min(
            MAX_STRIDE,
            (self.min_length - 2**self.doublings) // (2 * self.doublings + 1),
        )

    @property
    def offsets(self) -> list[int]:
        max_offset = (
            self.min_length - (self.doublings + 1) * (self.stride - 1) - GRAM_SIZE
        )
        return [
            max_offset // 2 ** (self.doublings - 1) * 2**step
            for step in range(self.doublings)
        ]

    @property
    def prefix(self) -> int:
        """Initial prefix length, covering all bytes that determine the first offset's anchor."""
        return self.offsets[0] + self.stride - 1 + GRAM_SIZE


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, doublings: int = DOUBLINGS
) -> DataFrame:
    """Remove passages that occur more than once and return (doc_id, n_bytes, spans, kept).

    ``spans`` holds the maximal removed ranges as (start, end) UTF-8 byte offsets. ``kept`` is
    binary because a span may end mid-character. Every copy is removed, including overlapping
    copies in the same document; matches never cross document boundaries. Nothing is removed from
    null, empty or short texts. Irregular rows are handled by ``corpus.prepare_texts``, so a
    duplicate row does not count as a repeat of itself.

    ``doublings`` only affects cost: higher values start with shorter prefixes and more anchors.
    """
    schedule = _DoublingSchedule(min_length, doublings)
    if doublings < 1 or min(schedule.stride, *schedule.offsets) < 1:
        raise ValueError(
            f"{min_length} bytes cannot be reached in {doublings} doublings"
        )
    texts = prepare_texts(documents)
    spans = _find_repeats(texts, schedule)
    schema = "doc_id long, n_bytes long, spans array<struct<start:int, end:int>>, kept binary"
    joined = join_texts(texts, spans, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return map_texts(joined, _remove_spans, schema)


def _find_repeats(texts: DataFrame, schedule: _DoublingSchedule) -> DataFrame:
    with Workspace(texts.sparkSession) as work:
        anchors = map_texts(
            texts, partial(_extract_anchors, schedule), _PAIR_SCHEMA, _CACHE_BYTES
        )
        passes = [_sort_and_rank(anchors, work)]
        for offset in schedule.offsets:
            tied_suffixes = _partition_by_document(_find_tied_suffixes(passes[-1]))
            pairs = map_batches(
                tied_suffixes, partial(_pair_at_offset, offset), _PAIR_SCHEMA
            )
            passes.append(_sort_and_rank(pairs, work))
        repeats = work.keep(merge_spans(_find_tied_suffixes(passes[-1])))
        unresolved = work.keep(
            _find_unresolved_anchors(
                _find_tied_suffixes(passes[-2]), repeats, schedule, work
            )
        )
        work.release(*passes)
        boundary_repeats = _find_boundary_repeats(
            join_texts(texts, unresolved), schedule, work
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "spans"
        )
        return work.result(
            merge_spans(repeats.union(boundary_repeats))
            .groupBy("doc_id")
            .agg(sorted_spans)
        )


def _extract_anchors(schedule: _DoublingSchedule, chunk: pa.RecordBatch) -> list:
    """Return the anchors in a chunk, each with the fingerprint of its initial prefix."""
    content, offsets = get_bytes_and_offsets(chunk["text"])
    anchor_by_position = np.arange(
        len(content), dtype=np.uint32
    ) + compute_anchor_distances(content, schedule.stride)
    is_run_start = np.append(run_start_mask(anchor_by_position), True)
    is_run_start[offsets] = True
    runs = np.flatnonzero(is_run_start)
    first, last = runs[:-1], runs[1:] - 1
    anchors = anchor_by_position[first].astype(np.int64)
    lead = (anchors - first) * 256 + anchors - last
    row_idx = np.searchsorted(offsets, first, "right") - 1
    is_valid = anchors + schedule.prefix <= offsets[row_idx + 1]
    is_valid &= np.diff(offsets)[row_idx] >= schedule.min_length
    row_idx = row_idx[is_valid]
    anchors = anchors[is_valid]
    start = anchors - offsets[row_idx]
    position_cols = [
        chunk["doc_id"].take(row_idx),
        start,
        start + schedule.prefix,
        lead[is_valid],
    ]
    return [
        *position_cols,
        *_compute_fingerprints(content, anchors, anchors + schedule.prefix),
    ]


def compute_anchor_distances(content: np.ndarray, stride: int) -> np.ndarray:
    """Return each position's distance to the first minimum-hash n-gram of the next ``stride``."""
    padded = np.concatenate([content, np.zeros(stride + GRAM_SIZE, np.uint8)])
    ngrams = np.ndarray(len(content) + stride, "<u4", padded, strides=(1,))
    # Pack the hash into the upper three bytes and accumulate the distance in the low byte.
    window_min = ngrams * np.uint32(0x9E3779B1) & np.uint32(0xFFFFFF00)
    width = 1
    while width < stride:
        step = min(width, stride - width)
        shifted = window_min[step:] + np.uint32(step)
        window_min = np.minimum(window_min[:-step], shifted, out=shifted)
        width += step
    return window_min[: len(content)] & np.uint32(0xFF)


def _compute_fingerprints(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each substring's 128-bit fingerprint as two int64 halves."""
    data = content.tobytes()
    hash_fn = xxhash.xxh3_128_digest
    digests = [
        hash_fn(data[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def _sort_and_rank(pairs: DataFrame, work: Workspace) -> DataFrame:
    """Sort suffixes by (major, minor), give equal pairs the same rank, and drop unique ones.

    The range partitioning key includes the position, so a hot key is spread across many tasks.
    """
    partitioned = pairs.repartitionByRange("major", "minor", "doc_id", "start")
    sorted_pairs = partitioned.sortWithinPartitions("major", "minor")
    numbered = sorted_pairs.withColumn("number", F.monotonically_increasing_id())
    return work.keep(
        map_batches(numbered, _rank_sorted, f"{_PAIR_SCHEMA}, rank long, tied boolean")
    )


def _find_tied_suffixes(ranked: DataFrame) -> DataFrame:
    """Return the suffixes that share a rank with another suffix.

    A sort task cannot tell whether its first and last pairs continue in adjacent partitions. The
    ranks of those two boundary rows per partition are reconciled here and broadcast.
    """
    pair_window = Window.partitionBy("major", "minor")
    boundary_rows = (
        ranked.filter(F.isnotnull("major")).select("major", "minor", "rank").distinct()
    )
    reconciled_ranks = boundary_rows.select(
        "rank",
        F.min("rank").over(pair_window).alias("joint_rank"),
        F.count("*").over(pair_window).alias("tasks"),
    ).filter("tasks > 1")
    return (
        ranked.join(F.broadcast(reconciled_ranks), "rank", "left")
        .filter(F.col("tied") | F.isnotnull("joint_rank"))
        .select(*_POSITION_COLUMNS, F.coalesce("joint_rank", "rank").alias("rank"))
    )


def _rank_sorted(batches: Batches) -> Iterator[list]:
    """Rank each pair by its first row's number. Only partition boundary rows retain their pair."""
    prev_pair, prev_rank = None, 0
    batch = next(batches, None)
    while batch is not None:
        next_batch = next(batches, None)
        major, minor = batch["major"].to_numpy(), batch["minor"].to_numpy()
        runs = run_offsets(major, minor)
        ranks = batch["number"].to_numpy()[runs[:-1]]
        is_tied = np.diff(runs) > 1
        if prev_pair == _get_pair(batch, 0):
            ranks[0], is_tied[0] = prev_rank, True
        if next_batch is not None and _get_pair(batch, -1) == _get_pair(next_batch, 0):
            is_tied[-1] = True
        is_boundary = np.zeros(len(major), bool)
        is_boundary[0] = prev_pair is None
        is_boundary[-1] |= next_batch is None

        run_idx = offsets_to_row_indices(runs)
        keep_idx = np.flatnonzero(is_tied[run_idx] | is_boundary)
        pair = [
            pa.array(key[keep_idx], mask=~is_boundary[keep_idx])
            for key in (major, minor)
        ]
        yield [
            *batch.select(_POSITION_COLUMNS).take(keep_idx).columns,
            *pair,
            ranks[run_idx[keep_idx]],
            is_tied[run_idx[keep_idx]],
        ]
        prev_pair = _get_pair(batch, -1)
        prev_rank = ranks[-1]
        batch = next_batch


def _get_pair(batch: pa.RecordBatch, row_idx: int) -> tuple[int, int]:
    return batch["major"][row_idx].as_py(), batch["minor"][row_idx].as_py()


def _partition_by_document(df: DataFrame) -> DataFrame:
    return df.repartition("doc_id").sortWithinPartitions("doc_id")


def _iter_in_text_order(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield (document offsets, columns) for complete documents, each sorted by ``start``.

    Adding the offsets to positions prevents collisions between documents.
    """
    for batch in align_batches_to_groups(batches, "doc_id"):
        doc_offset = np.cumsum(run_start_mask(batch["doc_id"].to_numpy())) << 32
        order = np.argsort(doc_offset + batch["start"].to_numpy())
        yield doc_offset, [column.to_numpy()[order] for column in batch.columns]


def _pair_at_offset(offset: int, batches: Batches) -> Iterator[list]:
    """Pair each suffix with the anchor for ``start + offset``, if that anchor is still tied."""
    for doc_offset, (doc_id, start, end, lead, rank) in _iter_in_text_order(batches):
        position = doc_offset + start
        match_idx = (
            np.searchsorted(position - lead // 256, position + offset, "right") - 1
        )
        found = position + offset <= (position - lead % 256)[match_idx]
        match_idx = match_idx[found]
        yield [
            doc_id[found],
            start[found],
            end[match_idx],
            lead[found],
            rank[found],
            rank[match_idx],
        ]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""

    def merge(batches: Batches) -> Iterator[list]:
        for doc_offset, (doc_id, start, end) in _iter_in_text_order(batches):
            max_end = np.maximum.accumulate(doc_offset + end) - doc_offset
            is_span_start = run_start_mask(doc_offset) | (start > np.roll(max_end, 1))
            yield [
                doc_id[is_span_start],
                start[is_span_start],
                max_end[np.roll(is_span_start, -1)],
            ]

    spans = _partition_by_document(spans.select("doc_id", "start", "end"))
    return map_batches(spans, merge, "doc_id long, start int, end int")


def _find_unresolved_anchors(
    candidates: DataFrame,
    repeats: DataFrame,
    schedule: _DoublingSchedule,
    work: Workspace,
) -> DataFrame:
    """Collect, per document, all anchors of any rank with substrings not covered by ``repeats``.

    Anchors of identical substrings have the same rank in ``candidates``. Frequent ranks are split
    into ``shares`` buckets to limit skew.
    """
    spans = candidates.select(
        "doc_id",
        (F.col("start") - F.shiftright("lead", 8)).alias("start"),
        (F.col("start") - F.col("lead") % 256 + schedule.min_length).alias("end"),
        "rank",
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_repeat_end = F.max(F.when(F.isnull("rank"), F.col("end")).otherwise(0)).over(
        doc_window
    )
    all_spans = spans.unionByName(repeats, allowMissingColumns=True).withColumn(
        "until", max_repeat_end
    )
    ranks = all_spans.groupBy("rank").agg(
        F.bool_or(F.col("end") > F.col("until")).alias("is_open"),
        F.ceil(F.count("*") / _TILES_AT_ONCE).alias("shares"),
    )
    anchors = candidates.join(work.keep(ranks.filter("is_open")), "rank")
    anchor_struct = F.struct("start", "end", "lead", "rank", "shares")
    return anchors.groupBy("doc_id").agg(F.collect_list(anchor_struct).alias("anchors"))


def _find_boundary_repeats(
    texts: DataFrame, schedule: _DoublingSchedule, work: Workspace
) -> DataFrame:
    """Return the spans of repeated substrings among those anchored at each text's ``anchors``.

    Most ranks are resolved within a single task. When a rank is split across buckets, each bucket
    sends its distinct substrings to one additional sort.
    """
    tiles = map_texts(
        texts,
        partial(_extract_tiles, schedule.min_length),
        "doc_id long, start int, lead int, rank long, shares long, text binary",
    ).withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), "shares"))
    sorted_tiles = tiles.repartition("rank", "share").sortWithinPartitions(
        "rank", "share"
    )
    compared = work.keep(
        map_batches(
            sorted_tiles, partial(_compare_tiles, schedule.min_length), _PAIR_SCHEMA
        )
    )
    cross_bucket_repeats = _find_tied_suffixes(
        _sort_and_rank(compared.filter(F.isnotnull("major")), work)
    )
    span_cols = ("doc_id", "start", "end")
    return (
        compared.filter(F.isnull("major"))
        .select(*span_cols)
        .union(cross_bucket_repeats.select(*span_cols))
    )


def _extract_tiles(length: int, chunk: pa.RecordBatch) -> list:
    """Extract each anchor's tile: the bytes its substrings span, minus those its rank encodes."""
    content, offsets = get_bytes_and_offsets(chunk["text"])
    row_idx, start, end, lead, rank, n_buckets = unnest(chunk["anchors"])
    first = start - lead // 256
    last = np.minimum(start - lead % 256, np.diff(offsets)[row_idx] - length)
    in_bounds = first <= last
    range_starts = (np.column_stack([first, end]) + offsets[row_idx, None])[in_bounds]
    sizes = np.column_stack([start - first, last + length - end])[in_bounds]
    tiles = binary_array(
        content[concat_ranges(range_starts.ravel(), sizes.ravel())],
        lengths_to_offsets(sizes.sum(1)),
    )
    lead = (start - first) * 256 + start - last
    columns = chunk["doc_id"].to_numpy()[row_idx], start, lead, rank, n_buckets
    return [*(column[in_bounds] for column in columns), tiles]


def _compare_tiles(length: int, batches: Batches) -> Iterator[list]:
    """Yield confirmed repeat spans with a null sort key, and substrings to sort with their key."""
    for batch in align_batches_to_groups(iter_text_chunks(batches), "rank", "share"):
        doc_id, anchor, lead, rank, n_buckets = (
            column.to_numpy() for column in batch.columns[:5]
        )
        content, offsets = get_bytes_and_offsets(batch["text"])
        salt = mix64(rank.view(np.uint64)).view(np.int64)
        nulls = pa.nulls(len(rank))

        # All substrings of duplicate tiles are repeats, so only one copy is compared below.
        major, minor = _compute_fingerprints(content, offsets[:-1], offsets[1:])
        is_first, is_duplicate = _flag_duplicates(major ^ (salt + lead), minor)
        first = anchor - lead // 256
        last = anchor - lead % 256
        span_cols = (
            doc_id[is_duplicate],
            first[is_duplicate],
            last[is_duplicate] + length,
        )
        yield [*span_cols, *[nulls[: is_duplicate.sum()]] * 3]

        counts = (last - first + 1) * is_first
        tile_idx = offsets_to_row_indices(lengths_to_offsets(counts))
        start = concat_ranges(first, counts)
        byte_starts = (offsets[:-1] - first)[tile_idx] + start
        byte_ends = (offsets[1:] - last)[tile_idx] + start
        major, minor = _compute_fingerprints(content, byte_starts, byte_ends)
        major = major ^ ((salt + anchor)[tile_idx] - start)
        is_first, is_tied = _flag_duplicates(major, minor)
        tied_idx = np.flatnonzero(is_tied & ~is_duplicate[tile_idx])
        runs = run_offsets(tile_idx[tied_idx])
        first = tied_idx[runs[:-1]]
        last = tied_idx[runs[1:] - 1]
        yield [
            doc_id[tile_idx[first]],
            start[first],
            start[last] + length,
            *[nulls[: len(last)]] * 3,
        ]

        pending = np.flatnonzero(is_first & (n_buckets > 1)[tile_idx])
        position_cols = [
            doc_id[tile_idx[pending]],
            start[pending],
            start[pending] + length,
            np.zeros_like(pending),
        ]
        yield [*position_cols, major[pending], minor[pending]]


def _flag_duplicates(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each pair and for pairs occurring more than once."""
    interleaved = np.column_stack([major, minor]).ravel()
    encoded = binary_array(
        interleaved, np.arange(0, len(interleaved) + 1, 2)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    return run_start_mask(np.maximum.accumulate(codes)), np.bincount(codes)[codes] > 1


def unnest(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices followed by one array per field."""
    row_idx = offsets_to_row_indices(
        lengths_to_offsets(lists.value_lengths().to_numpy())
    )
    return [row_idx, *(field.to_numpy() for field in lists.flatten().flatten())]


def _remove_spans(chunk: pa.RecordBatch) -> list:
    content, offsets = get_bytes_and_offsets(chunk["text"])
    row_idx, starts, ends = unnest(chunk["spans"])
    boundaries = np.column_stack(
        [offsets[row_idx] + starts, offsets[row_idx] + ends]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(content))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed = np.bincount(row_idx, ends - starts, chunk.num_rows).astype(np.int64)
    deduplicated = binary_array(
        content[keep_mask], offsets - lengths_to_offsets(n_removed)
    )
    return [chunk["doc_id"], np.diff(offsets), chunk["spans"], deduplicated]
