"""Detect benchmark contamination in a training corpus using suffix arrays.

Each input partition is split into shards of a few megabytes, so no text is shuffled. A word-level
suffix array is built per shard, and every suffix of every benchmark item is looked up in it by
binary search. This yields the length and position of every exact match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
    slice_by_size,
    struct_list_array,
)
from logtally.llm.corpus import clean_text, prepare_texts
from logtally.llm.tasks import map_texts
from logtally.llm.words import TokenizedTexts, split_words
from logtally.operators.frames import union_all

WINDOW = 10
BLOCK_BYTES = 8 * 1024**2

_SHARD_BYTES = 4 * 1024**2
_MATCH_BATCH_SIZE = 500_000
# Terminates each text and replaces words outside the benchmark vocabulary. Matches never span it.
_SEPARATOR_TOKEN = 0
_FINDINGS_SCHEMA = (
    "doc_id long, n_words long, hits array<struct<word:int>>, "
    "matches array<struct<item_id:string, item_word:int, doc_word:int, length:int>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_words, hit_words, matches) per document for an (item_id, text) benchmark.

    A match is at least ``window`` consecutive words of an item, or an entire shorter item.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``hit_words`` lists the zero-based indices of document words covered by any match. ``matches``
    holds the longest match per item as (item_id, item_word, doc_word, length). Ties are broken by
    earliest position in the document, then in the item.

    Null and empty texts have no words and never match. Benchmark rows are deduplicated, and items
    without an ID are reported with a null ID. See ``corpus.prepare_texts`` for how malformed
    documents are handled. The benchmark is broadcast in blocks of about ``block_bytes``, each
    requiring one scan of the corpus.
    """
    texts = prepare_texts(documents)
    findings = union_all(
        map_texts(texts, partial(_search_shard, block), _FINDINGS_SCHEMA, _SHARD_BYTES)
        for block in _broadcast_benchmark_blocks(benchmark, window, block_bytes)
    )

    def merge_arrays(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column))))

    return findings.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        merge_arrays("hits.word").alias("hit_words"),
        merge_arrays("matches").alias("matches"),
    )


def summarize_leaked_items(findings: DataFrame) -> DataFrame:
    """Return each matched item's document count and the location of its longest match."""
    matches = findings.select("doc_id", F.inline("matches"))
    location = F.struct("doc_id", "doc_word", "item_word", "length")
    per_item = matches.groupBy("item_id").agg(
        F.count_distinct("doc_id").alias("n_documents"),
        F.min_by(location, F.struct(-F.col("length"), location)).alias("longest"),
    )
    return per_item.select("item_id", "n_documents", "longest.*")


@dataclass(frozen=True)
class _Sequence:
    """Texts encoded as a flat array of token IDs, with a separator after each text."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, vocabulary: pa.Array) -> "_Sequence":
        tokens = np.insert(
            words.places_in(vocabulary) + 1, words.bounds[1:], _SEPARATOR_TOKEN
        )
        return cls(tokens, words.bounds + np.arange(len(words.bounds)))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat positions to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items. ``least_match`` is the minimum match length per suffix."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: _Sequence
    least_match: np.ndarray


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(
        F.col("item_id").cast("string"), clean_text("text").alias("text")
    )
    items = items.filter(F.col("text") != "").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(num_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_index
        ).toArrow()
        words = split_words(pc.ascii_lower(table["text"].combine_chunks()))
        sequence = _Sequence.of(words, words.vocabulary)
        min_lengths = np.clip(words.counts, 1, window).astype(np.int32)[
            offsets_to_row_indices(sequence.bounds)
        ]
        block = _BenchmarkBlock(
            table["item_id"].combine_chunks(), words.vocabulary, sequence, min_lengths
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block)


def _search_shard(broadcast: Broadcast, chunk: pa.RecordBatch) -> list:
    block: _BenchmarkBlock = broadcast.value
    words = split_words(pc.ascii_lower(chunk["text"]))
    shard = _Sequence.of(words, block.vocabulary)
    suffixes = build_suffix_array(
        shard.tokens, depth=int(np.diff(block.items.bounds).max(initial=0))
    )

    match_ends = np.zeros(len(shard.tokens), np.int64)
    longest_matches = np.empty((5, 0), np.int64)
    queries, starts, counts, lengths = _find_match_ranges(shard.tokens, suffixes, block)
    for batch in slice_by_size(counts, _MATCH_BATCH_SIZE):
        position = suffixes[concat_ranges(starts[batch], counts[batch])]
        query, length = (
            np.repeat(values[batch], counts[batch]) for values in (queries, lengths)
        )
        np.maximum.at(match_ends, position, position + length)
        (row, doc_word), (item, item_word) = shard.locate(position), block.items.locate(
            query
        )
        longest_matches = np.hstack(
            [longest_matches, [row, item, -length, doc_word, item_word]]
        )
        longest_matches = longest_matches[:, np.lexsort(longest_matches[::-1])]
        longest_matches = longest_matches[:, run_start_mask(*longest_matches[:2])]

    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    hit_row, hit_word = shard.locate(np.flatnonzero(is_hit))
    row, item, negated_length, doc_word, item_word = longest_matches
    matches = struct_list_array(
        row,
        chunk.num_rows,
        item_id=block.item_ids.take(item),
        item_word=item_word,
        doc_word=doc_word,
        length=-negated_length,
    )
    hits = struct_list_array(hit_row, chunk.num_rows, word=hit_word)
    return [chunk["doc_id"], words.counts, hits, matches]


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return word positions sorted by suffix, up to the next separator or ``depth`` words.

    ``tokens`` must end with a separator. Uses prefix doubling (Larsson and Sadakane, "Faster suffix
    sorting", 2007): a suffix is ranked by its group's first index, and only ties are re-sorted.
    """
    suffixes = np.flatnonzero(tokens != _SEPARATOR_TOKEN)
    # Separators have unique ranks below all words, so reaching one always breaks a tie.
    rank = np.arange(len(tokens))
    slots = np.arange(len(suffixes))
    keys, prefix_length = tokens[suffixes], 1
    while len(slots):
        order = np.argsort(keys)
        tied = suffixes[slots] = suffixes[slots][order]
        if prefix_length >= depth:
            break
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        rank[tied] = len(tokens) + np.repeat(slots[group_offsets[:-1]], group_sizes)
        still_tied = np.repeat(group_sizes > 1, group_sizes)
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] << 32 | rank[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes


def _find_match_ranges(
    tokens: np.ndarray, suffixes: np.ndarray, block: _BenchmarkBlock
) -> np.ndarray:
    """Return matching suffix array ranges as rows (item suffix, start, count, exact match length).

    The search is vectorized over all item suffixes and narrows their ranges one word at a time.
    Entries dropped from either end of a range have reached their maximum match length.
    """
    queries = np.flatnonzero(block.items.tokens != _SEPARATOR_TOKEN)
    low = np.zeros_like(queries)
    high = np.full_like(queries, len(suffixes))
    match_ranges = [np.empty((4, 0), np.int64)]
    depth = 0
    while len(queries):
        targets = block.items.tokens[queries + depth]
        shifted = tokens[depth:]
        next_low = _lower_bound(targets, shifted, suffixes, low, high)
        next_high = _lower_bound(
            targets + (targets != _SEPARATOR_TOKEN), shifted, suffixes, next_low, high
        )
        for start, end in ((low, next_low), (next_high, high)):
            completed = np.stack(
                [queries, start, end - start, np.full_like(queries, depth)]
            )
            match_ranges.append(
                completed[:, (end > start) & (depth >= block.least_match[queries])]
            )
        active = next_low < next_high
        queries = queries[active]
        low = next_low[active]
        high = next_high[active]
        depth = depth + 1
    return np.hstack(match_ranges)


def _lower_bound(
    targets: np.ndarray,
    tokens: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each range for the first index whose token is at least its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below_target = tokens[suffixes[middle]] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low
