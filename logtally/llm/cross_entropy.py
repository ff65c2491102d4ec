"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on a target corpus and one on the full (background) corpus. Both use the
same vocabulary, order and smoothing. A document's score is its per-token loss under the target
model minus its loss under the background model: lower scores mean greater similarity to the target.

The n-gram counts grow with the corpus, so they are never collected on one node. Documents are
encoded in blocks. Each block sends its *distinct* n-grams and their counts to the shards that own
them, so even the most frequent n-gram costs only one entry per block. Each shard aggregates the
counts and responds to each block with the totals, in request order. The vocabulary is also sharded:
a similar exchange first gives each block the token IDs of its words. Words are keyed by 64-bit
hashes, and n-gram keys are only as wide as the vocabulary requires. Counts and delta-encoded sorted
keys are serialized as varints to reduce shuffle size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    encode_varints,
    decode_varints,
)
from logtally.llm.corpus import prepare_texts
from logtally.llm.tasks import Batches, map_batches, map_groups, map_texts
from logtally.llm.words import WORDS_AND_PUNCTUATION, split_words
from logtally.workspace import Workspace

ORDER = 2
PRIOR = 1000.0
# Minimum number of occurrences in the target corpus for a word to be in the vocabulary.
MIN_COUNT = 2

_END, _UNKNOWN = 1, 2
_BLOCK_BYTES = 4 * 1024**2
_SHARD_NGRAMS = 4_000_000
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_BLOCK_SCHEMA = "block long, is_target boolean, doc_ids array<long>, lengths array<long>, tokens binary"
_BLOCK_KEY = ["block", "is_target"]
_REQUEST_SCHEMA = (
    "shard long, block long, is_target boolean, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "shard long, block long, is_target boolean, answer binary"


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of both models, excluding n-gram counts. Arrays hold (target, background)."""

    order: int
    prior: float
    token_bits: int
    vocabulary_size: int
    documents: np.ndarray
    tokens: np.ndarray


def cross_entropy_difference(
    documents: DataFrame, target: DataFrame, order: int = ORDER, prior: float = PRIOR
) -> DataFrame:
    """Return (doc_id, n_tokens, target_loss, background_loss, score) for each document.

    Losses and scores are in bits per token. Tokens are lowercased words and runs of ASCII
    punctuation; out-of-vocabulary tokens map to a single unknown token. Each text gets an
    end-of-text token, which counts towards the losses but not ``n_tokens``, so null and empty texts
    are also scored. Each n-gram order is smoothed towards the next lower order with a weight of
    ``prior`` target tokens. Background counts exclude the document being scored (leave-one-out).
    An empty target gives a uniform target model.

    See ``corpus.prepare_texts`` for how irregular rows in either input are handled.
    """
    if not 1 <= order <= 3:
        raise ValueError("order must be 1, 2 or 3")
    spark = documents.sparkSession
    background = prepare_texts(documents)
    target = prepare_texts(target)
    with Workspace(spark) as work:
        blocks, vocabulary_size, token_bits = _numbered_blocks(target, background, work)
        params = _ModelParams(
            order,
            prior,
            token_bits,
            vocabulary_size + _UNKNOWN,
            *_count_documents_and_tokens(blocks),
        )

        num_shards = math.ceil(order * params.tokens.sum() / _SHARD_NGRAMS)
        requests = map_batches(
            blocks, partial(_request_ngram_counts, params, num_shards), _REQUEST_SCHEMA
        )
        responses = work.keep(
            map_groups(requests, ["shard"], _build_count_responses, _RESPONSE_SCHEMA)
        )
        losses = map_batches(
            blocks.filter(~F.col("is_target")).join(
                _group_responses_by_block(responses, "totals"), _BLOCK_KEY
            ),
            partial(_score_blocks, params),
            "doc_id long, n_tokens long, target_loss double, background_loss double",
        )
        return work.result(
            losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
        )


def _numbered_blocks(
    target: DataFrame, background: DataFrame, work: Workspace
) -> tuple[DataFrame, int, int]:
    """Encode both corpora with a shared vocabulary.

    Return the encoded blocks, the vocabulary size and the bit width of a token ID.
    """
    schema = f"{_BLOCK_SCHEMA}, n_words long, words binary, counts binary"
    target_blocks, background_blocks = (
        map_texts(texts, partial(_encode_block, texts is target), schema, _BLOCK_BYTES)
        for texts in (target, background)
    )
    encoded = work.keep(target_blocks.union(background_blocks))
    num_shards = math.ceil(
        (encoded.agg(F.sum("n_words")).first()[0] or 1) / _SHARD_NGRAMS
    )
    requests = map_batches(
        encoded.select(*_BLOCK_KEY, "words", "counts"),
        partial(_request_token_ids, num_shards),
        _REQUEST_SCHEMA,
    )
    responses = work.keep(
        map_groups(
            requests,
            ["shard"],
            partial(_assign_token_ids, num_shards),
            f"{_RESPONSE_SCHEMA}, size long",
        )
    )
    size_stats = (
        responses.select("shard", "size").distinct().agg(F.sum("size"), F.max("size"))
    )
    vocabulary_size, max_shard_size = (value or 0 for value in size_stats.first())
    # Left join: a block with no words sends no requests, so it has no responses.
    joined = encoded.drop("words", "counts").join(
        _group_responses_by_block(responses, "numbers"), _BLOCK_KEY, "left"
    )
    blocks = work.keep(map_batches(joined, _remap_token_ids, _BLOCK_SCHEMA))
    work.release(encoded, responses)
    return (
        blocks,
        vocabulary_size,
        (_UNKNOWN + num_shards * max_shard_size).bit_length(),
    )


def _group_responses_by_block(responses: DataFrame, name: str) -> DataFrame:
    """Collect each block's responses in shard order.

    The result is too large to broadcast, so it carries a sort-merge join hint.
    """
    sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "answer")))[
        "answer"
    ]
    return (
        responses.groupBy(*_BLOCK_KEY).agg(sorted_responses.alias(name)).hint("merge")
    )


def _compress_tokens(tokens: np.ndarray) -> bytes:
    """Split token IDs into byte planes and compress them with zstd."""
    planes = tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def _decompress_tokens(compressed: pa.Scalar, count: int) -> np.ndarray:
    planes = pa.decompress(compressed.as_buffer(), 4 * int(count), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.ravel().view("<u4")


def _encode_block(is_target: bool, chunk: pa.RecordBatch) -> list:
    """Encode a chunk of texts as a single row with block-local token IDs.

    A local ID is an index into the chunk's sorted word hashes; ``len(hashes)`` marks end of text.
    """
    words = split_words(pc.utf8_lower(chunk["text"]), WORDS_AND_PUNCTUATION)
    distinct_words = replace(words, ids=np.arange(len(words.vocabulary)))
    hashes, hash_indices = np.unique(distinct_words.hashes(), return_inverse=True)
    tokens = hash_indices[words.ids]
    doc_ids = chunk["doc_id"].to_numpy()
    compressed = _compress_tokens(np.insert(tokens, words.bounds[1:], len(hashes)))
    block = doc_ids[0], is_target, doc_ids, words.counts + 1, compressed
    vocabulary = (
        len(hashes),
        hashes.tobytes(),
        np.bincount(tokens).astype(np.int32).tobytes(),
    )
    return [[value] for value in (*block, *vocabulary)]


def _remap_token_ids(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for row in range(batch.num_rows):
            global_ids = np.frombuffer(
                b"".join(batch["numbers"][row].as_py() or []), np.uint32
            )
            local_ids = _decompress_tokens(
                batch["tokens"][row], batch["lengths"][row].values.to_numpy().sum()
            )
            block = batch.select([*_BLOCK_KEY, "doc_ids", "lengths"]).take([row])
            yield [
                *block.columns,
                [_compress_tokens(np.append(global_ids, np.uint32(_END))[local_ids])],
            ]


def _count_documents_and_tokens(blocks: DataFrame) -> np.ndarray:
    """Return the document counts and the token counts, each as (target, background)."""
    lengths = blocks.select("is_target", F.explode("lengths").alias("length"))
    rows = lengths.groupBy("is_target").agg(F.count("*"), F.sum("length")).collect()
    totals_by_corpus = {is_target: totals for is_target, *totals in rows}
    return np.array(
        [totals_by_corpus.get(is_target, (0, 0)) for is_target in (True, False)], float
    ).T


def _key_bits(params: _ModelParams) -> int:
    return min(64, params.order * params.token_bits)


def _compute_ngram_keys(
    blocks: pa.RecordBatch, row: int, params: _ModelParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the 1- to n-grams ending at each token, and the document offsets.

    An n-gram's token IDs are bit-packed into one integer, or hashed if they exceed 64 bits.
    Multiplying by an odd constant then spreads these values bijectively over the key range.
    """
    offsets = lengths_to_offsets(blocks["lengths"][row].values.to_numpy())
    tokens = _decompress_tokens(blocks["tokens"][row], offsets[-1]).astype(np.uint64)
    fits_in_64_bits = params.order * params.token_bits <= 64
    base = np.uint64(2**params.token_bits if fits_in_64_bits else _GOLDEN_RATIO)
    keys = [tokens]
    start_context = np.zeros(1, np.uint64)
    for _ in range(1, params.order):
        start_context = start_context * base + _END
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = start_context
        keys.append(context * base + tokens)
    key_bits = _key_bits(params)
    multiplier = np.uint64(_GOLDEN_RATIO >> (64 - key_bits) | 1)
    return np.concatenate(keys) * multiplier & np.uint64(2**key_bits - 1), offsets


def _build_shard_requests(
    block: pa.RecordBatch,
    keys: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    key_bits: int = 64,
) -> list:
    """Split a block's sorted keys and their counts into per-shard requests.

    Keys are range-partitioned across shards, so sorted keys are already in shard order.
    """
    shard_ids = (keys << (64 - key_bits) >> 32) * np.uint64(num_shards) >> 32
    offsets = run_offsets(shard_ids)
    block_keys = block.select(_BLOCK_KEY).take(np.zeros(len(offsets) - 1, int))
    deltas = keys - np.roll(keys, 1)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    payloads = (encode_varints(values, offsets) for values in (deltas, counts))
    return [shard_ids[offsets[:-1]], *block_keys.columns, *payloads]


def _request_token_ids(num_shards: int, batches: Batches) -> Iterator[list]:
    for batch in batches:
        for row in range(batch.num_rows):
            word_hashes = np.frombuffer(batch["words"][row].as_py(), np.uint64)
            counts = np.frombuffer(batch["counts"][row].as_py(), np.int32)
            yield _build_shard_requests(
                batch.slice(row, 1), word_hashes, counts, num_shards
            )


def _request_ngram_counts(
    params: _ModelParams, num_shards: int, batches: Batches
) -> Iterator[list]:
    for batch in batches:
        for row in range(batch.num_rows):
            ngrams, counts = np.unique(
                _compute_ngram_keys(batch, row, params)[0], return_counts=True
            )
            yield _build_shard_requests(
                batch.slice(row, 1), ngrams, counts, num_shards, _key_bits(params)
            )


def _decode_request_keys(requests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded keys of all requests and the number of keys in each request.

    Overflow in the cumulative sum is harmless: it cancels out in the subtraction.
    """
    deltas, offsets = decode_varints(requests["keys"])
    keys = np.cumsum(deltas)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    keys -= np.repeat(keys[starts] - deltas[starts], sizes)
    return keys, sizes


def _sum_counts_by_key(
    requests: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (target, background) totals per key, each entry's key index, and the request sizes."""
    keys, sizes = _decode_request_keys(requests)
    counts = decode_varints(requests["counts"])[0].astype(np.int32)
    is_background = np.repeat(
        ~requests["is_target"].to_numpy(zero_copy_only=False), sizes
    )
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(
        2 * key_indices + is_background, counts, 2 * len(distinct_keys)
    ).astype(np.float32)
    return totals.reshape(-1, 2), key_indices, sizes


def _assign_token_ids(num_shards: int, requests: pa.RecordBatch) -> list:
    """Assign global token IDs to a shard's words.

    IDs are interleaved across shards. Frequent words get the lowest IDs, which compress best.
    """
    totals, key_indices, sizes = _sum_counts_by_key(requests)
    vocab_indices = np.flatnonzero(totals[:, 0] >= MIN_COUNT)
    vocab_indices = vocab_indices[np.argsort(-totals[vocab_indices, 0], kind="stable")]
    token_ids = np.full(len(totals), _UNKNOWN)
    token_ids[vocab_indices] = (
        _UNKNOWN
        + 1
        + requests["shard"][0].as_py()
        + num_shards * np.arange(len(vocab_indices))
    )
    # Cast with Arrow because, unlike NumPy, it raises on overflow.
    responses = binary_array(
        pa.array(token_ids, pa.uint32()).to_numpy()[key_indices],
        lengths_to_offsets(sizes),
    )
    routing_keys = requests.select(["shard", *_BLOCK_KEY])
    return [*routing_keys.columns, responses, np.full(len(sizes), len(vocab_indices))]


def _build_count_responses(requests: pa.RecordBatch) -> list:
    totals, key_indices, sizes = _sum_counts_by_key(requests)
    is_background = ~requests["is_target"].to_numpy(zero_copy_only=False)
    requested_totals = totals[key_indices[np.repeat(is_background, sizes)]]
    responses = encode_varints(
        requested_totals.ravel(), lengths_to_offsets(2 * sizes[is_background])
    )
    return [
        *requests.select(["shard", *_BLOCK_KEY]).filter(is_background).columns,
        responses,
    ]


def _score_blocks(params: _ModelParams, batches: Batches) -> Iterator[list]:
    for batch in batches:
        for row in range(batch.num_rows):
            ngrams, offsets = _compute_ngram_keys(batch, row, params)
            totals = (
                decode_varints(batch["totals"][row].values)[0]
                .astype(np.float32)
                .reshape(-1, 2)
            )
            counts = _leave_one_out_counts(
                ngrams, np.tile(offsets_to_row_indices(offsets), params.order), totals
            )
            losses = _compute_losses(
                params, counts.reshape(2, params.order, -1), offsets
            )
            yield [batch["doc_ids"][row].values, np.diff(offsets) - 1, *losses]


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """For each n-gram in a block, return its count in the target and in all *other* documents."""
    sort_indices = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[sort_indices]
    block_counts = np.diff(run_offsets(ngrams))
    doc_counts = np.diff(run_offsets(ngrams, doc_indices[sort_indices]))
    counts = np.empty((2, len(sort_indices)), np.float32)
    counts[0, sort_indices] = np.repeat(totals[:, 0], block_counts)
    counts[1, sort_indices] = np.maximum(
        np.repeat(totals[:, 1], block_counts) - np.repeat(doc_counts, doc_counts), 0
    )
    return counts


def _compute_losses(
    params: _ModelParams, counts: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each document's mean loss under the target model, then under the background model."""
    lengths = np.diff(offsets)
    for model_index, leave_one_out in enumerate((0, 1)):
        # Scale the priors by corpus size to smooth both models as if the corpora were equally large.
        scale = max(params.tokens[model_index], 1) / max(params.tokens[0], 1)
        total_tokens = np.repeat(
            params.tokens[model_index] - leave_one_out * lengths, lengths
        )
        probs = (counts[model_index, 0] + scale) / (
            total_tokens + scale * params.vocabulary_size
        )
        for lower_order_counts, ngram_counts in zip(
            counts[model_index], counts[model_index, 1:]
        ):
            context_counts = np.roll(lower_order_counts, 1)
            context_counts[offsets[:-1]] = params.documents[model_index] - leave_one_out
            probs = (ngram_counts + scale * params.prior * probs) / (
                context_counts + scale * params.prior
            )
        yield np.add.reduceat(-np.log2(probs), offsets[:-1]) / lengths
