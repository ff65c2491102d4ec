"""Tests that sequence packing preserves the tokenizer's ids and uses few sequences."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logtally.llm.grouping_ga import Island
from logtally.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from logtally.llm.queries import packing_plan
from logtally.llm.tokens import encoder_for
from tests.llm.corpora import collect_by_id, make_corpus, empty_corpus, random_text
from tests.support import create_df, collect_rows


def generate_triplet_sizes(num_bins: int) -> np.ndarray:
    """Generate size triplets that exactly fill bins of 1000, a hard case for greedy packing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(tokenizer_dir, name):
    rng = random.Random(1)
    fragments = [
        *(
            "The",
            "it",
            "'S",
            "'ll",
            "J",
            "̌",
            "é",
            "ßíÿµ",
            "ÉÀ",
            "İ",
            "ΟΣ",
            "×",
            "42",
            "한",
        ),
        *(
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
            "!",
            "...",
            "'",
            "≠",
            "\U0001f600",
            "\x00",
            "\x1c",
        ),
        *(" ", " ", " ", "\n", "\x0b", " ", " ", "\x85"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(4000)]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoder = encoder_for((tokenizer_dir / name).read_text(encoding="utf-8"))
    for batch in (texts[:2000], texts[2000:], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_evolution_beats_best_fit_decreasing():
    sizes = generate_triplet_sizes(40)
    island = Island(sizes, 1000, np.random.default_rng(0))
    (greedy,) = island.evolve([], size=1, children=0)
    population = island.evolve([greedy], size=4, children=300)
    assert population[0].max() + 1 <= 42 < greedy.max() + 1
    for packing in population:
        loads = np.bincount(packing, sizes)
        assert 0 < loads.min() and loads.max() <= 1000


def test_island_model_beats_greedy_packing_and_is_deterministic(spark):
    rows = [
        (doc_id, 0, size)
        for doc_id, size in enumerate(generate_triplet_sizes(40).tolist())
    ]
    pieces = create_df(spark, rows, "doc_id long, piece int, length long")
    greedy, evolved, repartitioned = (
        collect_by_id(pack_pieces(df, 1000, config))
        for df, config in [
            (pieces, EvolutionConfig(islands=1, epochs=1, population=1, children=0)),
            (pieces, EvolutionConfig()),
            (pieces.repartition(3), EvolutionConfig()),
        ]
    )
    assert evolved == repartitioned
    sequence_counts = [
        len({row["sequence_id"] for row in plan.values()}) for plan in (evolved, greedy)
    ]
    assert sequence_counts[0] < sequence_counts[1]


def test_sequences_unpack_to_original_token_ids(spark, tokenizer_dir):
    rng = random.Random(2)
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    texts = [random_text(rng, rng.randrange(40)) for _ in range(150)]
    documents, texts_by_id = make_corpus(
        spark, [*texts, "a " * 63, "a " * 64, random_text(rng, 5000)]
    )
    packed = pack_pieces(
        tokenize_into_pieces(documents, tokenizer_path, 64),
        64,
        EvolutionConfig(pool_pieces=150),
    )
    sequences = collect_by_id(assemble_sequences(packed))

    pieces = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id]["ids"], "<u4")
        assert (row.piece, row.start) == (len(pieces[row.doc_id]), 64 * row.piece)
        pieces[row.doc_id].append(ids[row.offset : row.offset + row.length].tolist())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    total_tokens = 0
    assert pieces.keys() == texts_by_id.keys()
    for doc_id, text in texts_by_id.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert pieces[doc_id] == [
            ids[start : start + 64] for start in range(0, len(ids), 64)
        ]
        total_tokens += len(ids)
    lengths = [len(row["ids"]) // 4 for row in sequences.values()]
    assert max(lengths) <= 64 and sum(lengths) == total_tokens
    assert len(sequences) <= 1.03 * total_tokens / 64


def test_plan_includes_checksums_and_handles_empty_corpus(spark, tokenizer_dir):
    documents = create_df(spark, [(5, None)], "doc_id long, text string")
    plan = packing_plan(documents, str(tokenizer_dir))
    assert collect_rows(plan) == [(5, 0, 0, 1, zlib.crc32(bytes(4)), 0, 0)]
    assert packing_plan(empty_corpus(spark), str(tokenizer_dir)).isEmpty()
