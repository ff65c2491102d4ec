"""Test cross-entropy differences against a pure Python reference and held-out labels."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import cross_entropy
from logtally.llm.arrays import encode_varints, decode_varints
from logtally.llm.corpus import read_corpus_table
from logtally.llm.cross_entropy import cross_entropy_difference
from logtally.llm.queries import quality_likeness
from tests.llm.corpora import collect_by_id, make_corpus, empty_corpus, random_text


def tokenize(text: str) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+", text.lower())


def reference_scores(
    texts: dict[int, str], target: list[str], order: int, prior: float
) -> dict:
    vocabulary = {
        word for word, n in Counter(tokenize(" ".join(target))).items() if n >= 2
    }

    def extract_ngrams(text: str) -> list[list[tuple]]:
        tokens = [word if word in vocabulary else "?unknown" for word in tokenize(text)]
        padded = ["?end"] * (order - 1) + tokens + ["?end"]
        return [
            [tuple(padded[end - size : end]) for size in range(1, order + 1)]
            for end in range(order, len(padded) + 1)
        ]

    def count_ngrams(corpus: list[str]) -> tuple[Counter, Counter]:
        ngrams = [
            ngram
            for text in corpus
            for token_ngrams in extract_ngrams(text)
            for ngram in token_ngrams
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def compute_loss(
        text: str, ngram_counts: Counter, context_counts: Counter, scale: float
    ) -> float:
        losses = []
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            prob = (ngram_counts[unigram] + scale) / (
                context_counts[()] + scale * (len(vocabulary) + 2)
            )
            for ngram in higher_order_ngrams:
                weight = scale * prior
                prob = (ngram_counts[ngram] + weight * prob) / (
                    context_counts[ngram[:-1]] + weight
                )
            losses.append(-math.log2(prob))
        return sum(losses) / len(losses)

    scale = count_ngrams(list(texts.values()))[1][()] / max(
        count_ngrams(target)[1][()], 1
    )
    scores = {}
    for doc_id, text in texts.items():
        other_texts = [texts[other_id] for other_id in texts if other_id != doc_id]
        losses = compute_loss(text, *count_ngrams(target), 1), compute_loss(
            text, *count_ngrams(other_texts), scale
        )
        scores[doc_id] = pytest.approx(
            (len(tokenize(text)), *losses, losses[0] - losses[1])
        )
    return scores


@pytest.mark.parametrize(("order", "target_texts"), [(1, 8), (2, 8), (3, 8), (2, 0)])
def test_losses_match_reference(spark, monkeypatch, order, target_texts):
    monkeypatch.setattr(cross_entropy, "_SHARD_NGRAMS", 500)
    monkeypatch.setattr(cross_entropy, "_BLOCK_BYTES", 3000)
    rng = random.Random(order)
    texts = [f"{random_text(rng, rng.randrange(60))}. Ba de, ba de!" for _ in range(25)]
    documents_df, texts_by_id = make_corpus(spark, [*texts, texts[0], "hu " * 1500])
    target_df = documents_df.filter(documents_df.doc_id.between(0, target_texts - 1))
    actual = collect_by_id(
        cross_entropy_difference(documents_df, target_df, order, prior=5.0)
    )
    expected = reference_scores(texts_by_id, texts[:target_texts], order, 5.0)
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == expected


def test_large_target_vocabulary_includes_words_seen_twice(spark):
    target_df = make_corpus(spark, ["ba " * 250_000] * 10 + ["rare pair"] * 2)[
        0
    ].filter("doc_id >= 0")
    documents_df = make_corpus(spark, ["rare pair", "never seen"])[0]
    actual = collect_by_id(cross_entropy_difference(documents_df, target_df, prior=5.0))

    def compute_loss(bigram_count: int, context_count: int, word_count: int) -> float:
        num_tokens, vocab_size = 2_500_000 + 4 + 12, 5
        return -math.log2(
            (bigram_count + 5 * (word_count + 1) / (num_tokens + vocab_size))
            / (context_count + 5)
        )

    rare_loss = compute_loss(2, 12, 2) + compute_loss(2, 2, 2) + compute_loss(2, 2, 12)
    unseen_loss = (
        compute_loss(0, 12, 0) + compute_loss(0, 0, 0) + compute_loss(0, 0, 12)
    )
    assert [3 * actual[doc_id]["target_loss"] for doc_id in (0, 1)] == pytest.approx(
        [rare_loss, unseen_loss]
    )


def test_shuffled_ngrams_and_totals_are_compactly_encoded(spark, monkeypatch):
    map_groups = cross_entropy.map_groups
    payload_sizes = []

    def map_groups_spy(requests_df, *args):
        responses_df = map_groups(requests_df, *args)
        payload_sizes.append(
            requests_df.agg(F.sum(F.length("keys") + F.length("counts"))).first()[0]
        )
        payload_sizes.append(responses_df.agg(F.sum(F.length("answer"))).first()[0])
        return responses_df

    monkeypatch.setattr(cross_entropy, "map_groups", map_groups_spy)
    text = " ".join([f"w{i}" for i in range(1000)] * 2)
    documents_df = make_corpus(spark, [text])[0].filter("doc_id >= 0")
    cross_entropy_difference(documents_df, documents_df)
    num_ngrams, (*_, request_bytes, response_bytes) = 1001 + 1002, payload_sizes
    assert request_bytes <= 2 * 4 * num_ngrams and response_bytes == 2 * num_ngrams


def test_varints_round_trip_at_every_bit_width():
    values = [2**bits - delta for bits in range(64) for delta in (1, 0)] + [2**64 - 1]
    bounds = [0, 0, 5, 5, len(values), len(values)]
    encoded = encode_varints(np.array(values, np.uint64), np.array(bounds))
    assert [array.tolist() for array in decode_varints(encoded)] == [values, bounds]
    assert [array.tolist() for array in decode_varints(encoded[2:3])] == [[], [0, 0]]


def test_hashes_trigrams_exceeding_key_width(spark, monkeypatch):
    numbered_blocks = cross_entropy._numbered_blocks
    monkeypatch.setattr(
        cross_entropy,
        "_numbered_blocks",
        lambda *args: (*numbered_blocks(*args)[:2], 32),
    )
    rng = random.Random(4)
    texts = [random_text(rng, 80) for _ in range(10)]
    documents_df, texts_by_id = make_corpus(spark, texts)
    actual = collect_by_id(
        cross_entropy_difference(
            documents_df, documents_df.filter("doc_id >= 0"), 3, 5.0
        )
    )
    expected = reference_scores(texts_by_id, texts, 3, 5.0)
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == expected


def test_scores_documents_without_tokens(spark):
    documents_df = make_corpus(spark, ["", " "])[0].filter("doc_id >= 0")
    actual = collect_by_id(
        cross_entropy_difference(documents_df, documents_df, prior=5.0)
    )
    expected = reference_scores({0: "", 1: " "}, ["", " "], 2, 5.0)
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == expected


def test_held_out_high_quality_documents_score_lower(spark, medium_dir):
    scores_df = quality_likeness(spark, medium_dir).filter("held_out")
    labeled_rows = scores_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    good_scores, poor_scores = (
        [row.score for row in labeled_rows if row.quality == label] for label in (1, 0)
    )
    assert np.less.outer(good_scores, poor_scores).mean() > 0.85


def test_empty_input(spark):
    assert cross_entropy_difference(empty_corpus(spark), empty_corpus(spark)).isEmpty()
