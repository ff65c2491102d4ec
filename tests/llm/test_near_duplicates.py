"""Test near-duplicate clustering against brute-force pairwise similarity."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm import near_duplicates
from logtally.llm.near_duplicates import compute_num_bands, cluster_near_duplicates
from logtally.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    reference_components,
    empty_corpus,
    random_text,
    random_words,
)


def weighted_shingles(text: str) -> dict[tuple, float]:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    starts = range(max(len(words) - 4, bool(words)))
    counts = Counter(tuple(words[start : start + 5]) for start in starts)
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard_similarity(a: dict, b: dict) -> float:
    weight_pair_counts = Counter(
        (a.get(shingle, 0), b.get(shingle, 0)) for shingle in a | b
    )
    return sum(
        count
        / sum(
            n * max(x / weight_a, y / weight_b)
            for (x, y), n in weight_pair_counts.items()
        )
        for (weight_a, weight_b), count in weight_pair_counts.items()
        if weight_a and weight_b
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = "".join(random_words(rng, 2))
    return " ".join(words)


def test_signatures_approximate_exact_similarity():
    rng = random.Random(1)
    short_phrase = random_text(rng, 8) + " "
    long_phrase = random_text(rng, 30) + " "
    texts = [
        short_phrase * 9 + long_phrase,
        short_phrase * 2 + long_phrase * 3 + random_text(rng, 20),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    a = slice(*bags.bounds[:2])
    b = slice(*bags.bounds[1:])
    exact_similarity = probability_jaccard(
        bags.shingles[a], bags.counts[a], bags.shingles[b], bags.counts[b]
    )
    assert exact_similarity == pytest.approx(
        probability_jaccard_similarity(*map(weighted_shingles, texts))
    )
    signature_a, signature_b = compute_signatures(bags, 20_000)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        exact_similarity, abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", "", random_text(random.Random(2), 5000)]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 64)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 64) == signature
        ).all()


def test_num_bands_is_minimal_for_false_negative_bound():
    num_bands = compute_num_bands(0.8, 5, 1e-6)
    assert (1 - 0.8**5) ** num_bands <= 1e-6 < (1 - 0.8**5) ** (num_bands - 1)


@pytest.mark.parametrize("without_stars", [False, True])
def test_clusters_match_brute_force(spark, monkeypatch, without_stars):
    """With the initial star-pair verification disabled, the exact fallback must find every edge."""
    if without_stars:
        star_pairs = near_duplicates._star_pairs
        monkeypatch.setattr(
            near_duplicates, "_star_pairs", lambda *args: star_pairs(*args).limit(0)
        )
        monkeypatch.setattr(near_duplicates, "_TILE_ROWS", 4)
    rng = random.Random(3)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 80)
    long_text = random_text(rng, 20_000)
    edit_chain = itertools.accumulate(
        range(8), lambda text, _: apply_random_edits(rng, text, 2), initial=base_text
    )
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(30)),
        *(f"{boilerplate} {random_text(rng, rng.randrange(6, 60))}" for _ in range(30)),
        *(random_text(rng, 40) + " la" * 300 for _ in range(3)),
        *[
            base_text.upper(),
            "Short one.",
            "short, one",
            "short two",
            long_text,
            apply_random_edits(rng, long_text, 50),
        ],
    ]
    documents_df, texts_by_id = make_corpus(spark, texts)
    bags = {doc_id: weighted_shingles(text) for doc_id, text in texts_by_id.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(texts_by_id, 2)
        if texts_by_id[a] == texts_by_id[b]
        or (
            bags[a].keys() & bags[b].keys()
            and probability_jaccard_similarity(bags[a], bags[b]) >= 0.8 - 1e-9
        )
    ]
    expected = reference_components(texts_by_id, edges)
    assert 30 < len(set(expected.values())) < len(texts_by_id) - 20
    assert collect_by_id(cluster_near_duplicates(documents_df)) == {
        doc_id: {"class_id": cluster_id, "kept": cluster_id == doc_id}
        for doc_id, cluster_id in expected.items()
    }


def test_empty_input(spark):
    assert cluster_near_duplicates(empty_corpus(spark)).isEmpty()
