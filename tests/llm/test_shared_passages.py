"""Tests for shared passage detection against a brute-force n-gram index, using synthetic texts."""

import random
from collections import defaultdict

import pytest

from logtally.llm.shared_passages import find_shared_passages
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    empty_corpus,
    random_text,
    random_words,
)


def brute_force_shared_passages(texts: dict[int, str], length: int) -> dict[int, dict]:
    ngrams, doc_ids_by_ngram = [], defaultdict(set)
    for doc_id, text in texts.items():
        words = text.split()
        for start in range(len(words) - length + 1):
            ngram = " ".join(words[start : start + length])
            ngrams.append((doc_id, start, ngram))
            doc_ids_by_ngram[ngram].add(doc_id)
    expected = {}
    for doc_id, start, ngram in ngrams:
        if len(doc_ids_by_ngram[ngram]) > 1:
            passages = expected.setdefault(doc_id, {"passages": []})["passages"]
            if not passages or passages[-1]["end"] < start:
                passages.append({"start": start})
            passages[-1]["end"] = start + length
    return expected


@pytest.mark.parametrize("length", [51, 3, 500])
def test_matches_brute_force_at_word_level(spark, many_small_tasks, length):
    rng = random.Random(length)
    source, at_threshold, too_short, common = (
        random_words(rng, count)
        for count in (12 * length, length, length - 1, 2 * length)
    )

    def sample_excerpt() -> list[str]:
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(length * 3 // 4, length * 2)]
        return excerpt + random_words(rng, rng.randrange(3))

    texts = [
        *(sample_excerpt() + sample_excerpt() for _ in range(12)),
        *[at_threshold, ["<", "\n\t".join(at_threshold), ">"], too_short, too_short],
        # Matches must not span document boundaries.
        *[at_threshold[: length // 2], at_threshold[length // 2 :]],
        *[random_words(rng, length) * 2, ["a"] * 3 * length],
        *[["b"] * length, ["b"] * 2 * length + ["c"]],
        *([str(i), *common, str(i)] for i in range(10)),
        *[random_words(rng, 3 * length)] * 3,
    ]
    documents, texts_by_id = make_corpus(spark, map(" ".join, texts))
    assert collect_by_id(
        find_shared_passages(documents, length)
    ) == brute_force_shared_passages(texts_by_id, length)


def test_returns_empty_result_without_shared_passages(spark):
    assert find_shared_passages(empty_corpus(spark)).isEmpty()
    assert find_shared_passages(
        make_corpus(spark, [random_text(random.Random(1), 60) * 3])[0]
    ).isEmpty()


def test_rejects_zero_min_words(spark):
    with pytest.raises(ValueError, match="min_words"):
        find_shared_passages(empty_corpus(spark), min_words=0)
