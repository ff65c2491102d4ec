"""Tests for repeated substring removal against a brute-force substring count."""

import itertools
import random
from collections import Counter

import pytest

from logtally.llm import repeats
from logtally.llm.queries import repeated_passages
from logtally.llm.repeats import remove_repeats
from tests.llm.corpora import collect_by_id, make_corpus, empty_corpus, random_text


def brute_force_repeats(texts: dict[int, str], length: int) -> dict[int, dict]:
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    substrings = {
        doc_id: [
            content[start : start + length]
            for start in range(len(content) - length + 1)
        ]
        for doc_id, content in contents.items()
    }
    counts = Counter(itertools.chain(*substrings.values()))
    expected = {}
    for doc_id, content in contents.items():
        keep_mask, spans = [True] * len(content), []
        for start, substring in enumerate(substrings[doc_id]):
            if counts[substring] > 1:
                keep_mask[start : start + length] = [False] * length
                if not spans or spans[-1]["end"] < start:
                    spans.append({"start": start})
                spans[-1]["end"] = start + length
        retained_bytes = bytes(itertools.compress(content, keep_mask))
        expected[doc_id] = {
            "n_bytes": len(content),
            "spans": spans,
            "kept": retained_bytes,
        }
    return expected


def generate_overlapping_texts(rng: random.Random, length: int) -> list[str]:
    """Generate texts that share substrings of about ``length`` characters at varying offsets."""
    source = random_text(rng, 2 * length)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length * 3 // 4, length * 3 // 2)]

    generators = (sample_excerpt, lambda: random_text(rng, rng.randrange(10)))
    return ["".join(rng.choice(generators)() for _ in range(3)) for _ in range(40)]


@pytest.mark.parametrize(("length", "doublings"), [(400, 2), (60, 4)])
def test_matches_brute_force_at_byte_level(
    spark, many_small_tasks, monkeypatch, length, doublings
):
    monkeypatch.setattr(repeats, "_TILES_AT_ONCE", 3)
    rng = random.Random(length)
    at_threshold, too_short = (
        rng.randbytes(length).hex()[:size] for size in (length, length - 1)
    )
    texts = [
        *generate_overlapping_texts(rng, length),
        *[at_threshold, f"<{at_threshold}>", too_short, too_short, f"({too_short})"],
        # Matches must not span document boundaries, but repeats within a document count.
        *[at_threshold[: length // 2], at_threshold[length // 2 :]],
        *[
            "a" * length,
            "b" * (length + 1),
            "xyz" * length,
            random_text(rng, length) * 2,
        ],
        *(f"{i}{at_threshold[::-1]}{i}" for i in range(30)),
        random_text(rng, 60_000),
    ]
    documents, texts_by_id = make_corpus(spark, texts)
    assert collect_by_id(
        remove_repeats(documents, length, doublings)
    ) == brute_force_repeats(texts_by_id, length)


def test_report_measures_removed_passages_in_bytes(spark, tmp_path):
    rng = random.Random(1)
    short, long, clean = (random_text(rng, count) for count in (55, 120, 200))
    assert len(short.encode()) < 400 <= len(long.encode())
    texts = [f"({short})", f"[{short}]", f"({long})", f"[{long}]", clean]
    make_corpus(spark, texts)[0].write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_by_id(repeated_passages(spark, str(tmp_path)))
    expected_removed = [0, 0, len(long.encode()), len(long.encode()), 0]
    assert [report[doc_id]["n_removed"] for doc_id in range(5)] == expected_removed
    assert [report[doc_id]["n_bytes"] for doc_id in range(5)] == [
        len(t.encode()) for t in texts
    ]


def test_report_includes_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    rng = random.Random(2)
    over_limit, at_limit, unshared = (random_text(rng, count) for count in (51, 50, 51))
    assert len(over_limit.encode()) < 400
    texts = [
        f"( {over_limit} )",
        f"[ {over_limit} ]",
        f"( {at_limit} )",
        f"[ {at_limit} ]",
        f"{unshared} - {unshared}",
    ]
    documents, texts_by_id = make_corpus(spark, texts)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_by_id(repeated_passages(spark, str(tmp_path)))
    counts = {
        doc_id: (row["n_removed"], row["n_shared_words"])
        for doc_id, row in report.items()
    }
    assert counts == dict.fromkeys(texts_by_id, (0, 0)) | {0: (0, 51), 1: (0, 51)}


def test_handles_empty_corpus(spark):
    assert remove_repeats(empty_corpus(spark)).isEmpty()


def test_rejects_min_length_too_short_for_doublings(spark):
    with pytest.raises(ValueError, match="doublings"):
        remove_repeats(empty_corpus(spark), min_length=5)
