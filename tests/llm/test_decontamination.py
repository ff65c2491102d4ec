"""Test benchmark contamination detection against brute-force and SQL reference implementations."""

import random
import re

import duckdb
import numpy as np
import pytest

from logtally.llm.decontamination import (
    find_contamination,
    summarize_leaked_items,
    build_suffix_array,
)
from logtally.llm.queries import benchmark_contamination
from logtally.plain_sql import load_query_sql
from tests.llm.corpora import collect_by_id, make_corpus, empty_corpus, random_text
from tests.support import collect_row_counts, create_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str, items: list[tuple], window_size: int) -> dict:
    words = split_words(text)
    hit_positions = set()
    matches = []
    for item_id, item_text in set(items):
        item_words = split_words(item_text)
        candidates = []
        for start in range(len(words)):
            for offset in range(len(item_words)):
                pairs = zip(words[start : start + len(item_words)], item_words[offset:])
                length = [
                    *(word == item_word for word, item_word in pairs),
                    False,
                ].index(False)
                if length >= min(window_size, len(item_words)):
                    hit_positions.update(range(start, start + length))
                    candidates.append((-length, start, offset))
        if candidates:
            length, start, offset = min(candidates)
            matches.append(
                (None if item_id is None else str(item_id), offset, start, -length)
            )
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "matches": set(matches),
    }


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_finds_matches_of_varying_lengths(spark, block_bytes):
    rng = random.Random(1)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choices(["a ", "A, ", "b\n", "é-", "É "], [3, 3, 6, 1, 1], k=num_words)
        )

    items = [(item_id, generate_text(rng.randint(8, 25))) for item_id in range(12)]
    items += [
        items[0],
        (20, "Twice the SAME"),
        (None, "greater"),
        (21, None),
        (22, "?"),
        (23, ""),
    ]
    items += [(24, "z " * 15), (25, "one two three four five six seven eight nine ten")]
    texts = [
        generate_text(rng.randrange(90)) + " unknown " + generate_text(30)
        for _ in range(25)
    ]
    texts += [
        items[3][1],
        "z " * 40,
        "one two three four five",
        "six seven eight nine ten",
    ]
    documents_df, texts_by_id = make_corpus(spark, texts)

    actual = collect_by_id(
        find_contamination(
            documents_df, create_df(spark, items, ITEMS_SCHEMA), 10, block_bytes
        )
    )
    for row in actual.values():
        row["matches"] = {tuple(match.values()) for match in row["matches"]}
    assert actual == {
        doc_id: brute_force_contamination(text, items, 10)
        for doc_id, text in texts_by_id.items()
    }


def test_detects_leak_at_end_of_long_document(spark):
    item_text = "What is the capital of the made up country in this test question"
    documents_df, _ = make_corpus(
        spark,
        [f"{random_text(random.Random(2), 1000)} " * 900 + item_text, item_text[:-9]],
    )
    contamination_df = find_contamination(
        documents_df, create_df(spark, [(7, item_text)], ITEMS_SCHEMA)
    )
    assert collect_rows(summarize_leaked_items(contamination_df)) == [
        ("7", 2, 0, 900_000, 0, 13)
    ]


def test_suffix_array_is_sorted():
    tokens = np.append(np.random.default_rng(1).choice(3, 2000, p=[0.02, 0.9, 0.08]), 0)
    suffix_array = build_suffix_array(tokens, depth=2000)
    suffixes = [
        bytes(tokens[start:].tolist()).split(b"\0")[0] for start in suffix_array
    ]
    assert suffixes == sorted(suffixes)
    assert len(suffixes) == np.count_nonzero(tokens)


def test_empty_benchmark_or_corpus(spark):
    documents_df, texts_by_id = make_corpus(spark, ["some words"])
    actual = collect_by_id(
        find_contamination(documents_df, create_df(spark, [], ITEMS_SCHEMA))
    )
    assert actual == {
        doc_id: brute_force_contamination(texts_by_id[doc_id], [], 10) | {"matches": []}
        for doc_id in texts_by_id
    }
    assert find_contamination(
        empty_corpus(spark), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()


def test_report_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{small_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(
            load_query_sql(benchmark_contamination)
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert collect_row_counts(
        benchmark_contamination(spark, small_dir)
    ) == collect_row_counts(expected)
