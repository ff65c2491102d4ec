"""Helpers for building small synthetic corpora."""

import random
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu çé ñö".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "spans score kept row order start end rank a b bucket term words matches".split()
)

# Null text, empty text, text with no words, a duplicate row, an id with two texts, and a null id.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t!?"),
    *[(-4, "Twice the same row \U0001f600")] * 2,
    (-5, "lesser text"),
    (-5, "the greater text\x00of two"),
    (None, "a row without an id"),
]
EDGE_CASE_TEXTS = {
    -1: "",
    -2: "",
    -3: EDGE_CASE_ROWS[2][1],
    -4: EDGE_CASE_ROWS[3][1],
    -5: EDGE_CASE_ROWS[6][1],
}


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit(None).cast("string")))


def make_corpus(
    spark: SparkSession, texts: Iterable[str]
) -> tuple[DataFrame, dict[int, str]]:
    """Return documents numbered from 0 plus the edge cases, and the expected cleaned text by id."""
    texts_by_id = dict(enumerate(texts))
    df = create_df(
        spark, [*texts_by_id.items(), *EDGE_CASE_ROWS], "doc_id long, text string"
    )
    return with_clashing_columns(df), texts_by_id | EDGE_CASE_TEXTS


def empty_corpus(spark: SparkSession) -> DataFrame:
    return create_df(spark, [], "doc_id long, text string")


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(df.columns[0]): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
