"""Test the distributed operators against plain Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from logtally.functions.times import DAY
from logtally.operators.components import connected_components
from logtally.operators.counts import generate_hours
from logtally.operators.ordering import (
    running_max,
    running_sum,
    with_previous_row,
    with_running_aggregates,
)
from logtally.operators.quantiles import WIDE_VALUE_DIGITS, exact_quantiles
from logtally.plans.archive_audits import merge_spellings
from logtally.session import settings
from tests.support import collect_row_counts, create_df, collect_rows, parse_utc

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_aggregates_accumulate_across_partitions(spark):
    rng = random.Random(1)
    values = [None] * 80 + rng.choices([None, *range(-50, 500)], k=400)
    df = create_df(
        spark, rng.sample(list(enumerate(values)), len(values)), "id long, value long"
    )
    aggregates = {
        "total": running_sum(F.col("value")),
        "most": running_max(F.col("value")),
    }
    with settings(spark, NO_COALESCE_CONF):
        actual = sorted(
            collect_rows(with_running_aggregates(df, [F.asc("id")], aggregates))
        )

    totals = accumulate(value or 0 for value in values)
    prefixes = (
        [x for x in values[: end + 1] if x is not None] for end in range(len(values))
    )
    maxima = (max(prefix, default=None) for prefix in prefixes)
    assert actual == list(zip(range(len(values)), values, totals, maxima))


def test_with_previous_row_handles_block_boundaries_and_empty_blocks(spark):
    rng = random.Random(2)
    group_sizes = {"hot": 300, "sparse": 6, "single": 1, None: 20}
    expected = Counter()
    for key, size in group_sizes.items():
        positions = sorted(rng.sample(range(-300, 300), size))
        rows = [
            {"place": position, "note": rng.choice([None, "a", "b"])}
            for position in positions
        ]
        for previous_row, row in pairwise([{}, *rows]):
            expected[
                key, *row.values(), previous_row.get("place"), previous_row.get("note")
            ] += 1

    rows = create_df(
        spark, [row[:3] for row in expected], "key string, place long, note string"
    )
    result_df = with_previous_row(rows, ["key"], "place", F.shiftright("place", 4))
    assert (
        collect_row_counts(result_df.select(*rows.columns, "previous.*").toDF(*"abcde"))
        == expected
    )


@pytest.mark.parametrize("digits", [(0,), WIDE_VALUE_DIGITS])
def test_exact_quantiles(spark, digits):
    rng = random.Random(3)
    samples = [
        (bits, rng.randrange(-(2**bits), 2**bits), rng.choice([1, 1, 40]))
        for bits, size in {1: 50, 19: 1, 21: 200, 41: 200, 58: 200}.items()
        for _ in range(size)
    ]
    groups = defaultdict(list)
    for key, value, weight in samples:
        groups[key] += [value] * weight
    permilles = [1, 500, 950, 1000]
    expected = [
        (
            key,
            permille,
            sorted(values)[math.ceil(len(values) * permille / 1000) - 1],
            len(values),
        )
        for key, values in groups.items()
        for permille in permilles
    ]
    df = create_df(spark, samples, "key int, value long, weight long")
    assert collect_row_counts(
        exact_quantiles(df, ["key"], permilles, digits)
    ) == Counter(expected)


def test_connected_components_of_long_chain_star_and_ring(spark):
    rng = random.Random(4)
    chain = [f"chain {i}" for i in rng.sample(range(3000), 3000)]
    star = [f"star {i}" for i in range(100)]
    ring = ["", "\U0001f4f1", " "]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(ring * 3),
        ("alone", "alone"),
    ]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(create_df(spark, edges, "a string, b string"))
    for node, component in collect_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring])
    )
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


def test_generate_hours_requires_hour_aligned_start(spark):
    with pytest.raises(ValueError, match="whole hour"):
        generate_hours(spark, parse_utc("2025-03-10 00:30"), DAY)


def test_merging_address_variants_counts_every_row(spark):
    ips = ["10.0.8.1"] * 5 + [
        "10.0.8.1:80",
        "010.000.008.001",
        "10.0.8.2",
        None,
        "-",
        "-",
    ]
    assert set(
        collect_rows(merge_spellings(create_df(spark, zip(ips), "ip string")))
    ) == {
        ("10.0.8.1", 7, 3, 2),
        ("10.0.8.2", 1, 1, 0),
        (None, 3, 2, 1),
    }
