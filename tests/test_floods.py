"""Tests of reports that sort connections per IP, on synthetic floods with microsecond timestamps."""

import random
import re
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import median_low

import pytest

from logtally.functions.times import MINUTE, SECOND
from logtally.operators import frames
from logtally.plans.clients import find_breaches, profile_addresses
from tests.support import collect_row_counts, create_records_df, collect_rows, parse_utc
from tests.test_plans import get_physical_plan


@pytest.fixture(scope="module")
def floods() -> dict[str, list[datetime]]:
    """Return timestamps per IP around midnight, some duplicated and some exactly a minute apart."""
    rng, timestamps_by_ip = random.Random(1), {}
    for ip, midnight, count in [("a", "2025-03-11", 1500), ("b", "1970-01-01", 150)]:
        timestamps = [
            parse_utc(midnight) + rng.uniform(-200, 200) * SECOND for _ in range(count)
        ]
        timestamps_by_ip[ip] = sorted(
            [*timestamps, *timestamps[:20], *(ts + MINUTE for ts in timestamps[10:60])]
        )
    return timestamps_by_ip


def create_flood_records_df(spark, floods):
    return create_records_df(
        spark,
        [(ts, ip, "agent") for ip, timestamps in floods.items() for ts in timestamps],
    )


@pytest.mark.parametrize(
    ("limit", "span"), [(30, MINUTE), (240, MINUTE), (3, timedelta(milliseconds=700))]
)
def test_breaches_match_reference_sliding_window_counts(spark, floods, limit, span):
    breaches_by_ip_day = defaultdict(list)
    for ip, timestamps in floods.items():
        for ts in timestamps:
            if (
                count := bisect_right(timestamps, ts)
                - bisect_right(timestamps, ts - span)
            ) > limit:
                breaches_by_ip_day[ip, ts.date()].append((ts, count))
    expected = [
        (
            *ip_day,
            len(breaches),
            breaches[0][0],
            breaches[-1][0],
            max(count for _, count in breaches),
        )
        for ip_day, breaches in sorted(breaches_by_ip_day.items())
    ]
    assert expected
    assert (
        sorted(
            collect_rows(
                find_breaches(create_flood_records_df(spark, floods), limit, span)
            )
        )
        == expected
    )


def test_median_gaps_match_python_reference(spark, floods):
    expected = {
        ip: median_low(
            (later - earlier) / SECOND for earlier, later in pairwise(timestamps)
        )
        for ip, timestamps in floods.items()
    }
    profiles_df = profile_addresses(create_flood_records_df(spark, floods))
    assert dict(
        collect_rows(profiles_df.select("ip", "median_gap_seconds"))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_shuffle_partitions_scale_with_row_count(spark, monkeypatch, tasks_per_core):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 20)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    noon = parse_utc("2025-03-11 12:00")
    flood_df = create_records_df(spark, [(noon, "a", "agent")] * 20 * num_tasks)
    breaches_df = find_breaches(flood_df)
    _, *upstream_partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\),", get_physical_plan(breaches_df)
    )
    assert set(upstream_partition_counts) == {str(num_tasks)}
    assert collect_rows(breaches_df) == [
        ("a", noon.date(), 20 * num_tasks, noon, noon, 20 * num_tasks)
    ]


@pytest.mark.parametrize("report", [find_breaches, profile_addresses])
def test_handles_duplicate_timestamps_across_input_partitions(spark, floods, report):
    flood_df = create_flood_records_df(spark, floods)
    assert collect_row_counts(report(flood_df.repartition(7))) == collect_row_counts(
        report(flood_df.coalesce(1))
    )
