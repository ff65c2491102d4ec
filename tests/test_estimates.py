"""Tests of estimates against exact counts, on inputs whose cardinality exceeds sketch capacity."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from logtally.plans import estimates
from logtally.streaming.live_tables import (
    hourly_reach_output,
    stream_approx_distinct_ips,
)
from logtally.streaming.supervisor import run_available_now
from tests.odd_tables import EDGE_CASE_IPS
from tests.support import (
    create_df,
    json_record,
    create_records_df,
    collect_rows,
    parse_utc,
    write_tables,
)

MAX_SKETCH_BYTES = 17_000


def approx_count(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=2)


def test_approx_distinct_ips_per_day_week_and_overall(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            parse_utc("2025-03-08") + timedelta(days=day),
            f"client {rng.randrange(60_000)}",
        )
        for day, row_count in enumerate([30_000, 3, 20_000, 500])
        for _ in range(row_count)
    ]
    rows += [(parse_utc("1969-12-31 23:59"), ip) for ip in EDGE_CASE_IPS] + [
        (None, "timeless")
    ]
    ips_by_period = defaultdict(list)
    for ts, ip in rows:
        if ts is not None and ip is not None:
            week_start = ts.date() - timedelta(days=ts.weekday())
            for period in (("day", ts.date()), ("week", week_start), ("all", None)):
                ips_by_period[period].append(ip)

    archive_rows = [(1, ts and ts.isoformat(), ip, None, None) for ts, ip in rows]
    actual_df = estimates.approx_distinct_ips(
        spark, write_tables(tmp_path, raw_archive=archive_rows)
    )
    assert {row[:2]: row[2:] for row in collect_rows(actual_df)} == {
        period: (len(ips), approx_count(len(set(ips))))
        for period, ips in ips_by_period.items()
    }
    sketches_df = estimates.daily_sketches(create_records_df(spark, rows)).select(
        "sketch"
    )
    assert (
        max(len(sketch) for (sketch,) in collect_rows(sketches_df)) < MAX_SKETCH_BYTES
    )


def test_streaming_estimates_merge_overlapping_batches(spark, mailbox, tmp_path):
    for start in (0, 10_000):
        bulk_records = (
            json_record("2025-04-07 10:00:00", str(n))
            for n in range(start, start + 20_000)
        )
        edge_case_records = json_record("2025-04-07 11:00:00", None), json_record(
            "2025-04-07 12:00:00", ""
        )
        mailbox.send(*bulk_records, *edge_case_records, "junk")
        reach_df = run_available_now(
            hourly_reach_output(mailbox.stream(spark), str(tmp_path / "reach"))
        )
    hourly_rows = sorted(
        collect_rows(
            reach_df.select("hour_start", "connection_count", "ip_estimate", "sketch")
        )
    )
    assert [row[1:3] for row in hourly_rows] == [
        (40_000, approx_count(30_000)),
        (2, 0),
        (2, 1),
    ]
    assert len(hourly_rows[0][3]) < MAX_SKETCH_BYTES


@pytest.mark.parametrize("partitions", [1, 7])
def test_early_heavy_hitters_are_not_evicted_by_long_tail(spark, partitions):
    total = 120_000
    frequent_ip_counts = {
        "gateway": total // 3,
        "": 600,
        "at the limit": 600,
        "under the limit": 479,
    }
    ips = list(Counter(frequent_ip_counts).elements())
    ips += [f"rare {i}" for i in range(total - len(ips))]
    rows = [(ip, None) for ip in ips] + [(None, "only agent")] * 5
    archive_df = create_df(spark, rows, "ip string, browser string").coalesce(
        partitions
    )
    actual = {
        row[:2]: row[2:] for row in collect_rows(estimates.frequent_values(archive_df))
    }
    assert actual == {("agent", "only agent"): (5, 5)} | {
        ("ip", ip): (pytest.approx(count, abs=total / 1000), total)
        for ip, count in frequent_ip_counts.items()
        if count >= total * 0.005
    }


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_distinct_ips,
        estimates.approx_heavy_hitters,
        stream_approx_distinct_ips,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
