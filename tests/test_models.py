"""Test the models on held-out data and on synthetic traffic with known ground truth."""

import itertools
import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from logtally.models import bots, clusters, families, forecast, outliers
from logtally.plain_sql import with_shared_ctes
from tests.odd_tables import EDGE_CASE_USER_AGENTS
from tests.support import (
    collect_row_counts,
    create_df,
    create_records_df,
    collect_rows,
    run_sql,
    parse_utc,
)

START_TIME = parse_utc("2025-03-10")
LABEL_SCHEMA = "ip string, is_bot boolean, reviewed_at timestamp"


def generate_human_traffic(rng, ip):
    """Simulate a human visitor making a few connections within 15 minutes."""
    session_start = START_TIME + timedelta(hours=rng.randrange(8, 22))
    offsets = rng.sample(range(900), rng.randrange(2, 12))
    return [
        (session_start + timedelta(seconds=offset), ip, "browser/1")
        for offset in offsets
    ]


def generate_polling_traffic(ip, minutes):
    return [
        (START_TIME + timedelta(minutes=offset), ip, "browser/1")
        for offset in range(0, 1440, minutes)
    ]


def area_under_roc(scores):
    test_scores = [
        (label, score) for _, label, split, score in scores if split == "test"
    ]
    bot_scores = [score for is_bot, score in test_scores if is_bot]
    human_scores = [score for is_bot, score in test_scores if not is_bot]
    return np.mean(
        [(a > b) + (a == b) / 2 for a, b in itertools.product(bot_scores, human_scores)]
    )


def test_bots_score_higher_than_humans_on_held_out_addresses(
    spark, medium_dir, tmp_path
):
    scores = collect_rows(
        bots.bot_classifier(spark, medium_dir, str(tmp_path / "model"))
    )
    assert area_under_roc(scores) >= 0.8
    metrics = json.loads((tmp_path / "model" / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(area_under_roc(scores))


def test_bot_scores_depend_only_on_behaviour_and_training_labels(spark, tmp_path):
    rng = random.Random(1)
    labels = {f"10.0.0.{i}": i % 3 == 0 for i in range(60)}
    traffic = [(None, "timeless", None), (START_TIME, None, "nobody")]
    for ip, is_bot in labels.items():
        traffic += (
            generate_polling_traffic(ip, rng.randrange(20, 90))
            if is_bot
            else generate_human_traffic(rng, ip)
        )

    def create_archive_df(prefix=""):
        rows = [
            (time and str(time), ip and prefix + ip, agent)
            for time, ip, agent in traffic
        ]
        return create_df(spark, rows, "timestamp string, ip string, browser string")

    def train(flipped_suffixes):
        rows = [
            (ip, labels[ip] != (ip[-1] in flipped_suffixes), START_TIME)
            for ip in labels
        ]
        labels_df = create_df(spark, rows, LABEL_SCHEMA)
        return collect_rows(
            bots.train_and_score(
                create_archive_df(), labels_df, str(tmp_path / "model")
            )
        )

    scored_rows = train(flipped_suffixes="")
    scores = {ip: score for ip, *_, score in scored_rows}
    assert area_under_roc(scored_rows) == 1
    assert Counter(row[2] for row in scored_rows) == {
        "train": 42,
        "test": 18,
        "unlabelled": 1,
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert {ip: score for ip, *_, score in train(flipped_suffixes="037")} == scores
    renamed_scores_df = bots.score_with_saved_model(
        create_archive_df("new "), str(tmp_path / "model")
    )
    assert dict(collect_rows(renamed_scores_df)) == {
        f"new {ip}": score for ip, score in scores.items()
    }


@pytest.mark.parametrize(("verdict", "score"), [(None, 0.5), (False, 0), (True, 1)])
def test_bot_scoring_handles_missing_or_single_class_labels(
    spark, tmp_path, verdict, score
):
    archive_df = create_df(
        spark, [(None, "a", None)], "timestamp string, ip string, browser string"
    )
    labels_df = create_df(spark, [("a", verdict, START_TIME)], LABEL_SCHEMA)
    (row,) = collect_rows(
        bots.train_and_score(archive_df, labels_df, str(tmp_path / "model"))
    )
    assert row[3] == score


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_addresses_are_assigned_to_nearest_centroid(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    centroids_dir = str(tmp_path / "centres")
    result_df = clusters.client_behaviour_clusters(spark, data_dir, centroids_dir)
    features_sql = with_shared_ctes(
        """
        SELECT ip, ln(1 + count(*)), ln(1 + count(DISTINCT date_trunc('minute', event_time))),
            ln(1 + count(DISTINCT event_time::DATE)), ln(1 + count(DISTINCT browser))
        FROM archive_records WHERE ip IS NOT NULL AND event_time IS NOT NULL GROUP BY ip"""
    )
    assert collect_row_counts(result_df.drop("cluster_id")) == collect_row_counts(
        run_sql(data_dir, features_sql)
    )

    matrix = np.array(collect_rows(result_df.drop("ip")))
    points, cluster_ids = matrix[:, :4], matrix[:, 4]
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest_ids = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest_ids == cluster_ids) >= 0.98
    saved_clusters = np.array(sorted(collect_rows(spark.read.parquet(centroids_dir))))
    assert list(saved_clusters[:, 1]) == [
        np.sum(cluster_ids == cluster_id) for cluster_id in range(5)
    ]
    assert saved_clusters[:, 2:] == pytest.approx(centroids)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_k_distinct_behaviours_get_separate_clusters(spark, tmp_path, kinds):
    rows = [(START_TIME, f"crowd {i}", None) for i in range(300)]
    rows += [
        (START_TIME, f"busy {count}", None)
        for count in range(2, kinds + 1)
        for _ in range(count)
    ]
    result_df = clusters.cluster_addresses(
        create_records_df(spark, rows), str(tmp_path / "centres")
    )
    assignments = set(collect_rows(result_df.select("log_connections", "cluster_id")))
    assert (
        len(assignments) == len({cluster_id for _, cluster_id in assignments}) == kinds
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, tmp_path):
    rows = collect_rows(
        forecast.hourly_traffic_forecast(spark, medium_dir, str(tmp_path / "profile"))
    )
    actual, last_week, predicted = np.array([row[1:] for row in rows]).T
    predictions = {"forecast": predicted, "last_week": last_week}
    mae = {
        method: abs(prediction - actual).mean()
        for method, prediction in predictions.items()
    }
    assert len(rows) == 168
    assert mae["forecast"] <= 0.95 * mae["last_week"]
    metrics = json.loads(
        (tmp_path / "profile" / forecast.ERROR_METRICS_FILE).read_text()
    )
    assert metrics == pytest.approx(mae)


def test_forecast_ignores_spikes_outages_and_future_data(spark, tmp_path):
    def get_baseline_count(hour):
        return (1 if hour // 24 % 7 >= 5 else 3) * (1 + hour % 24 // 8)

    counts = {hour: get_baseline_count(hour) for hour in range(3 * 168)} | {
        350: 500,
        360: 0,
        3 * 168: 900,
    }
    rows = [
        (START_TIME + timedelta(hours=hour), None, None)
        for hour in Counter(counts).elements()
    ]
    history_df = create_records_df(spark, [*rows, (None, "a", "b")])
    week_start = START_TIME + timedelta(weeks=3)
    expected = {
        week_start + timedelta(hours=hour): get_baseline_count(hour)
        for hour in range(168)
    }
    for forecast_fn in (forecast.forecast_week, forecast.backtest_week):
        forecast_df = forecast_fn(history_df, week_start, str(tmp_path / "profile"))
        assert dict(
            collect_rows(forecast_df.select("hour_start", "forecast_count"))
        ) == pytest.approx(expected)


def test_user_agents_differing_by_version_device_or_token_share_family(spark):
    devices = ("Halo X2", "Nimbus Pro", "星紡")
    expected_families = [
        {
            f'"Navorin/6.0 (Korvix {n}; {name}) Lumvar/1{n}.0"'
            for n in (9, 15)
            for name in devices
        },
        {f'"Navorin/6.0 (Pelmar {n}.0; x64) Lumvar/1{n}.0"' for n in (8, 9)},
        {
            "fetchlet/2.4",
            ' "FETCHLET/10.0.1" ',
            "fetchlet/2.4" + ", plugin7/1.0" * 5000,
        },
        {f"Notely/3 (install {token})" for token in ("9f3a1c", "77be02", "d41d8c")},
        {"Crawlo/1.0 (+https://crawlo.example/bot)"},
    ]
    agents = [
        agent for family in expected_families for agent in family
    ] * 2 + EDGE_CASE_USER_AGENTS
    actual = collect_rows(
        families.discover_families(create_df(spark, zip(agents), "browser string"))
    )
    members = defaultdict(set)
    for agent, _, family, *_ in actual:
        members[family].add(agent)

    counts = Counter(agent for agent in agents if agent is not None)
    assert all(family in members.values() for family in expected_families)
    assert sorted(row[:2] for row in actual) == sorted(counts.items())
    for _, _, family, size, connections in actual:
        assert (size, connections) == (
            len(members[family]),
            sum(map(counts.get, members[family])),
        )


def test_families_separate_products_and_merge_device_and_token_variants(spark):
    expected_families = [
        {"k6/0.4", "k6/0.5"},
        {"w3m/0.5"},
        {"Navorin/5.0 (compatible; Harvelbot/2)"},
        {"Navorin/5.0 (compatible; Ostrel 9)", "Navorin/5.0 (compatible; Ostrel 10)"},
        {
            "Marlet/1 (Halo Mini; x)",
            "Marlet/1 (Nimbus Pro; x)",
            "Marlet/2 (Orvane 8; x)",
        },
        {f"Notely/3 (install {token})" for token in ("abcdef", "9f3a1c", "123456")},
        {"Pingo/1 (user ab; visit cd)", "Pingo/1 (user ef; visit 9h)"},
    ]
    agents_df = create_df(
        spark,
        [(agent,) for family in expected_families for agent in family],
        "browser string",
    )
    members_df = (
        families.discover_families(agents_df)
        .groupBy("family")
        .agg({"browser": "collect_set"})
    )
    assert sorted(sorted(row[1]) for row in collect_rows(members_df)) == sorted(
        map(sorted, expected_families)
    )


def test_injected_abuse_gets_highest_outlier_scores(spark):
    rng = random.Random(2)
    rows = [
        row for i in range(400) for row in generate_human_traffic(rng, f"person {i}")
    ]
    rows += generate_polling_traffic("poller", minutes=10)
    rows += [(START_TIME, "flood", "browser/1")] * 500
    rows += [
        (START_TIME + timedelta(seconds=7 * n), "disguised", f"browser/{n}")
        for n in range(40)
    ]
    rows += [
        (None, "timeless", None),
        (START_TIME, None, None),
        (parse_utc("1969-12-31"), "", None),
    ]
    scored_df = outliers.score_address_days(create_records_df(spark, rows))
    ranked = sorted(
        collect_rows(scored_df.select("outlier_score", "ip", "main_trait")),
        reverse=True,
    )
    assert len(ranked) == 404
    assert {ip for _, ip, _ in ranked[:3]} == {"poller", "flood", "disguised"}
    assert ranked[-1] == (0, "", None)


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (bots.bot_classifier, 0),
        (clusters.client_behaviour_clusters, 0),
        (families.agent_family_discovery, 0),
        (outliers.unusual_client_scores, 0),
        (forecast.hourly_traffic_forecast, 168),
    ],
)
def test_models_handle_empty_archive(spark, empty_dir, query, row_count):
    rows = collect_rows(query(spark, empty_dir))
    assert len(rows) == row_count
    assert all(None not in row for row in rows)
