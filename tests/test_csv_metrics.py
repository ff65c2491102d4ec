"""Multi-batch tests of the CSV streaming job: watermarks, late records, restarts and archiving."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from logtally.metrics import BY_DAY, BY_IP
from logtally.sources.archive import read_csv_archive
from logtally.sources.records import parse_csv
from logtally.streaming import csv_metrics
from logtally.streaming.reconciliation import reconcile
from logtally.streaming.supervisor import run_available_now
from tests import plain_python
from tests.odd_tables import EDGE_CASE_PAYLOADS
from tests.support import (
    FakeTopic,
    collect_row_counts,
    csv_record,
    snapshot_files,
    generate_mutations,
    list_entry_names,
    collect_rows,
    parse_utc,
)


def csv_record_at(time_of_day: str, ip: str = "a") -> str:
    return csv_record(f"2025-04-07 {time_of_day}", ip)


def timestamp_at(time_of_day: str):
    return parse_utc(f"2025-04-07 {time_of_day}")


def run_metric(spark, topic, root, metric=BY_IP, **options):
    records_df = parse_csv(topic.stream(spark))
    return sorted(
        collect_rows(
            run_available_now(
                csv_metrics.metric_output(records_df, str(root), metric, **options)
            )
        )
    )


def test_minute_window_closes_exactly_one_minute_after_window_end(
    spark, mailbox, tmp_path
):
    mailbox.send(
        csv_record_at("10:00:00"),
        csv_record_at("10:00:59.999999"),
        csv_record_at("10:01:59.999"),
    )
    assert run_metric(spark, mailbox, tmp_path) == []
    mailbox.send(csv_record_at("10:00:30"), csv_record_at("10:02:00"))
    assert run_metric(spark, mailbox, tmp_path) == [(timestamp_at("10:00"), "a", 3)]


def test_daily_window_closes_one_day_after_window_end(spark, mailbox, tmp_path):
    mailbox.send(csv_record_at("10:00:00"), csv_record("2025-04-08 23:59:59"))
    assert run_metric(spark, mailbox, tmp_path, BY_DAY) == []
    mailbox.send(csv_record_at("23:59:59"), csv_record("2025-04-09 00:00:00"))
    assert run_metric(spark, mailbox, tmp_path, BY_DAY) == [
        (parse_utc("2025-04-07"), 2)
    ]


def test_longer_watermark_delay_accepts_late_records(spark, mailbox, tmp_path):
    for batch in (
        [csv_record_at("10:00:00"), csv_record_at("10:30:00")],
        [csv_record_at("10:00:01"), csv_record_at("11:01:00")],
    ):
        mailbox.send(*batch)
        actual = run_metric(spark, mailbox, tmp_path, delay=timedelta(hours=1))
    assert actual == [(timestamp_at("10:00"), "a", 2)]


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    """Run the full job on two batches; return the topic, output root and first run's files."""
    folder = tmp_path_factory.mktemp("job")
    fake_topic = FakeTopic(folder / "topic")
    root = folder / "data"
    fake_topic.send(
        csv_record_at("10:00:10"),
        csv_record_at("10:04:10"),
        csv_record_at("10:05:00"),
        "junk",
        None,
    )
    csv_metrics.run_csv_metrics(spark, fake_topic.topic(), str(root))
    first_run_files = snapshot_files(root / "metrics" / BY_IP.folder)
    fake_topic.send(
        csv_record_at("10:00:20"),
        csv_record_at("10:02:00", "b"),
        csv_record_at("10:04:20"),
        csv_record_at("10:09:00"),
    )
    csv_metrics.run_csv_metrics(spark, fake_topic.topic(), str(root))
    return fake_topic, root, first_run_files


def test_window_state_survives_restart_and_late_records_are_only_archived(spark, job):
    metrics_df = csv_metrics.read_csv_metrics(spark, str(job[1])).filter(
        "metric != 'agent'"
    )
    assert sorted(collect_rows(metrics_df)) == [
        ("ip", timestamp_at("10:00"), "a", 1),
        ("ip", timestamp_at("10:04"), "a", 2),
        ("ip", timestamp_at("10:05"), "a", 1),
        ("raw", None, None, 9),
    ]


def test_output_files_are_immutable_and_restart_without_new_data_adds_no_rows(
    spark, job
):
    fake_topic, root, first_run_files = job
    before = collect_row_counts(csv_metrics.read_csv_metrics(spark, str(root)))
    csv_metrics.run_csv_metrics(spark, fake_topic.topic(), str(root))
    assert collect_row_counts(csv_metrics.read_csv_metrics(spark, str(root))) == before
    assert (
        first_run_files.items()
        <= snapshot_files(root / "metrics" / BY_IP.folder).items()
    )


def test_each_output_has_expected_format_and_separate_checkpoint(job):
    root = job[1]
    assert {"raw", "raw_checkpoint"} <= set(list_entry_names(root))
    assert len(list(root.glob("metrics/connections_by_*_checkpoint/commits"))) == 3
    headers = {path.read_text().splitlines()[0] for path in root.glob("raw/*.csv")}
    assert headers == {"timestamp,ip,browser,event_time"}
    text = "".join(path.read_text() for path in root.glob("metrics/*_agent/*.json"))
    assert {
        "window_start": "2025-04-07T10:04:00.000Z",
        "browser": '"fetchlet/2.4"',
        "connection_count": 2,
    } in map(json.loads, text.splitlines())


def test_open_windows_can_be_read(spark, job):
    assert sorted(collect_rows(csv_metrics.read_open_windows(spark, str(job[1])))) == [
        ("agent", timestamp_at("10:09"), '"fetchlet/2.4"', 1),
        ("day", parse_utc("2025-04-07"), None, 7),
        ("ip", timestamp_at("10:09"), "a", 1),
    ]


def test_reconciliation_accounts_for_every_record(spark, job):
    expected = {(date(2025, 4, 7), 7, 4, 2, 1), (None, 2, 0, 0, 0)}
    assert set(collect_rows(reconcile(spark, str(job[1])))) == expected


def test_clock_tolerance_prevents_future_record_from_advancing_watermark(
    spark, mailbox, tmp_path
):
    root = str(tmp_path / "data")
    tolerance = timedelta(minutes=1)
    for batch in (
        [csv_record("2037-01-01 00:00:00")],
        [csv_record_at("10:00:00"), csv_record_at("10:02:00")],
    ):
        mailbox.send(*batch)
        csv_metrics.run_csv_metrics(
            spark, mailbox.topic(), root, clock_tolerance=tolerance
        )
    metrics_df = csv_metrics.read_csv_metrics(spark, root).filter("metric != 'agent'")
    assert sorted(collect_rows(metrics_df)) == [
        ("ahead", None, None, 1),
        ("ip", timestamp_at("10:00"), "a", 1),
        ("raw", None, None, 3),
    ]


def test_archive_round_trips_arbitrary_text(spark, mailbox, tmp_path):
    # Fuzz the lines with characters that CSV writers and readers treat specially.
    samples = ["", ",,", 'a,b,"c"', '"","",""', "\\,\\\\,\\", "timestamp,ip,browser"]
    lines = [
        *filter(None, EDGE_CASE_PAYLOADS),
        *generate_mutations(samples, '"\\,\r\n\t #\0\ufeff\u2028a', 5000),
    ]
    mailbox.send(*lines)
    archive = csv_metrics.archive_output(
        parse_csv(mailbox.stream(spark)), str(tmp_path)
    )
    run_available_now(archive)
    actual = collect_row_counts(
        read_csv_archive(spark, archive.folder).drop("event_time")
    )
    expected = Counter(
        tuple(field or None for field in plain_python.csv_fields(line))
        for line in lines
    )
    assert (expected - actual, actual - expected) == ({}, {})


def test_archive_truncates_event_times_to_milliseconds(spark, mailbox, tmp_path):
    timestamps = [
        *(
            "2025-04-07 10:00:00.123999",
            "1969-12-31 23:59:59.999999",
            "1582-10-10 12:00:00",
        ),
        *("0001-01-01 00:00:00+18:00", "9999-12-31 23:59:59-18:00"),
    ]
    mailbox.send(*map(csv_record, timestamps))
    archive_df = run_available_now(
        csv_metrics.archive_output(parse_csv(mailbox.stream(spark)), str(tmp_path))
    )
    actual = dict(
        collect_rows(archive_df.select("timestamp", F.unix_millis("event_time")))
    )
    assert actual == {ts: plain_python.epoch_micros(ts) // 1000 for ts in timestamps}


def test_writes_windows_for_extreme_timestamps(spark, mailbox, tmp_path):
    timestamps = [
        "0001-01-01 00:00:00+18:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:00:00-18:00",
    ]
    mailbox.send(*map(csv_record, [*timestamps, "9999-12-31 23:59:59-18:00"]))
    records_df = parse_csv(mailbox.stream(spark))
    metrics_df = run_available_now(
        csv_metrics.metric_output(records_df, str(tmp_path), BY_IP)
    )
    actual = sorted(
        start
        for (start,) in collect_rows(metrics_df.select(F.unix_micros("window_start")))
    )
    assert actual == [plain_python.epoch_micros(ts) for ts in timestamps]
