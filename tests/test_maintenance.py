"""Tests of the output and idempotency of the batch maintenance jobs."""

import csv
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.maintenance import daily_archive, recount
from logtally.maintenance.metric_tables import backfill_metrics
from logtally.maintenance.restate import apply_delivery
from logtally.maintenance.totals import read_ip_totals, update_ip_totals
from logtally.metrics import BY_IP
from logtally.sinks.versioned import read_versioned
from logtally.sources.archive import read_csv_archive
from logtally.sources.metric_files import read_metric_folders
from logtally.sources.records import parse_csv
from logtally.streaming.csv_metrics import archive_output
from logtally.streaming.supervisor import run_available_now
from tests.support import (
    collect_row_counts,
    csv_record,
    snapshot_files,
    list_entry_names,
    create_records_df,
    collect_rows,
    parse_utc,
    write_csv_archive,
)

MONDAY, TUESDAY, WEDNESDAY = (parse_utc(f"2025-03-{day} 10:00") for day in (10, 11, 12))
RUN_TIME = parse_utc("2025-04-07 06:05:04")
ARCHIVE_ROWS = [
    ("2025-03-11 10:00:00", "b", '"line\nbreak"'),
    ("2025-03-11 00:30:00+02:00", "b", '"line\nbreak"'),
    ("2025-03-11 10:00:00", "b", None),
    ("junk", "a", '"line\nbreak"'),
    (None, "", " padded "),
]


def read_report_rows(root, metric_folder):
    (path,) = root.glob(f"{metric_folder}/batch_20250407_060504/*.csv")
    with path.open(newline="") as csv_file:
        return list(csv.reader(csv_file, escapechar="\\"))


def test_reports_are_sorted_csv_with_header(spark, tmp_path):
    archive_dir = write_csv_archive(spark, tmp_path / "raw", ARCHIVE_ROWS)
    assert recount.run_recount(spark, archive_dir, str(tmp_path), RUN_TIME) == 5
    count_column = "connection_count"
    assert read_report_rows(tmp_path, "*_ip") == [
        ["ip", count_column],
        ["b", "3"],
        ["", "1"],
        ["a", "1"],
    ]
    assert read_report_rows(tmp_path, "*_agent")[:2] == [
        ["browser", count_column],
        ['"line\nbreak"', "3"],
    ]
    expected_daily_rows = [
        ["date", count_column],
        ["", "2"],
        ["2025-03-10", "1"],
        ["2025-03-11", "2"],
    ]
    assert read_report_rows(tmp_path, "*_day") == expected_daily_rows


def test_run_id_uses_utc():
    assert (
        recount.run_id(datetime.fromisoformat("2025-04-07 00:30+02:00"))
        == "20250406_223000"
    )


def test_recount_retry_overwrites_only_its_own_run(spark, tmp_path):
    archive_dir = str(tmp_path / "raw")
    root = str(tmp_path / "metrics")
    (tmp_path / "raw").mkdir()
    assert recount.run_recount(spark, archive_dir, root, MONDAY) == 0
    earlier_run_files = snapshot_files(root)
    write_csv_archive(spark, tmp_path / "raw", ARCHIVE_ROWS)
    counts = recount.count_archive(read_csv_archive(spark, archive_dir))
    recount.write_report(counts, BY_IP, root, RUN_TIME)
    write_csv_archive(spark, tmp_path / "raw", ARCHIVE_ROWS[:1])

    recount.run_recount(spark, archive_dir, root, RUN_TIME)
    assert {
        row[3] for row in collect_rows(recount.describe_run(spark, root, RUN_TIME))
    } == {6}
    assert {
        row[2:] for row in collect_rows(recount.describe_run(spark, root, MONDAY))
    } == {(0, 0, 0)}
    assert earlier_run_files.items() <= snapshot_files(root).items()


def test_uncommitted_stream_files_are_not_counted(spark, mailbox, tmp_path):
    mailbox.send(csv_record("2025-04-07 10:00:00"), "junk")
    archive = archive_output(parse_csv(mailbox.stream(spark)), str(tmp_path))
    run_available_now(archive)
    (committed_file,) = tmp_path.glob("raw/*.csv")
    committed_file.with_name("part-of-a-failed-write.csv").write_bytes(
        committed_file.read_bytes()
    )
    assert (
        recount.run_recount(spark, archive.folder, str(tmp_path / "metrics"), RUN_TIME)
        == 2
    )
    assert update_ip_totals(spark, archive.folder, str(tmp_path / "totals")) == 1


def fail_moves_into(patch, into: str):
    original_move = FileStore.move

    def failing_move(store, source, target):
        if into in target:
            raise OSError("made up for the test")
        original_move(store, source, target)

    patch.setattr(FileStore, "move", failing_move)


def test_totals_process_each_file_exactly_once(spark, tmp_path, monkeypatch):
    archive_dir = write_csv_archive(spark, tmp_path / "raw", ARCHIVE_ROWS)
    totals_dir = str(tmp_path / "totals")
    assert update_ip_totals(spark, archive_dir, totals_dir) == 1
    # Corrupt the processed file so that rereading it would add an IP not in the original rows.
    next(tmp_path.glob("raw/*.csv")).write_text("header\n,damaged\n")
    write_csv_archive(spark, tmp_path / "raw", [("2025-03-12 10:00:00", "b", None)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        fail_moves_into(patch, into="segment_")
        update_ip_totals(spark, archive_dir, totals_dir)

    assert update_ip_totals(spark, archive_dir, totals_dir) == 1
    assert set(collect_rows(read_ip_totals(spark, totals_dir))) == {
        ("b", 4, 1, parse_utc("2025-03-10 22:30"), WEDNESDAY),
        ("a", 1, 0, None, None),
        (None, 1, 0, None, None),
    }
    assert update_ip_totals(spark, archive_dir, totals_dir) == 0
    assert ("b", 4, 0) in {
        row[:3] for row in collect_rows(read_ip_totals(spark, totals_dir))
    }


def create_three_day_df(spark):
    rows = [(MONDAY, "old", "x"), (MONDAY, "old", "x"), (TUESDAY, "old", None)]
    records_df = create_records_df(
        spark, [*rows, (WEDNESDAY, "a", "x"), (None, "a", "x")]
    )
    return records_df.withColumn("timestamp", F.lit("as logged"))


def test_daily_archive_has_one_file_per_small_partition_after_rerun(spark, tmp_path):
    for _ in range(2):
        written_df = daily_archive.write_daily_archive(
            create_three_day_df(spark), str(tmp_path / "days")
        )
    assert written_df.count() == 5
    assert len(list(tmp_path.glob("days/event_date=*/*.parquet"))) == 4
    # Corrupt this file so that reading another day succeeds only if partition pruning skips it.
    next(tmp_path.glob("days/event_date=2025-03-11/*.parquet")).write_text("damaged")
    archive_df = daily_archive.read_daily_archive(spark, str(tmp_path / "days"))
    assert (
        len(collect_rows(archive_df.filter(F.col("event_date") == MONDAY.date()))) == 2
    )


@pytest.mark.parametrize("interrupted_at", ["segment_", "/event_date=2025-03-11"])
def test_expiry_summarises_each_row_exactly_once(
    spark, tmp_path, monkeypatch, interrupted_at
):
    archive_dir = str(tmp_path / "days")
    summary_dir = str(tmp_path / "summary")
    daily_archive.write_daily_archive(create_three_day_df(spark), archive_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        fail_moves_into(patch, into=interrupted_at)
        daily_archive.expire_days(spark, archive_dir, summary_dir, WEDNESDAY.date())
    for _ in range(2):
        daily_archive.expire_days(spark, archive_dir, summary_dir, WEDNESDAY.date())
    summary_df = daily_archive.read_expired_summary(spark, summary_dir)
    assert set(collect_rows(summary_df)) == {
        (MONDAY.date(), "x", 2),
        (TUESDAY.date(), None, 1),
    }
    assert (
        collect_rows(daily_archive.read_daily_archive(spark, archive_dir).select("ip"))
        == [("a",)] * 2
    )
    expired_df = spark.read.parquet(*map(str, tmp_path.glob("_replaced/*/*/*.parquet")))
    assert collect_rows(expired_df.select("ip")) == [("old",)] * 3


def test_apply_delivery_is_idempotent_and_restates_only_affected_days(spark, tmp_path):
    apply_delivery(create_three_day_df(spark), str(tmp_path), "archive")
    files_before = set(read_versioned(spark, str(tmp_path)).inputFiles())
    late_df = create_records_df(
        spark, [(TUESDAY, "a", None), (TUESDAY, "a", "y"), (None, "a", "y")]
    )
    for _ in range(2):
        restated_df = apply_delivery(late_df, str(tmp_path), "late")
        assert set(collect_rows(restated_df)) == {
            (TUESDAY.date(), None, 1, 2),
            (TUESDAY.date(), "y", 0, 1),
        }
    changed_files = files_before ^ set(
        read_versioned(spark, str(tmp_path)).inputFiles()
    )
    assert len(changed_files) == 2
    assert all("2025-03-11" in path for path in changed_files)


def test_backfill_matches_streaming_schema_and_is_idempotent(spark, tmp_path):
    backfill_metrics(create_three_day_df(spark), str(tmp_path))
    first_run_counts = collect_row_counts(read_metric_folders(spark, str(tmp_path)))
    backfill_metrics(create_three_day_df(spark), str(tmp_path))
    assert (
        collect_row_counts(read_metric_folders(spark, str(tmp_path)))
        == first_run_counts
    )
    assert len(list_entry_names(tmp_path / "_replaced")) == 3
    text = "".join(
        path.read_text() for path in tmp_path.glob("connections_by_day/*.json")
    )
    expected_record = {"date": "2025-03-10T00:00:00.000Z", "connection_count": 2}
    assert expected_record in map(json.loads, text.splitlines())


@pytest.mark.parametrize("is_interrupted", [False, True])
def test_backfill_preserves_recount_reports(
    spark, tmp_path, monkeypatch, is_interrupted
):
    archive_dir = write_csv_archive(spark, tmp_path / "raw", ARCHIVE_ROWS)
    root = str(tmp_path / "metrics")
    recount.run_recount(spark, archive_dir, root, RUN_TIME)
    report_files = snapshot_files(root)
    if is_interrupted:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            fail_moves_into(patch, into="/batch_")
            backfill_metrics(create_three_day_df(spark), root)
    backfill_metrics(create_three_day_df(spark), root)
    assert report_files.items() <= snapshot_files(root).items()
    assert read_metric_folders(spark, root).count() == 9


def test_backfill_rejects_folders_with_streaming_checkpoint(spark, tmp_path):
    (tmp_path / "connections_by_day_checkpoint").mkdir()
    with pytest.raises(ValueError, match="belongs to a stream"):
        backfill_metrics(create_three_day_df(spark), str(tmp_path))
    assert list_entry_names(tmp_path) == ["connections_by_day_checkpoint"]
