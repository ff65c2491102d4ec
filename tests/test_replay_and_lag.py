"""Test archive replay into a topic and consumer lag reporting for streaming outputs."""

import pytest

from logtally.maintenance.replay import replay_archive
from logtally.operators import frames
from logtally.sources.tables import MESSAGE_SCHEMA
from logtally.sources.topics import KafkaTopic
from logtally.streaming.lag import lag_report
from logtally.streaming.outputs import AppendOutput
from logtally.streaming.supervisor import OutputFailedError, run_available_now
from tests.support import snapshot_files, create_df, collect_rows, parse_utc

ARCHIVE_SCHEMA = "timestamp string, ip string, browser string"


def test_replay_assigns_offsets_in_timestamp_order_with_nulls_last(spark, tmp_path):
    earliest_row = ("2025-03-11 11:00:00+02:00", '"a"', '"say ""hi"""')
    rows = [
        (None, None, ""),
        ("2025-03-11 10:00:00", "b", '"'),
        earliest_row,
        earliest_row,
    ]
    topic = replay_archive(
        create_df(spark, rows, ARCHIVE_SCHEMA), str(tmp_path / "topic")
    )
    messages = sorted(collect_rows(topic.read(spark)))
    nine_am = parse_utc("2025-03-11 09:00")
    ten_am = parse_utc("2025-03-11 10:00")
    assert [message[:3] for message in messages] == [
        (0, 0, nine_am),
        (0, 1, nine_am),
        (0, 2, ten_am),
        (0, 3, ten_am),
    ]
    assert messages[0][3].endswith(rb'{"ip_address":"a","browser":"say \"hi\""}}')
    assert (
        messages[3][3]
        == b'{"timestamp":null,"device_info":{"ip_address":null,"browser":""}}'
    )


def test_replay_of_large_archive_assigns_offsets_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 20)
    row_count = 60 * spark.sparkContext.defaultParallelism
    archive_df = create_df(
        spark, [("2025-03-11 10:00:00", "a", "b")] * row_count, ARCHIVE_SCHEMA
    )
    messages_df = replay_archive(archive_df, str(tmp_path / "topic")).read(spark)
    assert sorted(collect_rows(messages_df.select("msg_offset"))) == list(
        zip(range(row_count))
    )
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "topic"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(count for _, count in collect_rows(rows_per_file_df)) < 40


def test_replay_is_idempotent_and_rejects_different_archive(spark, tmp_path):
    archive_df = create_df(spark, [("junk", "a", "b")], ARCHIVE_SCHEMA)
    topic_dir = str(tmp_path / "topic")
    replay_archive(archive_df, topic_dir)
    before = snapshot_files(tmp_path)
    replay_archive(archive_df, topic_dir)
    with pytest.raises(FileExistsError):
        replay_archive(archive_df.union(archive_df), topic_dir)
    assert snapshot_files(tmp_path) == before


def test_only_committed_batches_count_as_consumed(spark, mailbox, tmp_path):
    messages_df = mailbox.topic(max_batch_files=1).all_messages(spark)
    output = AppendOutput(
        messages_df.selectExpr("int(string(payload)) AS n"), str(tmp_path / "out")
    )
    # Send enough batches to trigger compaction of the source's metadata log, then one that fails.
    for i in range(11):
        mailbox.send(str(i))
    mailbox.send("no number", partition=1)
    mailbox.send("12")
    with pytest.raises(OutputFailedError):
        run_available_now(output)
    before = snapshot_files(output.checkpoint)
    checkpoints = {
        "stalled": output.checkpoint,
        "never started": str(tmp_path / "missing"),
    }
    assert sorted(collect_rows(lag_report(spark, mailbox.topic(), checkpoints))) == [
        ("never started", 0, 0, None, 12, 12.0),
        ("never started", 1, 0, None, 1, 1.0),
        ("stalled", 0, 11, 11, 1, 0.0),
        ("stalled", 1, 0, None, 1, 1.0),
    ]
    assert snapshot_files(output.checkpoint) == before


def test_lag_is_computed_from_kafka_checkpoint_offsets(spark, tmp_path, monkeypatch):
    rows = [
        (partition, offset, parse_utc(f"2025-04-07 10:0{offset}"), b"")
        for partition in (0, 1)
        for offset in (1, 5)
    ]
    monkeypatch.setattr(
        KafkaTopic, "read", lambda *_: create_df(spark, rows, MESSAGE_SCHEMA)
    )
    # Simulate a Kafka source checkpoint written before partition 1 existed.
    for log_name, content in (
        ("commits", "v1\n{}"),
        ("offsets", 'v1\n{}\n{"logs":{"0":5}}'),
    ):
        (tmp_path / log_name).mkdir()
        (tmp_path / log_name / "0").write_text(content)
    checkpoints = {"raw": str(tmp_path), "new": str(tmp_path / "missing")}
    report_df = lag_report(spark, KafkaTopic("a:9092", "logs"), checkpoints)
    assert sorted(collect_rows(report_df))[1:] == [
        ("new", 1, 0, None, 2, 240.0),
        ("raw", 0, 1, 1, 1, 0.0),
        ("raw", 1, 0, None, 2, 240.0),
    ]
