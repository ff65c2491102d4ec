"""Tests for topic sources: starting offsets and Kafka reader options."""

import pytest

from logtally.sources.tables import read_messages
from logtally.sources.topics import KafkaTopic, TableTopic, as_messages, open_topic
from logtally.streaming.outputs import AppendOutput
from logtally.streaming.supervisor import run_available_now
from tests.support import create_df, collect_rows, parse_utc


def consume_payloads(spark, topic, root) -> list[str]:
    payloads_df = topic.stream(spark, str(root)).selectExpr("string(payload) AS text")
    return sorted(
        text
        for (text,) in collect_rows(
            run_available_now(AppendOutput(payloads_df, f"{root}/out"))
        )
    )


def test_open_topic_resolves_kafka_and_table_uris():
    assert open_topic("kafka://a:9092,b:9092/logs") == KafkaTopic(
        "a:9092,b:9092", "logs"
    )
    assert open_topic("hdfs:///logs", "latest", True) == TableTopic(
        "hdfs:///logs", "latest", True
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://a:9092")


def test_kafka_options():
    assert KafkaTopic("a:9092", "logs").options()["failOnDataLoss"] == "true"
    assert open_topic("kafka://a:9092/logs", "latest", True, 500).options() == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "logs",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "1000000",
    }


def test_kafka_rows_are_converted_to_message_table_schema(spark, empty_dir):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    messages = as_messages(
        create_df(spark, [(b"x", "logs", 3, 7, parse_utc("2025-04-07"))], schema)
    )
    assert messages.dtypes == read_messages(spark, empty_dir, "csv_messages").dtypes
    assert collect_rows(messages) == [(3, 7, parse_utc("2025-04-07"), b"x")]


def test_latest_start_applies_only_to_first_run(spark, mailbox, tmp_path):
    topic = mailbox.topic(start="latest", tolerate_loss=True)
    mailbox.send("before the first start")
    assert consume_payloads(spark, topic, tmp_path) == []
    mailbox.send("expires unread").unlink()
    mailbox.send("while down")
    assert consume_payloads(spark, topic, tmp_path) == ["while down"]


def test_switching_from_earliest_to_latest_does_not_skip_messages(
    spark, mailbox, tmp_path
):
    mailbox.send("one")
    consume_payloads(spark, mailbox.topic(), tmp_path)
    mailbox.send("two")
    assert consume_payloads(spark, mailbox.topic(start="latest"), tmp_path) == [
        "one",
        "two",
    ]


def test_streaming_from_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableTopic(str(tmp_path / "missing")).stream(spark, str(tmp_path))


def test_latest_start_includes_timestamp_ties_and_lagging_partitions(
    spark, mailbox, tmp_path
):
    topic = mailbox.topic(start="latest")
    mailbox.send("before the first start")
    assert consume_payloads(spark, topic, tmp_path) == []
    mailbox.send("a tie", seconds_behind=1)
    mailbox.send("lagging", partition=1, seconds_behind=60)
    mailbox.send("later")
    assert consume_payloads(spark, topic, tmp_path) == ["a tie", "lagging", "later"]


def test_latest_start_does_not_read_backlog_files(spark, mailbox, tmp_path):
    # Corrupt the file so that any attempt to read it fails.
    mailbox.send("old").write_text("not Parquet")
    assert consume_payloads(spark, mailbox.topic(start="latest"), tmp_path) == []


def test_batch_is_repartitioned_only_when_configured(spark, mailbox, tmp_path):
    mailbox.send(*map(str, range(100)))
    for name, num_partitions, expected_file_count in (
        ("as_read", None, 1),
        ("spread", 3, 3),
    ):
        assert (
            len(
                consume_payloads(
                    spark, mailbox.topic(partitions=num_partitions), tmp_path / name
                )
            )
            == 100
        )
        assert len(list(tmp_path.glob(f"{name}/out/*.parquet"))) == expected_file_count
