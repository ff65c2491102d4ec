"""Tests for the streaming supervisor: coordinated startup, shutdown and failure reporting."""

import threading
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logtally.sinks.versioned import Rollup
from logtally.streaming import defaults
from logtally.streaming.outputs import AppendOutput, SnapshotOutput, TableOutput
from logtally.streaming.supervisor import (
    OutputFailedError,
    run_available_now,
    run_outputs,
    supervise,
)
from tests.support import collect_rows

LIVE_TRIGGER_INTERVAL = timedelta(0)


class InterruptingEvent(threading.Event):
    def wait(self, timeout=None):
        raise KeyboardInterrupt


@pytest.fixture
def messages(spark, mailbox):
    mailbox.send("one", "two")
    yield mailbox.stream(spark)
    assert spark.streams.active == []


def create_append_outputs(stream_df, folder, *names):
    return [AppendOutput(stream_df, str(folder / name)) for name in names]


def test_outputs_finish_after_processing_available_data(messages, tmp_path):
    outputs = create_append_outputs(messages, tmp_path, "a", "b")
    assert [outcome.status for outcome in supervise(outputs)] == [
        "finished",
        "finished",
    ]
    assert [output.read().count() for output in outputs] == [2, 2]


def test_failure_in_last_output_stops_other_outputs(messages, tmp_path):
    failing_df = messages.select(
        F.raise_error("made up for the test").cast("string").alias("text")
    )
    outputs = [
        *create_append_outputs(messages, tmp_path, "a", "b"),
        *create_append_outputs(failing_df, tmp_path, "broken"),
    ]
    with pytest.raises(
        OutputFailedError, match="broken failed: .*made up for the test"
    ) as exc_info:
        run_outputs(outputs, LIVE_TRIGGER_INTERVAL)
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "stopped",
        "stopped",
        "failed",
    ]


def test_startup_failure_stops_running_outputs(messages, tmp_path):
    unwatermarked_df = messages.groupBy("payload").count()
    with pytest.raises(Exception, match="(?i)output mode"):
        supervise(
            [
                *create_append_outputs(messages, tmp_path, "a"),
                *create_append_outputs(unwatermarked_df, tmp_path, "b"),
            ],
            LIVE_TRIGGER_INTERVAL,
        )


def test_outputs_stop_on_interrupt_and_resume_on_restart(messages, tmp_path):
    outputs = create_append_outputs(messages, tmp_path, "a", "b")
    outcomes = supervise(outputs, LIVE_TRIGGER_INTERVAL, InterruptingEvent())
    assert {(outcome.status, outcome.cause) for outcome in outcomes} == {
        ("stopped", "interrupted")
    }
    assert [run_available_now(output).count() for output in outputs] == [2, 2]


def test_stop_request_leaves_unrelated_queries_running(messages, tmp_path):
    unrelated_query = messages.writeStream.start(
        format="noop", checkpointLocation=f"{tmp_path}/other"
    )
    stop_event = threading.Event()
    threading.Timer(0.5, stop_event.set).start()
    try:
        (outcome,) = supervise(
            create_append_outputs(messages, tmp_path, "a"),
            LIVE_TRIGGER_INTERVAL,
            stop_event,
        )
        assert outcome.status == "stopped"
        assert unrelated_query.isActive
    finally:
        unrelated_query.stop()


def test_output_settings_do_not_leak_into_session(spark, messages, tmp_path):
    conf_before = spark.conf.getAll
    run_available_now(
        AppendOutput(
            messages, str(tmp_path / "a"), settings={"spark.sql.ansi.enabled": "false"}
        )
    )
    assert spark.conf.getAll == conf_before


def test_cluster_uses_rocksdb_state_store(messages, mailbox, tmp_path, monkeypatch):
    monkeypatch.setattr(defaults, "is_local", lambda spark: False)
    output = SnapshotOutput(
        messages.groupBy("payload").count(), str(tmp_path / "counts")
    )
    run_available_now(output)
    mailbox.send("one")
    assert dict(collect_rows(run_available_now(output))) == {b"one": 2, b"two": 1}
    assert any(tmp_path.glob("counts_checkpoint/state/**/*.changelog"))


def test_append_output_rejects_stream_with_different_checkpoint(messages, tmp_path):
    original_output, restarted_output = create_append_outputs(
        messages, tmp_path, "a", "a"
    )
    run_available_now(original_output)
    restarted_output.checkpoint = str(tmp_path / "another_checkpoint")
    with pytest.raises(ValueError, match="another checkpoint"):
        run_available_now(restarted_output)


def test_stop_request_waits_for_in_flight_batch_to_commit(messages, tmp_path):
    stop_event = threading.Event()

    def request_stop(batch_df):
        if not batch_df.isStreaming:
            stop_event.set()
        return batch_df.select("msg_offset")

    rollup = Rollup([], {"msg_offset": "max(msg_offset)"})
    output = TableOutput(messages, str(tmp_path / "table"), request_stop, rollup, None)
    assert [
        outcome.status
        for outcome in supervise([output], LIVE_TRIGGER_INTERVAL, stop_event)
    ] == ["stopped"]
    assert (tmp_path / "table_checkpoint" / "commits" / "0").exists()
