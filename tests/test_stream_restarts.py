"""Tests that streaming results are unaffected by batch boundaries, restarts and crashes."""

import random
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from logtally.sinks.versioned import COMPACTION_THRESHOLD, by_hour, read_versioned
from logtally.sources.records import parse_json
from logtally.streaming import (
    activity,
    alerts,
    hourly_table,
    intake,
    json_tables,
    live_tables,
)
from logtally.streaming.supervisor import (
    OutputFailedError,
    run_available_now,
    run_outputs,
)
from tests.support import (
    CrashingOutput,
    FakeTopic,
    collect_row_counts,
    csv_record,
    snapshot_files,
    create_df,
    json_record,
    list_entry_names,
    collect_rows,
    parse_utc,
)

NOON = parse_utc("2025-04-07 12:00")


def iso_timestamp_at(offset_seconds: float) -> str:
    return (NOON + timedelta(seconds=offset_seconds)).isoformat()


def ip_counts(messages, folder):
    return json_tables.count_table_output(
        parse_json(messages), str(folder), json_tables.IP_COUNTS
    )


def upserted_hours(messages, folder):
    rows = [(NOON, None, 2), (NOON, None, 3), (parse_utc("2025-03-01"), "old", 1)]
    schema = "window_start timestamp, ip string, connection_count long"
    history_df = create_df(messages.sparkSession, rows, schema)
    return hourly_table.hourly_upsert_output(messages, folder, history_df)


def new_addresses(messages, folder):
    archive_df = create_df(
        messages.sparkSession, [("a",), ("a",), (None,)], "ip string"
    )
    return live_tables.NewAddressRegistry(messages, folder, archive_df)


def bot_traffic(messages, folder):
    rows = [("a", True, NOON), ("a", True, NOON), ("b", False, NOON)]
    labels_df = create_df(
        messages.sparkSession, rows, "ip string, is_bot boolean, reviewed_at timestamp"
    )
    return live_tables.bot_traffic_output(messages, folder, labels_df)


def cross_feed(messages, folder):
    return live_tables.cross_feed_output(messages, messages, folder, by_hour)


def leaderboard(messages, folder):
    return live_tables.AgentLeaderboard(messages, folder, size=2)


def surge_alerts(messages, folder):
    rows = [(12, 1.0), (13, 500.0)]
    baseline_df = create_df(
        messages.sparkSession, rows, "hour_of_week long, baseline double"
    )
    return alerts.surge_alerts_output(messages, folder, baseline_df)


def flood_alerts(messages, folder):
    return alerts.flood_alerts_output(messages, folder, threshold=4)


def unified(messages, folder):
    return intake.unified_output(messages, messages, folder)


@pytest.mark.parametrize(
    "build",
    [
        ip_counts,
        upserted_hours,
        new_addresses,
        bot_traffic,
        cross_feed,
        leaderboard,
        live_tables.hourly_reach_output,
    ],
)
def test_table_handles_out_of_order_events_and_crashes(spark, mailbox, tmp_path, build):
    rng = random.Random(1)

    def build_incremental_output():
        return build(mailbox.stream(spark), str(tmp_path / "in_steps"))

    for crash_after_writing in (False, True):
        time_offsets = rng.choices([0, 1, 400, -90_000], k=40)
        events = [
            (iso_timestamp_at(offset), *rng.choices(["a", "b", "", None], k=2))
            for offset in time_offsets
        ]
        mailbox.send(
            *(rng.choice([csv_record, json_record])(*event) for event in events)
        )
        with pytest.raises(OutputFailedError, match="crash made up for the test"):
            run_outputs(
                [CrashingOutput(build_incremental_output(), crash_after_writing)]
            )
        result_df = run_available_now(build_incremental_output())

    single_run_df = run_available_now(
        build(mailbox.stream(spark), str(tmp_path / "at_once"))
    )
    assert (
        collect_row_counts(result_df.drop("sketch"))
        == collect_row_counts(single_run_df.drop("sketch"))
        != {}
    )


@pytest.mark.parametrize(
    "build",
    [
        activity.distinct_counts_output,
        activity.hourly_peaks_output,
        activity.sessions_output,
        flood_alerts,
        surge_alerts,
        unified,
    ],
)
def test_append_output_handles_mid_window_restarts(spark, mailbox, tmp_path, build):
    rng = random.Random(2)
    time_offsets = sorted(rng.sample(range(7200), 120) + [1000, 1000, 1000, 5000, 5001])
    lines = [
        csv_record(iso_timestamp_at(offset), "a" if offset % 3 or offset > 900 else "b")
        for offset in time_offsets
    ]
    first_split = time_offsets.index(1000) + 1
    second_split = time_offsets.index(5001)
    lines.append(csv_record(iso_timestamp_at(20_000)))
    for batch in (
        lines[:first_split],
        lines[first_split:second_split],
        lines[second_split:],
    ):
        mailbox.send(*batch)
        result_df = run_available_now(
            build(mailbox.stream(spark), str(tmp_path / "in_steps"))
        )

    assert (
        collect_row_counts(result_df)
        == collect_row_counts(
            run_available_now(build(mailbox.stream(spark), str(tmp_path / "at_once")))
        )
        != {}
    )


def test_table_remains_consistent_after_job_crash(spark, mailbox, tmp_path):
    mailbox.send(json_record(iso_timestamp_at(0)))
    rows_before = collect_row_counts(
        run_available_now(ip_counts(mailbox.stream(spark), tmp_path))
    )
    mailbox.send(json_record(iso_timestamp_at(1)))
    with pytest.raises(OutputFailedError):
        run_outputs(
            [
                CrashingOutput(
                    ip_counts(mailbox.stream(spark), tmp_path), after_writing=False
                )
            ]
        )
    table_df = read_versioned(spark, str(tmp_path / "ip_counts"))
    assert collect_row_counts(table_df) == rows_before
    assert dict(table_df.dtypes)["window"] == "struct<start:timestamp,end:timestamp>"


def count_written_rows(folder) -> int:
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def test_write_volume_scales_with_batch_size_not_table_size(spark, mailbox, tmp_path):
    for hour in range(24):
        on_time_records = (
            json_record(iso_timestamp_at(3600 * (hour - 12)), f"client {n}")
            for n in range(20)
        )
        mailbox.send(
            *on_time_records, json_record(iso_timestamp_at(-12 * 3600), "late")
        )
    output = ip_counts(mailbox.topic(max_batch_files=1).all_messages(spark), tmp_path)
    counts = [count for *_, count in collect_rows(run_available_now(output))]
    assert sorted(counts) == [1] * 24 * 20 + [24]
    assert count_written_rows(tmp_path / "ip_counts") <= 2 * 24 * 21
    assert len(output.read().inputFiles()) < COMPACTION_THRESHOLD


def test_registry_preserves_rows_and_known_addresses_across_restarts(
    spark, mailbox, tmp_path
):
    folder = tmp_path / "register"
    mailbox.send(
        *(csv_record(iso_timestamp_at(0), f"client {number}") for number in range(10))
    )
    run_available_now(new_addresses(mailbox.stream(spark), str(folder)))
    mailbox.send(
        csv_record(iso_timestamp_at(1), "a"),
        csv_record(iso_timestamp_at(1), "client 0"),
    )
    unreadable_df = spark.range(1).selectExpr("string(raise_error('read again')) AS ip")
    registry_df = run_available_now(
        live_tables.NewAddressRegistry(
            mailbox.stream(spark), str(folder), unreadable_df
        )
    )
    assert sorted(row[-1] for row in collect_rows(registry_df)) == [1] * 9 + [2]
    assert count_written_rows(folder) == 11


def test_parquet_exports_are_readable_without_spark(spark, mailbox, tmp_path):
    for run_number in (1, 2):
        mailbox.send(
            json_record(iso_timestamp_at(0)),
            json_record(iso_timestamp_at(-90_000 * run_number)),
        )
        json_tables.run_json_tables(spark, mailbox.topic(), str(tmp_path))
        json_tables.ParquetTableExporter(
            spark, str(tmp_path), str(tmp_path / "plain")
        ).publish()
        for table in json_tables.COUNT_TABLES:
            exported_table = pq.read_table(tmp_path / "plain" / table.name)
            assert exported_table.schema.field("window").type.names == ["start", "end"]
            assert sorted(exported_table["connection_count"].to_pylist()) == [
                1
            ] * run_number + [run_number]


def test_delta_tables_are_written_in_complete_mode_and_read_as_delta(
    spark, mailbox, tmp_path
):
    records_df = parse_json(mailbox.stream(spark))
    output = json_tables.count_table_output(
        records_df, str(tmp_path), json_tables.IP_COUNTS, "delta"
    )
    assert output.rows.columns == ["window", "ip", "connection_count"]
    output.rows = mock.Mock()
    output.writer()
    expected_calls = (
        mock.call.outputMode("complete").format("delta").options(path=output.folder)
    )
    assert output.rows.writeStream.mock_calls == expected_calls.call_list()

    (tmp_path / "ip_counts" / "_delta_log").mkdir(parents=True)
    with mock.patch.object(type(spark.read), "load") as mock_load:
        json_tables.read_count_table(spark, str(tmp_path), json_tables.IP_COUNTS)
    mock_load.assert_called_once_with(output.folder, "delta")


def test_table_rejects_stream_with_different_checkpoint(spark, mailbox, tmp_path):
    mailbox.send(json_record(iso_timestamp_at(0)))
    rows_before = collect_row_counts(
        run_available_now(ip_counts(mailbox.stream(spark), tmp_path))
    )
    restarted_output = ip_counts(mailbox.stream(spark), tmp_path)
    restarted_output.checkpoint = str(tmp_path / "another_checkpoint")
    with pytest.raises(OutputFailedError, match="another checkpoint"):
        run_available_now(restarted_output)
    assert collect_row_counts(restarted_output.read()) == rows_before


def test_upsert_does_not_rewrite_partitions_without_new_messages(
    spark, mailbox, tmp_path
):
    output = upserted_hours(mailbox.stream(spark), str(tmp_path / "hours"))
    history_files = snapshot_files(output.folder)
    history_folders = output.table.version().folders
    mailbox.send(
        json_record(iso_timestamp_at(5), None), json_record(iso_timestamp_at(5), "new")
    )
    assert set(collect_rows(run_available_now(output))) == {
        (NOON, None, 6, "updated"),
        (NOON, "new", 1, "inserted"),
        (parse_utc("2025-03-01"), "old", 1, "kept"),
    }
    unchanged_partition = "utc_day=2025-03-01"
    assert (
        output.table.version().folders[unchanged_partition]
        == history_folders[unchanged_partition]
    )
    assert history_files.items() <= snapshot_files(output.folder).items()


def test_user_agent_reenters_leaderboard_with_cumulative_count(
    spark, mailbox, tmp_path
):
    rankings = []
    for agents in ("aabbb", "cccc", "aaa"):
        mailbox.send(
            *(json_record(iso_timestamp_at(0), browser=agent) for agent in agents)
        )
        leaderboard_df = run_available_now(
            leaderboard(mailbox.stream(spark), str(tmp_path / "board"))
        )
        rankings.append([row[2:] for row in sorted(collect_rows(leaderboard_df))])
    assert rankings == [
        [("b", 3), ("a", 2)],
        [("c", 4), ("b", 3)],
        [("a", 5), ("c", 4)],
    ]


def test_hourly_output_contains_only_latest_complete_snapshot(spark, mailbox, tmp_path):
    folder = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    topic = mailbox.topic(max_batch_files=1)
    mailbox.send(
        json_record(iso_timestamp_at(0)), json_record("2037-01-01 00:00:00"), "junk"
    )
    mailbox.send(json_record(iso_timestamp_at(1)))
    hourly_table.run_hourly_table(spark, topic, folder, checkpoint)
    assert list_entry_names(tmp_path) == ["checkpoint", "output", "topic"]
    mailbox.send(json_record(iso_timestamp_at(3599)))
    hourly_table.run_hourly_table(spark, topic, folder, checkpoint)
    counts_df = spark.read.parquet(folder).select("window.start", "count")
    assert sorted(collect_rows(counts_df)) == [(NOON, 3), (parse_utc("2037-01-01"), 1)]


def test_every_message_is_accepted_or_quarantined_once(spark, tmp_path):
    csv_topic = FakeTopic(tmp_path / "csv")
    json_topic = FakeTopic(tmp_path / "json")
    folder = str(tmp_path / "validation")
    # Synthetic records: one valid, one in the other topic's format, and two with invalid timestamps.
    valid_record = csv_record(iso_timestamp_at(0), "a")
    misrouted_record = json_record(iso_timestamp_at(1), "b")
    epoch_record = csv_record("1744027202", "c")
    future_record = json_record("2037-01-01 00:00:00", "d")
    for csv_lines, json_lines in [
        ([valid_record], []),
        ([misrouted_record, epoch_record], [future_record]),
    ]:
        csv_topic.send(*csv_lines)
        json_topic.send(*json_lines)
        run_available_now(
            intake.validation_output(
                csv_topic.stream(spark), json_topic.stream(spark), folder
            )
        )

    assert collect_rows(
        intake.read_accepted(spark, folder).select("event_time", "ip")
    ) == [(NOON, "a")]
    quarantine_df = intake.read_quarantine(spark, folder)
    assert sorted(
        collect_rows(quarantine_df.selectExpr("reason", "string(payload)"))
    ) == [
        ("bad_time", epoch_record),
        ("bad_time", misrouted_record),
        ("future_time", future_record),
    ]
    recovered_df = intake.recover_quarantined(quarantine_df).select(
        "ip", "time_source", "event_time"
    )
    assert sorted(collect_rows(recovered_df)) == [
        ("b", "logged", parse_utc("2025-04-07 12:00:01")),
        ("c", "epoch", parse_utc("2025-04-07 12:00:02")),
        ("d", "broker", parse_utc("2025-05-01 00:00:01")),
    ]
