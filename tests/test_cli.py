"""End-to-end tests of chained CLI commands, from topic ingestion to output folders and reports."""

import os
import signal
import threading
from pathlib import Path

import pytest

from logtally.catalog import QUERIES
from logtally.cli import build_parser, main, reports
from logtally.functions.times import DAY
from logtally.operators.counts import window_counts
from logtally.plain_sql import load_query_sql
from logtally.sinks.versioned import read_versioned
from logtally.sources.archive import read_csv_archive
from logtally.sources.records import with_event_time
from logtally.sources.tables import read_table
from tests.support import (
    TABLE_SCHEMAS,
    collect_row_counts,
    collect_rows,
    run_sql,
    write_csv_archive,
    write_tables,
)

# Maps each exact archive report to the query whose reference SQL gives its expected result.
EXACT_REPORTS = {
    "ranking": "ip_traffic_ranking",
    "top-addresses": "top_ips_per_day",
    "active-addresses": "daily_active_ips",
    "weekly-movers": "weekly_ip_movers",
    "weekly-cohorts": "weekly_ip_cohorts",
    "trend": "daily_traffic_trend",
    "peak-load": "peak_minute_load",
    "gaps": "traffic_gaps",
    "platforms": "agent_platform_share",
    "linked-addresses": "linked_address_groups",
    "subnets": "subnet_rollup",
    "heavy-networks": "heavy_network_prefixes",
    "sessions": "client_sessions",
    "concurrent-visits": "peak_concurrent_visits",
    "profiles": "ip_profiles",
    "rate-breaches": "rate_limit_breaches",
    "rate-quantiles": "approx_rate_quantiles",
}
OTHER_REPORTS = [name for name in reports.ARCHIVE_REPORTS if name not in EXACT_REPORTS]


@pytest.fixture(scope="module")
def root(spark, small_dir, tmp_path_factory) -> Path:
    """Run csv-metrics on the sample topic and return its output root."""
    folder = tmp_path_factory.mktemp("data")
    source = f"{small_dir}/csv_messages.parquet"
    assert main(["csv-metrics", "--csv", source, "--root", str(folder), "--once"]) == 0
    return folder


@pytest.fixture(scope="module")
def history(spark, small_dir, tmp_path_factory) -> str:
    """Write the sample's multi-week raw_archive table as a CSV archive."""
    logs_df = read_table(spark, small_dir, "raw_archive").select(
        "log_time", "ip", "browser"
    )
    return write_csv_archive(
        spark, tmp_path_factory.mktemp("history"), collect_rows(logs_df)
    )


@pytest.fixture(scope="module")
def inputs_dir(spark, history, small_dir, tmp_path_factory) -> str:
    """Write SQL input tables containing only the history archive and CSV topic rows."""
    messages_df = read_table(spark, small_dir, "csv_messages").select(
        *TABLE_SCHEMAS["csv_messages"]
    )
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        raw_archive=[
            (0, *row) for row in collect_rows(read_csv_archive(spark, history))
        ],
        csv_messages=collect_rows(messages_df),
    )


@pytest.fixture
def run(root, history, small_dir, tmp_path):
    paths = {
        "csv": f"{small_dir}/csv_messages.parquet",
        "json": f"{small_dir}/json_messages.parquet",
        "labels": f"{small_dir}/ip_labels.parquet",
        "tables": small_dir,
        "root": root,
        "raw": root / "raw",
        "history": history,
        "tmp": tmp_path,
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def total(df, column="connection_count") -> int:
    return df.groupBy().sum(column).first()[0]


def assert_matches_query_result(query: str, data_dir: str, actual_df) -> None:
    expected = run_sql(data_dir, load_query_sql(QUERIES[query]))
    assert collect_row_counts(
        actual_df.select(expected.column_names)
    ) == collect_row_counts(expected)


def test_parser_requires_command():
    with pytest.raises(SystemExit):
        build_parser().parse_args([])


def test_recount_and_totals_match_message_count(spark, run, small_dir, tmp_path):
    message_count = read_table(spark, small_dir, "csv_messages").count()
    run("recount --archive {raw} --root {tmp} --run-time 2025-04-14")
    report_dir = tmp_path / "connections_by_day" / "batch_20250414_000000"
    assert (
        total(spark.read.csv(str(report_dir), header=True, inferSchema=True))
        == message_count
    )
    run("update-totals --archive {raw} --totals {tmp}/totals")
    run("read totals --folder {tmp}/totals --output {tmp}/out")
    assert total(spark.read.parquet(f"{tmp_path}/out")) == message_count


def test_partitioning_and_expiry_preserve_total_count(spark, run, root, tmp_path):
    run("partition-archive --archive {raw} --table {tmp}/days")
    run("expire --table {tmp}/days --summary {tmp}/sum --keep-from 2025-04-10")
    run("read expired-summary --folder {tmp}/sum --output {tmp}/out")
    retained_df, summary_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("days", "out")
    )
    assert (
        retained_df.count() + total(summary_df)
        == read_csv_archive(spark, f"{root}/raw").count()
    )


def test_backfilled_metrics_stay_consistent_after_compaction_and_rollup(
    spark, run, tmp_path
):
    run("backfill --archive {raw} --root {tmp}/metrics")
    assert run("compact {tmp}/metrics {tmp}/missing") == 0
    run("compact-live --folder {tmp}/metrics/connections_by_ip")
    run("audit-metrics consistency --metrics {tmp}/metrics --output {tmp}/audit")
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert set(collect_rows(audit_df.select("is_consistent"))) == {(True,)}
    run("roll-up --metrics {tmp}/metrics --table {tmp}/rollups")
    hourly_df = spark.read.parquet(f"{tmp_path}/rollups/metric=ip/grain=1h")
    assert total(hourly_df) == total(audit_df, "day_total")
    run("restate --archive {raw} --report {tmp}/agents --delivery first")
    assert total(read_versioned(spark, f"{tmp_path}/agents")) == total(hourly_df)


def test_replay_reproduces_archive_daily_counts(spark, run, root, tmp_path, capsys):
    run("replay --archive {raw} --topic {tmp}/topic")
    run(
        "json-tables --json {tmp}/topic --root {tmp} --start earliest --once --partitions 2"
    )
    run("fold-table --table {tmp}/daily_counts")
    for _ in range(2):
        run("publish-tables --root {tmp} --target {tmp}/plain")
    archive_df = with_event_time(read_csv_archive(spark, f"{root}/raw"))
    published_df = spark.read.parquet(f"{tmp_path}/plain/daily_counts")
    assert collect_row_counts(published_df) == collect_row_counts(
        window_counts(archive_df, DAY)
    )
    run("list-outdated {tmp}/plain/daily_counts")
    assert capsys.readouterr().out.split() == [
        *map(str, tmp_path.glob("plain/_replaced/daily*"))
    ]


def test_caught_up_job_has_no_lag(spark, run, small_dir, tmp_path):
    run("lag --csv {csv} --root {root} --output {tmp}/out")
    lag_df = spark.read.parquet(f"{tmp_path}/out")
    assert total(lag_df, "pending_count") == 0
    assert (
        total(lag_df, "taken_count")
        == 4 * read_table(spark, small_dir, "csv_messages").count()
    )


def test_erase_addresses_removes_ips_from_daily_archive(
    spark, run, small_dir, tmp_path
):
    run("partition-archive --archive {raw} --table {tmp}/days")
    requests_df = read_table(spark, small_dir, "ip_labels")
    assert not spark.read.parquet(f"{tmp_path}/days").join(requests_df, "ip").isEmpty()
    run("erase-addresses --requests {labels} {tmp}/days")
    assert spark.read.parquet(f"{tmp_path}/days").join(requests_df, "ip").isEmpty()


def test_failed_compaction_returns_nonzero_exit_code(run, tmp_path):
    (tmp_path / "hours").mkdir()
    # Intentionally corrupt file.
    (tmp_path / "hours" / "a.parquet").write_text("not Parquet")
    assert run("compact {tmp}") == 1


def test_hourly_upsert_bootstraps_from_hourly_table(spark, run, tmp_path):
    source_args = "--json {json} --once --start"
    run(
        f"hourly-table {source_args} earliest --output {{tmp}}/hours --checkpoint {{tmp}}/progress"
    )
    run(
        f"hourly-upsert {source_args} latest --output {{tmp}}/upserted --history {{tmp}}/hours"
    )
    hourly_df = spark.read.parquet(f"{tmp_path}/hours").select(
        "window.start", "ip", "count"
    )
    assert (
        collect_row_counts(
            read_versioned(spark, f"{tmp_path}/upserted").drop("row_status")
        )
        == collect_row_counts(hourly_df)
        != {}
    )


def test_json_tables_start_at_latest_offset_by_default(spark, run, tmp_path):
    run("json-tables --json {json} --root {tmp} --once")
    assert read_versioned(spark, f"{tmp_path}/daily_counts").isEmpty()


def test_streaming_job_shuts_down_gracefully_on_sigterm(spark, run):
    finished = threading.Event()

    def terminate_once_running():
        while not finished.wait(0.05):
            if spark.streams.active:
                return os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_once_running).start()
    try:
        assert run("sessions --csv {csv} --output {tmp}/sessions --every 1") == 0
    finally:
        finished.set()
    assert spark.streams.active == []


@pytest.mark.parametrize(
    ("command", "kind", "query"),
    [
        ("unify --csv {csv} --json {json}", "parquet", "unify_mixed_formats"),
        ("distinct-counts --csv {csv}", "json", "stream_dedup_counts"),
        ("hourly-peaks --csv {csv}", "json", "stream_hourly_peaks"),
        ("sessions --csv {csv}", "parquet", "stream_sessions"),
        ("flood-alerts --csv {csv}", "json", "stream_sliding_ip_alerts"),
    ],
)
def test_streaming_output_matches_reference_sql(
    spark, run, small_dir, tmp_path, command, kind, query
):
    assert run(command + " --once --output {tmp}/out") == 0
    actual_df = spark.read.load(f"{tmp_path}/out", kind, inferTimestamp=True)
    assert_matches_query_result(query, small_dir, actual_df)


@pytest.mark.parametrize(
    "command",
    [
        "validate --csv {csv} --json {json} --once",
        "hourly-peaks --csv {csv} --once --delay 600",
        "flood-alerts --csv {csv} --once --threshold 3",
        "surge-alerts --csv {csv} --once --archive {raw} --baseline-start 2025-03-10",
        "new-addresses --csv {csv} --once --archive {tmp}",
        "hourly-reach --json {json} --once",
        *(f"report {name} --archive {{raw}}" for name in OTHER_REPORTS),
        *(
            f"audit-topic {name} --source {{json}} --format json"
            for name in reports.TOPIC_AUDITS
        ),
        "audit-metrics schemas --metrics {root}/metrics",
        "audit-zones --archive {raw}",
        "local-days --archive {raw} --zone Asia/Tokyo",
        "unusual-hours --archive {raw} --start 2025-04-07 --days 7",
        "reconcile --root {root}",
        "read open-windows --folder {root}",
        "score-bots --archive {raw} --model {tmp}/model --labels {labels}",
        "cluster-clients --archive {raw} --model {tmp}/model --clusters 3",
        "forecast --archive {raw} --model {tmp}/model --start 2025-04-14",
        "distinct-addresses --archive {raw} --sketches {tmp}/sketches",
        "query compaction_plan --data-dir {tables}",
    ],
)
def test_command_writes_output(run, tmp_path, command):
    assert run(command + " --output {tmp}/out") == 0
    assert any(tmp_path.glob("out/**/part-*"))
