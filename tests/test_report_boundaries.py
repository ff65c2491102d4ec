"""Test report boundary conditions on small inputs with hand-computed expected results."""

from datetime import date

from logtally.functions.times import DAY
from logtally.plans import addresses, archive_audits, clients, feeds, storage, traffic
from logtally.sources.tables import SCHEMAS
from tests.support import create_df, create_records_df, collect_rows, parse_utc

SUNDAY_NIGHT = parse_utc("2025-03-16 23:59:59.999999")
MONDAY = parse_utc("2025-03-17")
WEEK_STARTS = [date(2025, 3, day) for day in (10, 17, 24, 31)]


def create_visits_df(spark, *visits):
    return create_records_df(
        spark, [(time, ip, None) for time, ips in visits for ip in ips]
    )


def test_hourly_anomaly_threshold_is_exclusive(spark):
    noon_visits = [
        (parse_utc(f"2025-03-{17 + day} 12:00"), "a" * n)
        for day, n in enumerate([5, 5, 5, 8, 1])
    ]
    scored_df = traffic.score_hours(
        create_visits_df(spark, *noon_visits), MONDAY, 5 * DAY, threshold=3
    )
    assert sorted(
        collect_rows(scored_df.filter("score != 0").select("score", "is_anomaly"))
    ) == [
        (-4.0, True),
        (3.0, False),
    ]


def test_movers_compare_consecutive_weeks_that_start_on_monday(spark):
    visits_df = create_visits_df(
        spark, (SUNDAY_NIGHT, "aabc"), (MONDAY, "bdde"), (parse_utc("2025-03-31"), "a")
    )
    assert sorted(collect_rows(addresses.weekly_movers(visits_df, limit=1))) == [
        (WEEK_STARTS[1], "down", 1, "a", 2, 0, -2),
        (WEEK_STARTS[1], "up", 1, "d", 0, 2, 2),
    ]


def test_cohorts_count_distinct_addresses_per_week(spark):
    visits_df = create_visits_df(
        spark, (SUNDAY_NIGHT, "aab"), (MONDAY, "aac"), (parse_utc("2025-03-31"), "ab")
    )
    assert sorted(collect_rows(addresses.weekly_cohorts(visits_df))) == [
        (WEEK_STARTS[0], 0, 2, 1.0),
        (WEEK_STARTS[0], 1, 1, 0.5),
        (WEEK_STARTS[0], 3, 2, 1.0),
        (WEEK_STARTS[1], 0, 1, 1.0),
    ]


def test_concurrent_visits_use_minute_granularity_and_split_at_midnight(spark):
    intervals = [
        (parse_utc("2025-03-16 23:50:00"), MONDAY),
        (parse_utc("2025-03-16 23:40:00"), parse_utc("2025-03-16 23:49:59")),
        (parse_utc("2025-03-17 00:00:59"), parse_utc("2025-03-17 00:05:00")),
    ]
    sessions_df = create_df(
        spark, intervals, "session_start timestamp, session_end timestamp"
    )
    assert sorted(collect_rows(clients.concurrent_visits(sessions_df))) == [
        (date(2025, 3, 16), 2, 1, parse_utc("2025-03-16 23:40")),
        (date(2025, 3, 17), 2, 2, MONDAY),
    ]


def test_resends_are_counted_per_feed_on_first_seen_date(spark):
    rows = [("csv", b"x", time) for time in (SUNDAY_NIGHT, MONDAY, MONDAY)]
    rows += [("json", payload, MONDAY) for payload in (b"x", b"", b"", None)]
    messages_df = create_df(
        spark, rows, "feed string, payload binary, broker_time timestamp"
    )
    assert sorted(collect_rows(feeds.resends_per_day(messages_df))) == [
        ("csv", date(2025, 3, 16), 1, 1, 2, 1e-6),
        ("json", date(2025, 3, 17), 1, 0, 0, None),
    ]


def test_file_is_time_shifted_only_if_utc_instants_differ(spark):
    log_time = "2025-03-17 10:00:00"
    stored_rows = [
        (1, "2025-03-17T12:00:00+02:00"),
        (1, None),
        (2, "2025-03-17T08:00:00Z"),
        (2, log_time),
    ]
    schema = "file_id long, event_time string, timestamp string"
    archive_df = create_df(spark, [(*row, log_time) for row in stored_rows], schema)
    assert collect_rows(archive_audits.find_time_shifted_files(archive_df)) == [
        (2, 2, 1, -7200, -7200)
    ]


def create_file_listing_df(spark, *files):
    rows = [
        (file_id, *path.rsplit("/", 1), *metadata)
        for file_id, (path, *metadata) in enumerate(files)
    ]
    return create_df(spark, rows, SCHEMAS["stored_files"])


def test_directory_needs_compaction_only_above_target_file_count(spark):
    sizes = {
        "a/1.json": 24,
        "a/2.json": 76,
        "b/1.csv": 25,
        "b/2.csv": 76,
        "a/_x.json": 1,
    }
    sizes |= {"x_checkpoint/1.json": 1, "data/delta/t/1.parquet": 1}
    files_df = create_file_listing_df(
        spark, *((path, size, MONDAY, None) for path, size in sizes.items())
    )
    assert sorted(
        collect_rows(storage.plan_compaction(files_df, target_bytes=100))
    ) == [
        ("a", "json", 2, 100, 1, 1, True),
        ("b", "csv", 2, 101, 0, 2, False),
    ]


def test_stale_files_exclude_latest_completed_run_and_recent_files(spark):
    files_df = create_file_listing_df(
        spark,
        ("r/batch_20250301_000000/_SUCCESS", 0, SUNDAY_NIGHT, None),
        ("r/batch_20250302_000000/_SUCCESS", 0, SUNDAY_NIGHT, None),
        ("r/batch_20250303_000000/part.csv", 9, SUNDAY_NIGHT, None),
        ("raw/old.csv", 9, SUNDAY_NIGHT, False),
        ("raw/new.csv", 9, MONDAY, False),
        ("out_tmp_1/part.parquet", 9, SUNDAY_NIGHT, None),
    )
    stale_df = storage.find_stale_files(files_df, older_than=MONDAY).select(
        "file_id", "reason"
    )
    assert sorted(collect_rows(stale_df)) == [
        (0, "superseded"),
        (3, "uncommitted"),
        (5, "temporary"),
    ]
