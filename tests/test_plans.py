"""Test the physical plan properties that keep jobs fast on large and skewed data."""

import re

import pytest

from logtally.catalog import QUERIES
from logtally.maintenance.compaction import compact_json

BATCH_REPORTS = [
    name for name, query in QUERIES.items() if ".plans." in query.__module__
]

_CROSS_JOIN_OR_ROW_UDF_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
_PARSING_FILTER_PATTERN = re.compile(
    r"Filter .*(from_json|regexp_extract_all|as timestamp\))"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def earlier_steps(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of intermediate DataFrames that a job writes or collects."""
    plans = []
    dataframe_class = type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_class, "collect", capture_plan(dataframe_class.collect)
    )
    monkeypatch.setattr(
        dataframe_class, "write", property(capture_plan(dataframe_class.write.fget))
    )
    return plans


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_reports_avoid_cross_joins_row_udfs_and_repeated_parsing(
    spark, empty_dir, earlier_steps, name
):
    plan = get_physical_plan(QUERIES[name](spark, empty_dir)) + "".join(earlier_steps)
    assert not _CROSS_JOIN_OR_ROW_UDF_PATTERN.search(plan)
    assert not _PARSING_FILTER_PATTERN.search(plan)


def test_compaction_does_not_parse_every_line(spark, tmp_path, earlier_steps):
    (tmp_path / "a.json").write_text('{"ip":"a"}')
    compact_json(spark, str(tmp_path))
    (schema_inference_plan,) = (plan for plan in earlier_steps if "map_entries" in plan)
    assert not _PARSING_FILTER_PATTERN.search(schema_inference_plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("archive_counts_by_ip", "ip:string"),
        ("subnet_rollup", "ip:string"),
        ("daily_traffic_trend", "log_time:string"),
        ("rate_limit_breaches", "log_time:string,ip:string"),
        (
            "offset_gap_audit",
            "msg_partition:bigint,msg_offset:bigint,broker_time:timestamp",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, empty_dir, name, columns):
    plan = get_physical_plan(QUERIES[name](spark, empty_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}


def test_null_address_filter_is_pushed_down(spark, empty_dir):
    assert "PushedFilters: [IsNotNull(ip)]" in get_physical_plan(
        QUERIES["client_sessions"](spark, empty_dir)
    )


@pytest.mark.parametrize(
    "name", ["top_ips_per_day", "weekly_ip_movers", "linked_address_groups"]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, empty_dir, earlier_steps, name
):
    plan = get_physical_plan(QUERIES[name](spark, empty_dir)) + "".join(earlier_steps)
    assert re.search("WindowGroupLimit .* Partial", plan)
