"""Traffic estimates from sketches and histograms whose size is independent of IP cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.sketches import distinct_sketch
from logtally.functions.times import start_of_week, utc_date
from logtally.metrics import BY_AGENT, BY_IP
from logtally.operators.activity import filter_attributable, minute_activity
from logtally.operators.frames import filter_not_null
from logtally.operators.quantiles import exact_quantiles
from logtally.sinks.folders import save_parquet
from logtally.sources.archive import archive_records, archive_rows
from logtally.workspace import scratch_path

# Pre-aggregate the per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def daily_sketches(records: DataFrame) -> DataFrame:
    """Return the exact connection count and an HLL sketch of the IP addresses for each day."""
    by_day = filter_attributable(records).groupBy(
        utc_date("event_time").alias("event_date")
    )
    return by_day.agg(
        F.count("*").alias("connection_count"), distinct_sketch("ip").alias("sketch")
    )


def distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct IPs at the 'day', 'week' and 'all' grains."""
    period_starts = {
        "day": F.col("event_date"),
        "week": start_of_week("event_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["connection_count", "sketch"], list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("connection_count").alias("connection_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ip_estimate"),
    )


def frequent_values(rows: DataFrame, share: float = 0.005) -> DataFrame:
    """Find the IPs and user agents making up at least ``share`` of their column's non-null values.

    Builds a frequent-items sketch per task in a single pass. With m counters, the error is at most
    3.5 / m of the total regardless of row order; m is chosen to keep it below ``0.1 * share``.
    Filtering at ``0.9 * share`` therefore gives no false negatives and returns no value whose true
    frequency is below ``0.8 * share``.
    """
    max_tracked = F.lit(int(40 / share))
    top_k = F.lit(int(2 / share))
    columns = [F.col(metric.key).alias(metric.name) for metric in (BY_IP, BY_AGENT)]
    values = filter_not_null(
        rows.select(columns).unpivot([], None, "metric", "value"), "value"
    )
    salted = values.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = salted.groupBy("metric", "merge_group").agg(
        F.call_function("approx_top_k_accumulate", F.col("value"), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("total_count"),
    )
    merged_sketches = partial_sketches.groupBy("metric").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total_count").alias("total_count"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        merged_sketches.select("metric", F.inline(estimates), "total_count")
        .toDF("metric", "dimension", "count_estimate", "total_count")
        .filter(F.col("count_estimate") >= 0.9 * share * F.col("total_count"))
    )


def rate_quantiles(
    records: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute daily quantiles of the number of connections per IP per minute.

    N connections produce at most sqrt(2 * N) distinct rates, so a histogram is as compact as a
    sketch and gives exact quantiles.
    """
    rates = minute_activity(records).select(
        utc_date("minute").alias("event_date"),
        F.col("connection_count").alias("value"),
        F.lit(1).alias("weight"),
    )
    return exact_quantiles(rates, ["event_date"], permilles).select(
        "event_date",
        "permille",
        F.col("total_weight").alias("rate_count"),
        F.col("value").alias("rate_estimate"),
    )


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs per day, per week and overall from stored daily sketches."""
    sketch_path = scratch_path(spark, "daily_ip_sketches")
    sketches = save_parquet(
        daily_sketches(archive_records(spark, data_dir)), sketch_path
    )
    return distinct_per_period(sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs and user agents with at least 0.5% of archived traffic, in bounded memory."""
    return frequent_values(archive_rows(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quantiles of archived connections per IP per minute, for setting rate limits."""
    return rate_quantiles(archive_records(spark, data_dir))
