"""Connection counts. With map-side aggregation, a hot key shuffles only one row per task."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import (
    HOUR,
    format_duration,
    floor_time,
    to_micros,
    is_in_period,
)


def count_by(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Count records per key as connection_count. Null keys form their own group."""
    return records.groupBy(*keys).agg(F.count("*").alias("connection_count"))


def sum_by(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up finer-grained connection counts by key."""
    return counts.groupBy(*keys).agg(
        F.sum("connection_count").alias("connection_count")
    )


def sum_where(condition: Column, column: str = "connection_count") -> Column:
    """Sum ``column`` over rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def with_share(
    df: DataFrame, counts: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add each row's connection_count as a share of all ``counts`` with the same ``key``.

    Joins to per-key totals because a window would send all rows for a key to a single task.
    """
    totals = counts.groupBy(F.col(key).alias("_key")).agg(
        F.sum("connection_count").alias("_total")
    )
    joined = df.join(totals, F.col(key).eqNullSafe(F.col("_key")))
    return joined.select(
        *df.columns, (F.col("connection_count") / F.col("_total")).alias(output_col)
    )


def window_counts(
    records: DataFrame, duration: timedelta, keys: Sequence[str] = ()
) -> DataFrame:
    """Count records per key and tumbling event-time ``window`` (a struct of start and end)."""
    return count_by(records, F.window("event_time", format_duration(duration)), *keys)


def flatten_window(counts: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into leading window_start and window_end columns."""
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return counts.select(
        *bounds, *(name for name in counts.columns if name != "window")
    )


def generate_hours(
    spark: SparkSession, start: datetime, duration: timedelta
) -> DataFrame:
    """Generate an hour_start row for every hour of a period, which must begin on a whole UTC hour."""
    if start.timestamp() % HOUR.total_seconds():
        raise ValueError(f"{start} is not a whole hour in UTC")
    hour_start = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + F.col("id") * to_micros(HOUR)
    )
    return spark.range(0, duration // HOUR, numPartitions=1).select(
        hour_start.alias("hour_start")
    )


def hourly_series(
    records: DataFrame, start: datetime, duration: timedelta
) -> DataFrame:
    """Return (hour_start, connection_count) for every hour of a period, zero-filling empty hours."""
    period_records = records.filter(is_in_period("event_time", start, duration))
    counts = count_by(
        period_records, floor_time("event_time", HOUR).alias("hour_start")
    )
    zero_counts = generate_hours(records.sparkSession, start, duration).withColumn(
        "connection_count", F.lit(0)
    )
    return sum_by(counts.unionByName(zero_counts), "hour_start")
