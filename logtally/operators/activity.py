"""Per-IP aggregations shared by reports and models.

Records are pre-aggregated by IP and minute, or by IP and user agent, to handle skew. A gateway with
a third of all rows is spread over many tasks and reaches the final stage as a few partial results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.times import (
    MINUTE,
    floor_time,
    hour_of_day,
    utc_date,
    window_index,
)
from logtally.operators.counts import count_by
from logtally.operators.frames import filter_not_null


def filter_attributable(records: DataFrame) -> DataFrame:
    """Keep records with a non-null ip and event_time."""
    return filter_not_null(records, "ip", "event_time")


def minute_activity(records: DataFrame) -> DataFrame:
    """Return (ip, minute, connection_count) for each minute in which an IP connected."""
    return count_by(
        filter_attributable(records),
        "ip",
        floor_time("event_time", MINUTE).alias("minute"),
    )


def address_activity(counts: DataFrame, time_col: str) -> DataFrame:
    """Compute volume, lifetime and peak rate per IP from counts by ip and ``time_col``.

    The counts must have minute granularity or finer; first_seen and last_seen inherit it.
    """
    time_bounds = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    total = F.sum("connection_count").alias("connection_count")
    minute_stats = counts.groupBy(
        "ip", floor_time(time_col, MINUTE).alias("minute")
    ).agg(
        total, F.min(time_col).alias("first_seen"), F.max(time_col).alias("last_seen")
    )
    daily_stats = minute_stats.groupBy("ip", utc_date("minute")).agg(
        total,
        *time_bounds,
        F.count("*").alias("minutes"),
        F.max("connection_count").alias("peak"),
    )
    return daily_stats.groupBy("ip").agg(
        total,
        *time_bounds,
        F.count("*").alias("active_days"),
        F.sum("minutes").alias("active_minutes"),
        F.max("peak").alias("peak_minute_count"),
    )


def agent_usage(records: DataFrame, keys: Sequence[str] = ("ip",)) -> DataFrame:
    """Compute agent_count and main_agent (the most frequent user agent) per key.

    Ties go to the agent that sorts first. Nulls are ignored, so a key with no agent gets 0 and null.
    """
    counts = count_by(records, *keys, "browser")
    sort_key = F.struct(F.isnull("browser"), -F.col("connection_count"), "browser")
    return counts.groupBy(*keys).agg(
        F.count("browser").alias("agent_count"),
        F.min(sort_key)["browser"].alias("main_agent"),
    )


def activity_pattern_stats(
    minute_counts: DataFrame, keys: Sequence[str] = ("ip",)
) -> DataFrame:
    """Summarize the spacing of each key's active minutes, given ``minute_activity`` output.

    visits counts sessions separated by over 30 minutes, steady_minutes counts minutes that follow
    an idle gap equal to the previous gap, and clock_hours counts distinct active hours of the day.
    """
    key_window = Window.partitionBy(*keys).orderBy("minute")
    minute_index = window_index("minute", MINUTE)
    with_gaps = minute_counts.withColumn(
        "pause", minute_index - F.lag(minute_index).over(key_window)
    ).withColumn(
        "is_steady",
        (F.col("pause") > 1) & (F.col("pause") == F.lag("pause").over(key_window)),
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day("minute").cast("int"))
    return with_gaps.groupBy(*keys).agg(
        F.count_if(F.isnull("pause") | (F.col("pause") > 30)).alias("visits"),
        F.count_if("is_steady").alias("steady_minutes"),
        F.bit_count(F.bit_or(hour_bit)).cast("long").alias("clock_hours"),
    )
