"""Watermarked windows, each emitted once when event time has passed its end by a set delay.

A new query's watermark starts at 1970-01-01, so Spark would drop anything earlier as late before it
has seen a single record. Devices whose clock was reset log such timestamps when their time zone is
east of UTC. Queries therefore run on a ``clock`` column that is 2000 years ahead of event time.
The offset is a whole number of 400-year calendar cycles, so only the year differs in progress reports.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import MINUTE, format_duration, shift_time
from logtally.operators.counts import count_by
from logtally.operators.frames import filter_not_null

DEFAULT_DELAY = MINUTE
CLOCK_TOLERANCE = MINUTE

_DAYS_IN_400_YEARS = 146_097
_WATERMARK_TIME_OFFSET = timedelta(days=5 * _DAYS_IN_400_YEARS)


def is_future_dated(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Return whether a record's event time is more than ``tolerance`` after its broker time.

    A watermark never moves back, so a single such record closes every window up to its timestamp.
    """
    return F.col("event_time") > shift_time("broker_time", tolerance)


def with_watermark(df: DataFrame, delay: timedelta) -> DataFrame:
    """Drop records with a null event time and add the watermarked ``clock`` column."""
    valid_df = filter_not_null(df, "event_time")
    shifted_df = valid_df.withColumn(
        "clock", shift_time("event_time", _WATERMARK_TIME_OFFSET)
    )
    return shifted_df.withWatermark("clock", format_duration(delay))


def to_event_time(clock_col: Column | str) -> Column:
    return shift_time(clock_col, -_WATERMARK_TIME_OFFSET)


def closed_window_counts(
    df: DataFrame,
    window_duration: timedelta,
    keys: Sequence[str] = (),
    delay: timedelta = DEFAULT_DELAY,
    slide: timedelta | None = None,
) -> DataFrame:
    """Return (window_start, window_end, keys, connection_count) for an append-mode output.

    Late records whose window has closed are dropped. State holds only the open windows.
    """
    window = F.window(
        "clock",
        format_duration(window_duration),
        format_duration(slide or window_duration),
    )
    return count_by(with_watermark(df, delay), window, *keys).select(
        to_event_time("window.start").alias("window_start"),
        to_event_time("window.end").alias("window_end"),
        *keys,
        "connection_count",
    )


def open_window_counts(
    spark: SparkSession, checkpoint_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the windows still in a ``closed_window_counts`` query's state after its last batch.

    Reads the checkpoint with one task per state store. Safe to call while the query is running.
    """
    return spark.read.load(checkpoint_dir, "statestore").select(
        to_event_time("key.window.start").alias("window_start"),
        *(f"key.{key}" for key in keys),
        F.col("value.count").alias("connection_count"),
    )
