"""Time series reports on total traffic: trends, peaks, outages and hourly anomalies.

Each report first aggregates by minute, hour or day, so later stages scale with the time range
rather than the traffic volume.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.times import (
    DAY,
    MINUTE,
    MINUTES_PER_DAY,
    floor_time,
    hour_of_day,
    is_weekend,
    local_date,
    shift_time,
    utc_date,
    window_index,
)
from logtally.operators.counts import count_by, hourly_series, sum_where
from logtally.operators.frames import filter_not_null
from logtally.operators.ordering import with_previous_row
from logtally.sources.archive import archive_records

# Scales a median absolute deviation to the standard deviation of normally distributed counts.
_MAD_TO_SIGMA = 1.4826


def minute_totals(records: DataFrame) -> DataFrame:
    timestamped = filter_not_null(records, "event_time")
    return count_by(timestamped, floor_time("event_time", MINUTE).alias("minute"))


def daily_trend(records: DataFrame) -> DataFrame:
    """Compute daily counts with 1-day and 7-day lags, a 7-day moving average and a running total.

    Days without traffic have no row and count as 0.
    """
    daily_counts = count_by(
        filter_not_null(records, "event_time"),
        utc_date("event_time").alias("event_date"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy(F.unix_date("event_date"))

    def sum_over_days(start_offset: int, end_offset: int) -> Column:
        frame = date_window.rangeBetween(start_offset, end_offset)
        return F.coalesce(F.sum("connection_count").over(frame), F.lit(0))

    return daily_counts.withColumns(
        {
            "previous_day_count": sum_over_days(-1, -1),
            "previous_week_count": sum_over_days(-7, -7),
            "week_ratio": F.try_divide("connection_count", sum_over_days(-7, -7)),
            "average_7d": sum_over_days(-6, 0) / 7,
            "running_total": sum_over_days(Window.unboundedPreceding, 0),
        }
    )


def compare_local_days(records: DataFrame, zone: str) -> DataFrame:
    """Count records per date in ``zone`` and in UTC, and those whose local and UTC dates differ."""
    counts = count_by(
        filter_not_null(records, "event_time"),
        local_date("event_time", zone).alias("local"),
        utc_date("event_time").alias("utc"),
    )
    exploded = counts.withColumn(
        "calendar_date", F.explode(F.array_distinct(F.array("local", "utc")))
    )
    is_local_date = F.col("calendar_date") == F.col("local")
    is_utc_date = F.col("calendar_date") == F.col("utc")
    return exploded.groupBy("calendar_date").agg(
        sum_where(is_local_date).alias("local_count"),
        sum_where(is_utc_date).alias("utc_count"),
        sum_where(is_local_date & ~is_utc_date).alias("shifted_count"),
    )


def minute_load(records: DataFrame) -> DataFrame:
    """Compute the median, p95, p99 and peak of each day's 1440 per-minute counts."""
    by_day = minute_totals(records).groupBy(utc_date("minute").alias("event_date"))
    summary = by_day.agg(
        F.count("*").alias("active_minutes"),
        F.sort_array(F.collect_list("connection_count"), asc=False).alias(
            "busiest_first"
        ),
        F.min(F.struct(-F.col("connection_count"), "minute"))["minute"].alias(
            "peak_minute"
        ),
    )

    def get_percentile(percent: int) -> Column:
        index = MINUTES_PER_DAY * (100 - percent) // 100
        return F.coalesce(F.get("busiest_first", index), F.lit(0))

    return summary.select(
        "event_date",
        "active_minutes",
        get_percentile(50).alias("median_count"),
        get_percentile(95).alias("p95_count"),
        get_percentile(99).alias("p99_count"),
        get_percentile(100).alias("peak_count"),
        "peak_minute",
    )


def silent_stretches(records: DataFrame, min_gap: timedelta = 15 * MINUTE) -> DataFrame:
    """Find gaps of at least ``min_gap`` between active minutes, with the counts on either side."""
    lagged = with_previous_row(
        minute_totals(records), [], "minute", window_index("minute", DAY)
    )
    elapsed_minutes = window_index("minute", MINUTE) - window_index(
        "previous.minute", MINUTE
    )
    gaps = lagged.select(
        shift_time("previous.minute", MINUTE).alias("gap_start"),
        F.col("minute").alias("gap_end"),
        (elapsed_minutes - 1).alias("gap_minutes"),
        F.col("previous.connection_count").alias("count_before"),
        F.col("connection_count").alias("count_after"),
    )
    return gaps.filter(F.col("gap_minutes") >= min_gap // MINUTE)


def score_hours(
    records: DataFrame, start: datetime, duration: timedelta, threshold: float = 3.5
) -> DataFrame:
    """Score each hour of a period against the same hour of day and day type (weekday or weekend).

    Uses a robust z-score based on the median and median absolute deviation, so the spikes and
    outages being detected do not skew the baseline.
    """
    baseline_window = Window.partitionBy("hour_of_day", "is_weekend")
    hourly_counts = hourly_series(records, start, duration).withColumns(
        {
            "hour_of_day": hour_of_day("hour_start"),
            "is_weekend": is_weekend("hour_start"),
        }
    )
    deviation = F.col("connection_count") - F.col("usual_count")
    sigma = F.greatest(
        _MAD_TO_SIGMA * F.median(F.abs(deviation)).over(baseline_window), F.lit(1.0)
    )
    return (
        hourly_counts.withColumn(
            "usual_count", F.median("connection_count").over(baseline_window)
        )
        .withColumn("spread", sigma)
        .withColumn("score", deviation / F.col("spread"))
        .withColumn("is_anomaly", F.abs("score") > threshold)
        .drop("hour_of_day", "is_weekend")
    )


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archived daily counts with prior days to separate growth from weekly seasonality."""
    return daily_trend(archive_records(spark, data_dir))


def local_day_counts(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Paris"
) -> DataFrame:
    """Compare archived counts by local date with counts by UTC date, which the stream uses."""
    return compare_local_days(archive_records(spark, data_dir), zone)


def peak_minute_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived day's per-minute load percentiles and peak, for capacity planning."""
    return minute_load(archive_records(spark, data_dir))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages, defined as gaps of at least 15 minutes with no logged traffic."""
    return silent_stretches(archive_records(spark, data_dir))


def traffic_anomaly_hours(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 10, tzinfo=UTC),
    days: int = 28,
) -> DataFrame:
    """Score every hour of the reporting period and flag anomalously high or low traffic."""
    return score_hours(archive_records(spark, data_dir), start, days * DAY)
