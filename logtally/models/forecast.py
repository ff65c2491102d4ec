"""Forecast a week of hourly connection counts from the preceding weeks.

A seasonal naive forecast would repeat last week's spikes and outages. This model instead takes the
median for each hour of the day, separately for weekdays and weekends, and scales it to the latest
week's traffic level.
"""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.files import FileStore
from logtally.functions.times import (
    WEEK,
    hour_of_day,
    hour_of_week,
    is_weekend,
    shift_time,
    is_in_period,
)
from logtally.operators.counts import hourly_series, generate_hours
from logtally.sinks.folders import save_parquet
from logtally.sources.archive import archive_records
from logtally.workspace import materialize, scratch_path

log = logging.getLogger(__name__)

ERROR_METRICS_FILE = "_errors.json"


def fit_weekly_profile(history: DataFrame, end: datetime) -> DataFrame:
    """Fit (hour_of_week, typical_count, level) to a gapless hourly series ending at ``end``."""
    seasonal_window = Window.partitionBy(
        hour_of_day("hour_start"), is_weekend("hour_start")
    )
    with_medians = history.withColumn(
        "typical_count", F.median("connection_count").over(seasonal_window)
    )
    latest_week = with_medians.filter(is_in_period("hour_start", end - WEEK, WEEK))
    level = latest_week.select(
        F.median(F.try_divide("connection_count", "typical_count"))
    ).scalar()
    return latest_week.select(
        hour_of_week("hour_start").alias("hour_of_week"),
        "typical_count",
        # Default to 1.0: the level cannot be estimated if the latest week was mostly an outage.
        F.coalesce(F.nullifzero(level), F.lit(1.0)).alias("level"),
    )


def predict(hours: DataFrame, profile: DataFrame) -> DataFrame:
    """Add forecast_count to rows with an hour_start, by broadcast joining the 168-row profile."""
    joined = hours.join(
        F.broadcast(profile), hour_of_week("hour_start") == F.col("hour_of_week")
    )
    forecast = F.col("typical_count") * F.col("level")
    return joined.select(*hours.columns, forecast.alias("forecast_count"))


def forecast_week(
    records: DataFrame, start: datetime, folder: str, training_weeks: int = 3
) -> DataFrame:
    """Return a week of (hour_start, forecast_count) from ``start``.

    Saves the fitted profile to ``folder``.
    """
    history = hourly_series(
        records, start - training_weeks * WEEK, training_weeks * WEEK
    )
    profile = save_parquet(fit_weekly_profile(materialize(history), start), folder)
    return predict(generate_hours(records.sparkSession, start, WEEK), profile)


def mean_absolute_errors(predictions: DataFrame) -> dict[str, float]:
    errors = [
        F.avg(F.abs(F.col(f"{method}_count") - F.col("actual_count"))).alias(method)
        for method in ("forecast", "last_week")
    ]
    return predictions.select(errors).first().asDict()


def backtest_week(
    records: DataFrame, start: datetime, folder: str, training_weeks: int = 3
) -> DataFrame:
    """Return the forecast for the week from ``start``, with actuals and a previous-week baseline.

    Saves the profile and the mean absolute errors of the forecast and the baseline to ``folder``.
    """
    training_start = start - training_weeks * WEEK
    series = materialize(
        hourly_series(records, training_start, (training_weeks + 1) * WEEK)
    )
    history = series.filter(F.col("hour_start") < start)
    profile = save_parquet(fit_weekly_profile(history, start), folder)

    baseline = history.select(
        shift_time("hour_start", WEEK).alias("hour_start"),
        F.col("connection_count").alias("last_week_count"),
    )
    actuals = series.filter(F.col("hour_start") >= start).toDF(
        "hour_start", "actual_count"
    )
    predictions = predict(actuals.join(baseline, "hour_start"), profile)

    errors = mean_absolute_errors(predictions)
    log.info("mean absolute errors: %s", errors)
    FileStore(records.sparkSession).write_text(
        f"{folder}/{ERROR_METRICS_FILE}", json.dumps(errors)
    )
    return predictions


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    start: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Backtest the forecast on one archived week, training on the preceding three."""
    folder = model_dir or scratch_path(spark, "weekly_profile")
    return backtest_week(archive_records(spark, data_dir), start, folder)
