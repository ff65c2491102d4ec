"""Unsupervised outlier scoring per IP and day.

For each feature, an IP-day's surprisal is the negative log of its upper-tail probability: the
fraction of IP-days with at least that value. The score is the sum of the surprisals. This follows
Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions"
(2022), with upper tails only and on histograms, so the model has a fixed size and needs no sort.
"""

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import utc_date
from logtally.operators.activity import (
    agent_usage,
    filter_attributable,
    minute_activity,
    activity_pattern_stats,
)
from logtally.sources.archive import archive_records
from logtally.workspace import materialize

FEATURES = [
    "connection_count",
    "peak_minute_count",
    "active_minutes",
    "clock_hours",
    "steady_minutes",
    "agent_count",
]

_BINS_PER_DOUBLING = 4

SurprisalTable = dict[str, list[float]]


def daily_features(records: DataFrame) -> DataFrame:
    """Build one feature row per IP and active day."""
    group_keys = ["ip", "event_date"]
    minute_counts = materialize(minute_activity(records)).withColumn(
        "event_date", utc_date("minute")
    )
    volume = minute_counts.groupBy(*group_keys).agg(
        F.sum("connection_count").alias("connection_count"),
        F.max("connection_count").alias("peak_minute_count"),
        F.count("*").alias("active_minutes"),
    )
    dated = filter_attributable(records).withColumn(
        "event_date", utc_date("event_time")
    )
    features = volume.join(
        activity_pattern_stats(minute_counts, group_keys), group_keys
    ).join(agent_usage(dated, group_keys), group_keys)
    return features.select(*group_keys, *FEATURES)


def _bin_index(feature: str) -> Column:
    return F.floor(F.log2(F.col(feature) + 1) * _BINS_PER_DOUBLING).cast("int")


def fit_surprisals(features: DataFrame) -> SurprisalTable:
    """Compute the surprisal of each bin for each feature. A 64-bit count has at most 253 bins."""
    binned = features.select(
        [_bin_index(feature).alias(feature) for feature in FEATURES]
    )
    bin_counts = (
        binned.unpivot([], None, "trait", "bin").groupBy("trait", "bin").count()
    )
    histograms: dict[str, Counter] = defaultdict(Counter)
    for feature, bin_index, count in bin_counts.collect():
        histograms[feature][bin_index] = count
    return {feature: _tail_surprisals(histograms[feature]) for feature in FEATURES}


def _tail_surprisals(histogram: Counter) -> list[float]:
    tail_count = total = histogram.total()
    surprisals = [0.0]
    for bin_index in range(max(histogram, default=0)):
        tail_count -= histogram[bin_index]
        surprisals.append(math.log(total / tail_count))
    return surprisals


def score_outliers(features: DataFrame, surprisals: SurprisalTable) -> DataFrame:
    """Add outlier_score and main_trait, the feature that contributes most to the score."""
    feature_scores = {
        feature: F.get(
            F.lit(by_bin), F.least(_bin_index(feature), F.lit(len(by_bin) - 1))
        )
        for feature, by_bin in surprisals.items()
    }
    max_score = F.greatest(*feature_scores.values())
    top_feature = F.coalesce(
        *(
            F.when(score == max_score, feature)
            for feature, score in feature_scores.items()
        )
    )
    return features.withColumns(
        {
            "outlier_score": sum(feature_scores.values()),
            "main_trait": F.when(max_score > 0, top_feature),
        }
    )


def score_address_days(records: DataFrame) -> DataFrame:
    """Return each IP-day's features and its outlier score relative to all IP-days."""
    features = materialize(daily_features(records))
    return score_outliers(features, fit_surprisals(features))


def unusual_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every IP-day in the archive to detect unlabelled abuse."""
    return score_address_days(archive_records(spark, data_dir))
