"""Analyst labels that classify IP addresses as bots or non-bots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.frames import filter_not_null


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label per IP as (ip, verdict). Ties resolve to 'bot'."""
    latest = F.max(F.struct("reviewed_at", "is_bot"))
    return (
        filter_not_null(labels, "is_bot")
        .groupBy("ip")
        .agg(latest["is_bot"].alias("verdict"))
    )
