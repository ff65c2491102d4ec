"""Definitions of the three connection metrics, shared by every job that reads or writes them."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.times import DAY, MINUTE


@dataclass(frozen=True)
class Metric:
    """A connection count per tumbling window of ``length``, optionally grouped by ``key``."""

    name: str
    folder: str
    key: str | None
    time_member: str
    length: timedelta

    @property
    def keys(self) -> list[str]:
        return [self.key] if self.key else []

    @property
    def dimension(self) -> Column:
        """The key column aliased to ``dimension``, so that several metrics can share one table."""
        return (F.col(self.key) if self.key else F.lit(None).cast("string")).alias(
            "dimension"
        )


BY_IP = Metric("ip", "connections_by_ip", "ip", "window_start", MINUTE)
BY_AGENT = Metric("agent", "connections_by_agent", "browser", "window_start", MINUTE)
BY_DAY = Metric("day", "connections_by_day", None, "date", DAY)
METRICS = (BY_IP, BY_AGENT, BY_DAY)
