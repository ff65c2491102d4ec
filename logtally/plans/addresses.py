"""Traffic reports by IP address: rankings, daily reach, weekly movers and retention cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.times import start_of_week, utc_date
from logtally.operators.activity import filter_attributable
from logtally.operators.counts import count_by, sum_where, with_share
from logtally.operators.frames import filter_not_null
from logtally.operators.ordering import running_sum, top_n, with_running_aggregates
from logtally.sources.archive import archive_records, archive_rows
from logtally.workspace import materialize


def rank_addresses(rows: DataFrame) -> DataFrame:
    """Rank all IPs by descending connection count and add their cumulative share of traffic."""
    counts = materialize(count_by(rows, "ip"))
    ranked = with_running_aggregates(
        counts,
        [F.desc("connection_count"), F.asc_nulls_first("ip")],
        {
            "ip_position": running_sum(F.lit(1)),
            "cumulative_count": running_sum(F.col("connection_count")),
        },
    )
    total = counts.select(F.sum("connection_count")).scalar()
    return ranked.withColumn("cumulative_share", F.col("cumulative_count") / total)


def busiest_per_day(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's busiest IPs. Records with a null ip only count toward the daily total."""
    timestamped = filter_not_null(records, "event_time")
    counts = count_by(timestamped, utc_date("event_time").alias("event_date"), "ip")
    # Rank the null IP last instead of filtering it out first, so the ranking and the totals
    # reuse the same shuffle and the archive is scanned once.
    order_by = [F.isnull("ip"), F.desc("connection_count"), F.asc("ip")]
    top_ips = filter_not_null(
        top_n(counts, ["event_date"], order_by, limit, "ip_position"), "ip"
    )
    return with_share(top_ips, counts, "event_date", "day_share").select(
        "event_date", "ip_position", "ip", "connection_count", "day_share"
    )


def daily_reach(records: DataFrame) -> DataFrame:
    """Compute exact daily distinct IP counts: active, new, retained and active within 7 days.

    An active day counts an IP for seven days or until its next active day. These intervals never
    overlap, so the rolling distinct count is a simple sum that avoids copying every row seven times.
    """
    ip_days = (
        filter_attributable(records)
        .select("ip", utc_date("event_time").alias("day"))
        .distinct()
    )
    ip_window = Window.partitionBy("ip").orderBy("day")
    days_since_previous = F.datediff("day", F.lag("day").over(ip_window))
    days_until_next = F.datediff(F.lead("day").over(ip_window), "day")
    intervals = ip_days.select(
        "day",
        days_since_previous.isNull().alias("is_new"),
        (days_since_previous == 1).alias("is_retained"),
        F.least(days_until_next, F.lit(7)).alias("span"),
    )
    interval_counts = intervals.groupBy(*intervals.columns).agg(
        F.count("*").alias("ips")
    )
    exploded = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    is_active_day = F.col("age") == 0
    daily_counts = exploded.groupBy(F.date_add("day", "age").alias("event_date")).agg(
        sum_where(is_active_day, "ips").alias("active_ips"),
        sum_where(is_active_day & F.col("is_new"), "ips").alias("new_ips"),
        sum_where(is_active_day & F.col("is_retained"), "ips").alias("retained_ips"),
        F.sum("ips").alias("active_ips_7d"),
    )
    return daily_counts.filter(F.col("active_ips") > 0)


def weekly_movers(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest per-IP increases and decreases between consecutive weeks with traffic."""
    counts = count_by(
        filter_attributable(records),
        start_of_week(utc_date("event_time")).alias("week"),
        "ip",
    )
    comparison_weeks = F.array("week", F.date_add("week", 7))
    exploded = counts.withColumn("week_start", F.explode(comparison_weeks))
    is_current = F.col("week") == F.col("week_start")
    week_over_week = materialize(
        exploded.groupBy("week_start", "ip").agg(
            sum_where(~is_current).alias("previous_count"),
            sum_where(is_current).alias("connection_count"),
        )
    )
    weeks = week_over_week.groupBy("week_start").agg(
        ((F.max("previous_count") > 0) & (F.max("connection_count") > 0)).alias(
            "is_comparable"
        )
    )
    delta = F.col("connection_count") - F.col("previous_count")
    changed_counts = week_over_week.filter(delta != 0).withColumns(
        {"count_change": delta, "direction": F.when(delta > 0, "up").otherwise("down")}
    )
    order_by = [F.abs("count_change").desc(), F.asc("ip")]
    top_movers = top_n(
        changed_counts, ["week_start", "direction"], order_by, limit, "ip_position"
    )
    return top_movers.join(weeks.filter("is_comparable"), "week_start", "semi").select(
        "week_start",
        "direction",
        "ip_position",
        "ip",
        "previous_count",
        "connection_count",
        "count_change",
    )


def weekly_cohorts(records: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of IPs, grouped by the week they were first seen."""
    week = start_of_week(utc_date("event_time")).alias("week")
    ip_weeks = filter_attributable(records).select("ip", week).distinct()
    with_cohort = ip_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("ip"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_counts = with_cohort.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("ip_count")
    )
    cohort_size = F.max("ip_count").over(Window.partitionBy("cohort_week"))
    return cohort_counts.withColumn("retained_share", F.col("ip_count") / cohort_size)


def ip_traffic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archived IPs by connection count to show traffic concentration."""
    return rank_addresses(archive_rows(spark, data_dir))


def top_ips_per_day(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Report each archived day's busiest IPs (10 by default) and their share of daily traffic."""
    return busiest_per_day(archive_records(spark, data_dir), limit)


def daily_active_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct IPs per archived day: active, new, retained day over day, and 7-day active."""
    return daily_reach(archive_records(spark, data_dir))


def weekly_ip_movers(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Report the IPs whose traffic rose or fell most week over week (20 of each by default)."""
    return weekly_movers(archive_records(spark, data_dir), limit)


def weekly_ip_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for each archived week's cohort of new IPs."""
    return weekly_cohorts(archive_records(spark, data_dir))
