"""User agent reports: client software usage and IP addresses that share a device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.agents import extract_platform, extract_product_and_version
from logtally.functions.times import utc_date
from logtally.operators.components import connected_components
from logtally.operators.counts import count_by, sum_by, with_share
from logtally.operators.frames import filter_not_null
from logtally.operators.ordering import top_n
from logtally.sources.archive import archive_records, archive_rows
from logtally.workspace import materialize


def platform_shares(records: DataFrame) -> DataFrame:
    """Compute daily connection counts and shares by platform, product and major version.

    Records are pre-aggregated by user agent, so the regexes run once per distinct string and day.
    """
    timestamped = filter_not_null(records, "event_time")
    agent_counts = count_by(
        timestamped, utc_date("event_time").alias("event_date"), "browser"
    )
    product, major_version = extract_product_and_version(F.col("browser"))
    counts = sum_by(
        agent_counts,
        "event_date",
        extract_platform(F.col("browser")).alias("platform"),
        product.alias("product"),
        major_version.alias("major_version"),
    )
    return with_share(counts, counts, "event_date", "day_share")


def rare_agents(rows: DataFrame, max_ips: int) -> DataFrame:
    """Return (browser, ips) for each user agent seen with 2 to ``max_ips`` IPs, ips sorted ascending.

    One IP over the limit is enough to exclude an agent as common, so no task has to collect
    all the IPs of a popular one.
    """
    agent_ip_pairs = (
        filter_not_null(rows, "ip", "browser").select("browser", "ip").distinct()
    )
    capped_pairs = top_n(
        agent_ip_pairs, ["browser"], [F.asc("ip")], max_ips + 1, "position"
    )
    agents = capped_pairs.groupBy("browser").agg(
        F.sort_array(F.collect_list("ip")).alias("ips")
    )
    return agents.filter(F.size("ips").between(2, max_ips))


def link_addresses(rows: DataFrame, max_ips: int = 10) -> DataFrame:
    """Group IPs into connected components linked by shared rare user agents.

    Returns each linked IP with its group's minimum IP, IP count and user agent count.
    """
    # Link each of an agent's IPs to its first IP to connect them without generating all pairs.
    edges = materialize(
        rare_agents(rows, max_ips).select(
            F.get("ips", 0).alias("a"), F.explode("ips").alias("b")
        )
    )
    # Each agent has exactly one self-loop, on its first IP, so counting self-loops counts agents.
    agent_counts = edges.groupBy(F.col("b").alias("node")).agg(
        F.count_if(F.col("a") == F.col("b")).alias("agents")
    )
    members = connected_components(edges).withColumnRenamed("component", "group_ip")
    group_stats = materialize(
        members.join(agent_counts, "node")
        .groupBy("group_ip")
        .agg(F.count("*").alias("group_size"), F.sum("agents").alias("group_agents"))
    )
    return members.join(group_stats, "group_ip").select(
        F.col("node").alias("ip"), "group_ip", "group_size", "group_agents"
    )


def agent_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's daily traffic share by user agent platform, product and version."""
    return platform_shares(archive_records(spark, data_dir))


def linked_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group archived IPs linked by rare user agents to find roaming devices and distributed bots."""
    return link_addresses(archive_rows(spark, data_dir))
