"""Traffic per IPv4 network. Records are pre-aggregated by IP so each address is parsed once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.addresses import (
    ADDRESS_BITS,
    ipv4_to_long,
    format_cidr,
    network_address,
)
from logtally.operators.counts import count_by, sum_by
from logtally.operators.frames import filter_not_null, with_columns_once
from logtally.sources.archive import archive_rows
from logtally.workspace import materialize

_PREFIX_CLAIMS_TYPE = (
    "array<struct<prefix_length:int, start:long, connection_count:long, claimed:long>>"
)


def _address_counts(rows: DataFrame) -> DataFrame:
    return with_columns_once(
        count_by(rows, "ip"), {"address": ipv4_to_long(F.col("ip"))}
    )


def _explode_prefix_lengths(
    ip_counts: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Return one row per address and prefix length, or one null-length row for a non-IPv4 value."""
    lengths = F.when(F.isnotnull("address"), F.lit(list(prefix_lengths)))
    return ip_counts.withColumn("prefix_length", F.explode_outer(lengths)).withColumn(
        "start", network_address(F.col("address"), F.col("prefix_length"))
    )


def roll_up_networks(
    rows: DataFrame, prefix_lengths: Sequence[int] = (24, 16, 8, 0)
) -> DataFrame:
    """Count connections and distinct IPs per network, grouping non-IPv4 values under 'other'."""
    networks = (
        _explode_prefix_lengths(_address_counts(rows), prefix_lengths)
        .groupBy("prefix_length", "start")
        .agg(
            F.sum("connection_count").alias("connection_count"),
            F.count("ip").alias("ip_count"),
        )
    )
    label = F.when(F.isnull("start"), "other").otherwise(
        format_cidr(F.col("start"), F.col("prefix_length"))
    )
    return networks.select(
        label.alias("network"), "prefix_length", "connection_count", "ip_count"
    )


def heavy_networks(rows: DataFrame, threshold_divisor: int = 100) -> DataFrame:
    """Find hierarchical heavy hitters among IPv4 networks of every prefix length.

    Networks are evaluated longest prefix first. A network is a heavy hitter if its residual count,
    which excludes connections attributed to heavy-hitter subnets, is at least
    ``1 / threshold_divisor`` of the total. Only networks whose full count meets that threshold are
    evaluated, which leaves at most ``threshold_divisor`` candidates for each of the 33 lengths.
    """
    ip_counts = materialize(
        filter_not_null(_address_counts(rows), "address").drop("ip")
    )
    total = ip_counts.select(F.sum("connection_count")).first()[0] or 0
    networks = sum_by(
        _explode_prefix_lengths(ip_counts, range(ADDRESS_BITS + 1)),
        "prefix_length",
        "start",
    )
    sorted_networks = F.sort_array(
        F.collect_list(F.struct(*networks.columns)), asc=False
    )
    eligible_networks = networks.filter(
        F.col("connection_count") * threshold_divisor >= total
    )
    candidates = eligible_networks.agg(sorted_networks.alias("narrowest_first"))

    def append_if_heavy_hitter(acc: Column, network: Column) -> Column:
        length = network["prefix_length"]
        start = network["start"]
        subnets = F.filter(
            acc, lambda other: network_address(other["start"], length) == start
        )
        residual_count = F.aggregate(
            subnets,
            network["connection_count"],
            lambda count, subnet: count - subnet["claimed"],
        )
        appended = F.array_append(acc, network.withField("claimed", residual_count))
        return F.when(residual_count * threshold_divisor >= total, appended).otherwise(
            acc
        )

    heavy_hitters = F.aggregate(
        "narrowest_first", F.array().cast(_PREFIX_CLAIMS_TYPE), append_if_heavy_hitter
    )
    return candidates.select(F.inline(heavy_hitters)).select(
        format_cidr(F.col("start"), F.col("prefix_length")).alias("network"),
        "prefix_length",
        F.col("claimed").alias("claimed_count"),
        "connection_count",
    )


def subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived connections per /24, /16 and /8 network, and overall."""
    return roll_up_networks(archive_rows(spark, data_dir))


def heavy_network_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific networks that each carry at least 1% of archived IPv4 traffic."""
    return heavy_networks(archive_rows(spark, data_dir))
