"""Per-client activity reports: sessions, inter-arrival times and bursts.

These reports depend on the order of each IP's connections, and a single gateway may account for a
third of all rows. To handle this skew, each report sorts rows only within short time buckets and
combines the buckets using one or two summary rows from each.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    MINUTES_PER_DAY,
    SECOND,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
    window_index,
)
from logtally.operators.activity import (
    address_activity,
    agent_usage,
    filter_attributable,
)
from logtally.operators.counts import count_by, sum_by
from logtally.operators.frames import estimate_partition_count
from logtally.operators.ordering import with_previous_row
from logtally.operators.quantiles import exact_quantiles
from logtally.sources.archive import archive_records

# An IP has at most eight million distinct timestamps per block and four million blocks per year,
# so both the within-block and cross-block sorts stay bounded during a traffic spike.
_SORT_BLOCK_DURATION = 8 * SECOND
_CHUNK_KEYS = ("ip", "hour", "source")


def sessionize(records: DataFrame, session_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return one row per session of an IP and user agent, splitting on gaps over ``session_gap``.

    Connections in a time bucket of that length always belong to the same session, so they are
    pre-aggregated. The sort then handles one row per bucket, regardless of client volume.
    """
    client_keys = ["ip", "browser"]
    buckets = (
        filter_attributable(records)
        .groupBy(*client_keys, window_index("event_time", session_gap).alias("slot"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("connection_count"),
        )
    )
    client_window = Window.partitionBy(*client_keys).orderBy("slot")
    gap_micros = micros_between(F.lag("last").over(client_window), "first")
    with_start_flag = buckets.withColumn(
        "opens", gap_micros.isNull() | (gap_micros > to_micros(session_gap))
    )
    with_session_no = with_start_flag.withColumn(
        "session_no", F.count_if("opens").over(client_window)
    )
    return with_session_no.groupBy(*client_keys, "session_no").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("connection_count").alias("connection_count"),
    )


def concurrent_visits(sessions: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent sessions per minute and the first minute at that peak.

    Each session emits +1 at its first minute and -1 after its last, instead of being exploded into
    one row per minute. Sessions are split at midnight, so each day has an independent running sum.
    """
    start_minute, end_minute = (
        window_index(bound, MINUTE) for bound in ("session_start", "session_end")
    )
    days = F.sequence(
        window_index("session_start", DAY), window_index("session_end", DAY)
    )
    day_start = F.col("day") * MINUTES_PER_DAY
    start_event = _weighted_value(F.greatest(start_minute, day_start), 1)
    end_event = _weighted_value(
        F.least(end_minute + 1, day_start + MINUTES_PER_DAY), -1
    )
    deltas = (
        sessions.withColumn("day", F.explode(days))
        .select(
            "day", F.inline(F.array(start_event, end_event)).alias("minute", "change")
        )
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("begun"),
        )
    )
    active_sessions = F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
    peak_minute = F.min(F.struct(-F.col("under_way"), "minute"))["minute"]
    return (
        deltas.withColumn("under_way", active_sessions)
        .groupBy("day")
        .agg(
            F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
            F.sum("begun").alias("visit_count"),
            F.max("under_way").alias("peak_visits"),
            F.timestamp_micros(peak_minute * to_micros(MINUTE)).alias("peak_minute"),
        )
        .drop("day")
    )


def median_gaps(timestamp_counts: DataFrame) -> DataFrame:
    """Compute each IP's lower median inter-arrival gap in seconds from its counts per event_time.

    An IP's gaps sum to its lifetime, so there are at most sqrt(2 * lifetime in microseconds)
    distinct values: eight million for a year. This bounds the histogram read by a single task.
    """
    block_id = window_index("event_time", _SORT_BLOCK_DURATION)
    gap_micros = micros_between("previous.event_time", "event_time")
    # A timestamp with n connections contributes the preceding gap and n - 1 zero-length gaps.
    gaps = with_previous_row(timestamp_counts, ["ip"], "event_time", block_id).select(
        "ip",
        F.inline(
            F.array(
                _weighted_value(gap_micros, 1),
                _weighted_value(0, F.col("connection_count") - 1),
            )
        ),
    )
    samples = gaps.filter(F.isnotnull("value") & (F.col("weight") > 0))
    medians = exact_quantiles(samples, ["ip"], [500])
    return medians.select(
        "ip", (F.col("value") / to_micros(SECOND)).alias("median_gap_seconds")
    )


def _weighted_value(value: Column | int, weight: Column | int) -> Column:
    return F.struct(F.lit(value).alias("value"), F.lit(weight).alias("weight"))


def _count_timestamps_by_chunk(records: DataFrame, num_partitions: int) -> DataFrame:
    """Count records per event_time and chunk, where a chunk is one (ip, hour, input partition).

    Few rows share a timestamp, so map-side aggregation would hold nearly a whole input partition
    in memory. A spike at a single timestamp is still spread over one chunk per input partition.
    """
    hour = window_index("event_time", HOUR)
    partition_id = F.spark_partition_id()
    chunked = records.select(
        "ip", "event_time", hour.alias("hour"), partition_id.alias("source")
    )
    return count_by(
        chunked.repartition(num_partitions, *_CHUNK_KEYS), *_CHUNK_KEYS, "event_time"
    )


def profile_addresses(records: DataFrame) -> DataFrame:
    """Compute each IP's volume, lifetime, peak rate, main user agent and median inter-arrival gap."""
    valid_records = filter_attributable(records)
    num_partitions = estimate_partition_count(records)
    partial_counts = _count_timestamps_by_chunk(
        valid_records, num_partitions
    ).repartition(num_partitions, "ip", "event_time")
    timestamp_counts = sum_by(partial_counts, "ip", "event_time")
    return (
        address_activity(timestamp_counts, "event_time")
        .drop("active_minutes")
        .join(agent_usage(valid_records), "ip")
        .join(median_gaps(timestamp_counts), "ip", "left")
    )


def find_breaches(
    records: DataFrame, limit: int = 30, span: timedelta = MINUTE
) -> DataFrame:
    """Summarize, per IP and day, the connections that exceed ``limit`` in a sliding ``span`` window.

    A connection increments its IP's load on arrival and decrements it one ``span`` later. This
    running sum is first computed over the totals of short time blocks. Only blocks that could
    exceed the limit are then sorted by timestamp, each independently. The partition count scales
    with the record count, which keeps per-task memory bounded.
    """
    num_partitions = estimate_partition_count(records)
    count = F.col("connection_count")
    delta = F.col("change")
    arrival = _weighted_value(F.col("event_time"), count)
    expiry = _weighted_value(shift_time("event_time", span), -count)
    deltas = (
        _count_timestamps_by_chunk(filter_attributable(records), num_partitions)
        .select(
            *_CHUNK_KEYS,
            F.inline(F.array(arrival, expiry)).alias("event_time", "change")
        )
        .withColumn("block", window_index("event_time", _SORT_BLOCK_DURATION))
    )
    block_start_load = F.sum("net").over(
        Window.partitionBy("ip").orderBy("block")
    ) - F.col("net")
    candidate_blocks = (
        deltas.groupBy(*_CHUNK_KEYS, "block")
        .agg(
            F.sum(delta).alias("net"), F.sum(F.when(delta > 0, delta)).alias("arrived")
        )
        .repartition(num_partitions, "ip")
        .groupBy("ip", "block")
        .agg(F.sum("net").alias("net"), F.sum("arrived").alias("arrived"))
        .withColumn("carried", block_start_load)
        .filter(F.col("carried") + F.col("arrived") > limit)
        .repartition(num_partitions, "ip", "block")
    )
    block_running_sum = F.sum(delta).over(
        Window.partitionBy("ip", "block").orderBy("event_time")
    )
    with_load = (
        deltas.repartition(num_partitions, "ip", "block")
        .join(candidate_blocks.hint("shuffle_hash"), ["ip", "block"])
        .withColumn("load", F.col("carried") + block_running_sum)
    )
    breaches = with_load.filter((delta > 0) & (F.col("load") > limit))
    return breaches.groupBy("ip", utc_date("event_time").alias("event_date")).agg(
        F.sum(delta).alias("breach_count"),
        F.min("event_time").alias("first_breach"),
        F.max("event_time").alias("last_breach"),
        F.max("load").alias("peak_load"),
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the archive by IP and user agent with a 30-minute inactivity timeout."""
    return sessionize(archive_records(spark, data_dir))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent sessions per archived day, for sizing connection pools."""
    return concurrent_visits(sessionize(archive_records(spark, data_dir)))


def ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every archived IP to help identify traffic sources."""
    return profile_addresses(archive_records(spark, data_dir))


def rate_limit_breaches(
    spark: SparkSession, data_dir: str, limit: int = 30
) -> DataFrame:
    """Report which IPs would breach a 60-second rate limit (default 30 connections) and by how much."""
    return find_breaches(archive_records(spark, data_dir), limit)
