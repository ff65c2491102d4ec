"""Topic health checks: missing offsets, duplicate messages, unparseable fields and late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
)
from logtally.operators.counts import sum_where
from logtally.operators.frames import filter_not_null
from logtally.operators.ordering import (
    running_max,
    with_previous_row,
    with_running_aggregates,
)
from logtally.operators.quantiles import WIDE_VALUE_DIGITS, exact_quantiles
from logtally.sources.records import union_feeds, parse_csv, parse_json
from logtally.sources.tables import read_messages, read_table
from logtally.workspace import materialize

CANDIDATE_DELAYS = (timedelta(0), MINUTE, 5 * MINUTE, HOUR, DAY)

# Sort each topic partition in blocks of 2**18 offsets so that its size does not limit parallelism.
_OFFSET_BLOCK_BITS = 18


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Find the offset gaps between consecutive messages in each feed and partition."""
    keys = ["feed", "msg_partition"]
    lagged = with_previous_row(
        messages.select(*keys, "msg_offset", "broker_time"),
        keys,
        "msg_offset",
        F.shiftright("msg_offset", _OFFSET_BLOCK_BITS),
    )
    previous_offset = F.col("previous.msg_offset")
    current_offset = F.col("msg_offset")
    return lagged.filter(current_offset - previous_offset > 1).select(
        *keys,
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        F.col("previous.broker_time").alias("time_before"),
        F.col("broker_time").alias("time_after"),
    )


def resends_per_day(messages: DataFrame) -> DataFrame:
    """Compute duplicate payload counts and the longest resend span by feed and first arrival date.

    Shows how much duplicates inflate the counts and how long a stream must retain state to
    deduplicate them. Payloads are compared by SHA-256 digest to reduce shuffle size.
    """
    digest = F.unhex(F.sha2("payload", 256))
    payload_stats = (
        messages.filter(F.octet_length("payload") > 0)
        .groupBy("feed", digest)
        .agg(
            F.count("*").alias("copies"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
    )
    is_resent = F.col("copies") > 1
    span_seconds = F.when(
        is_resent, micros_between("first", "last") / to_micros(SECOND)
    )
    return payload_stats.groupBy("feed", utc_date("first").alias("arrival_date")).agg(
        F.count("*").alias("payload_count"),
        F.count_if(is_resent).alias("resent_payloads"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
        F.max(span_seconds).alias("longest_span_seconds"),
    )


def hourly_health(records: DataFrame) -> DataFrame:
    """Compute volume, null counts and exact delay quantiles (seconds) by feed and arrival hour."""
    keys = ["feed", "hour_start"]
    delay_histogram = materialize(
        records.groupBy(
            "feed",
            floor_time("broker_time", HOUR).alias("hour_start"),
            micros_between("event_time", "broker_time").alias("value"),
        ).agg(
            F.count("*").alias("weight"),
            F.count_if(F.isnull("ip")).alias("no_ip"),
            F.count_if(F.isnull("browser")).alias("no_agent"),
        )
    )
    delay_seconds = F.col("value") / to_micros(SECOND)
    hourly_counts = delay_histogram.groupBy(*keys).agg(
        F.sum("weight").alias("message_count"),
        sum_where(F.isnull("value"), "weight").alias("no_time_count"),
        F.sum("no_ip").alias("no_ip_count"),
        F.sum("no_agent").alias("no_agent_count"),
    )
    permilles = {"median_delay": 500, "p95_delay": 950, "max_delay": 1000}
    quantiles = exact_quantiles(
        filter_not_null(delay_histogram, "value"),
        keys,
        list(permilles.values()),
        WIDE_VALUE_DIGITS,
    )
    pivoted_quantiles = quantiles.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("permille") == permille, delay_seconds)).alias(name)
            for name, permille in permilles.items()
        )
    )
    return hourly_counts.join(pivoted_quantiles, keys, "left")


def losses_per_delay(
    records: DataFrame, delays: Sequence[timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the messages that one-minute windows would drop at worst under each watermark delay.

    A message is dropped if its window ends at least ``delay`` before the maximum event time of the
    messages that reached the broker before it.
    """
    arrivals = (
        filter_not_null(records, "event_time")
        .groupBy("broker_time", floor_time("event_time", MINUTE).alias("minute"))
        .agg(F.count("*").alias("messages"), F.max("event_time").alias("latest"))
    )
    # Break ties on broker time by minute. The running max then includes only those tied messages
    # whose event time precedes the end of the row's window, so they cannot make it late.
    with_max_event_time = with_running_aggregates(
        arrivals,
        [F.asc("broker_time"), F.asc("minute")],
        {"horizon": running_max(F.col("latest"))},
    )
    lateness = micros_between(shift_time("minute", MINUTE), "horizon")
    late_cols = {delay: f"late_{index}" for index, delay in enumerate(delays)}
    minute_counts = with_max_event_time.groupBy("minute").agg(
        F.sum("messages").alias("messages"),
        *(
            sum_where(lateness >= to_micros(d), "messages").alias(late_cols[d])
            for d in late_cols
        ),
    )

    def summarize_delay(delay: timedelta) -> Column:
        return F.struct(
            F.lit(delay // SECOND).alias("delay_seconds"),
            F.coalesce(F.sum("messages"), F.lit(0)).alias("message_count"),
            F.coalesce(F.sum(late_cols[delay]), F.lit(0)).alias("late_count"),
            F.count_if(F.col(late_cols[delay]) > 0).alias("affected_minutes"),
        )

    summaries = minute_counts.agg(
        F.array(*map(summarize_delay, late_cols)).alias("outcomes")
    )
    return summaries.select(F.inline("outcomes")).withColumn(
        "late_share", F.try_divide("late_count", "message_count")
    )


def _read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    topics = (
        read_table(spark, data_dir, name) for name in ("csv_messages", "json_messages")
    )
    return union_feeds(*topics)


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in both topics, which a consumer tolerating data loss silently skips."""
    return missing_offsets(_read_all_messages(spark, data_dir))


def resent_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily duplicate payload counts for each topic."""
    return resends_per_day(_read_all_messages(spark, data_dir))


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, unparseable field counts and delivery delay for each topic."""
    csv_records = parse_csv(read_messages(spark, data_dir, "csv_messages"))
    json_records = parse_json(read_messages(spark, data_dir, "json_messages"))
    return hourly_health(union_feeds(csv_records, json_records))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report worst-case data loss in the CSV minute counts per delay, for tuning the watermark."""
    return losses_per_delay(parse_csv(read_messages(spark, data_dir, "csv_messages")))
