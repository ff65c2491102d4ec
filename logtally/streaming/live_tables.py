"""Incrementally updated streaming tables that include late records. Each is a ``TableOutput``.

Batches are pre-aggregated before any join, so a hot IP contributes one row and causes no skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtally.files import FileStore
from logtally.functions.sketches import distinct_sketch
from logtally.functions.times import HOUR, MINUTE, floor_time
from logtally.operators.activity import filter_attributable
from logtally.operators.counts import count_by
from logtally.operators.frames import filter_not_null
from logtally.operators.ordering import top_n
from logtally.sinks.folders import save_parquet
from logtally.sinks.versioned import (
    Rollup,
    TimePartitioning,
    VersionedTable,
    by_day,
    sum_rollup,
)
from logtally.sources.archive import archive_rows
from logtally.sources.labels import get_latest_labels
from logtally.sources.records import union_feeds, parse_csv, parse_json
from logtally.sources.tables import read_table
from logtally.sources.topics import stream_both_tables, stream_table
from logtally.streaming.outputs import TableOutput
from logtally.streaming.supervisor import run_available_now
from logtally.workspace import Workspace, materialize, scratch_path

_FIVE_MINUTES = 5 * MINUTE


class NewAddressRegistry(TableOutput):
    """Tracks IPs in the CSV topic that were not in ``archive`` when the job first started.

    The known IPs are written once, next to the registry. Each batch is first aggregated by IP and
    materialized so that Spark knows its size. Unless it is large, Spark broadcasts it to avoid
    shuffling the known IPs.
    """

    def __init__(self, messages: DataFrame, folder: str, archive: DataFrame):
        records = filter_attributable(parse_csv(messages)).select(
            "ip",
            F.col("event_time").alias("first_seen"),
            F.col("event_time").alias("last_seen"),
            F.col("broker_time").alias("first_arrival"),
            F.lit(1).alias("connection_count"),
        )
        rollup = Rollup(
            ["ip"],
            {
                "first_seen": "min(first_seen)",
                "last_seen": "max(last_seen)",
                "first_arrival": "min(first_arrival)",
                "connection_count": "sum(connection_count)",
            },
        )
        super().__init__(records, folder, rollup, rollup, partition_by=None)
        known_ips_folder = f"{self.folder}_known"
        if not FileStore(self.spark).exists(known_ips_folder):
            save_parquet(
                filter_not_null(archive, "ip").select("ip").distinct(), known_ips_folder
            )
        self._known = self.spark.read.schema("ip string").parquet(known_ips_folder)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with Workspace(batch.sparkSession) as workspace:
            ip_stats = workspace.keep(self.summarise(batch))
            matched_ips = self._known.join(ip_stats, "ip", "semi")
            self.table.add(
                ip_stats.join(matched_ips, "ip", "anti"), self.change(batch_id)
            )


def bot_traffic_output(
    messages: DataFrame, folder: str, labels: DataFrame
) -> TableOutput:
    """Build an output of the JSON topic's five-minute 'bot', 'human' and 'unknown' traffic counts.

    IPs are classified using a snapshot of ``labels`` taken when the job starts.
    """
    latest_labels = materialize(get_latest_labels(labels))
    records = filter_not_null(parse_json(messages), "event_time").select(
        floor_time("event_time", _FIVE_MINUTES).alias("window_start"), "ip"
    )
    is_bot = F.col("verdict")
    traffic_class = F.when(is_bot, "bot").when(~is_bot, "human").otherwise("unknown")
    rollup = sum_rollup("window_start", "traffic_class")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        labeled_counts = count_by(batch, "window_start", "ip").join(
            latest_labels, "ip", "left"
        )
        return rollup(labeled_counts.withColumn("traffic_class", traffic_class))

    return TableOutput(records, folder, aggregate_batch, rollup, by_day("window_start"))


def cross_feed_output(
    csv_messages: DataFrame,
    json_messages: DataFrame,
    folder: str,
    partitioning: TimePartitioning = by_day,
) -> TableOutput:
    """Build an output of each IP's message count and presence in each topic per five-minute window.

    The topics are unioned and aggregated rather than joined, so neither stream waits for the other.
    """
    records = filter_attributable(
        union_feeds(parse_csv(csv_messages), parse_json(json_messages))
    )
    feed_indicators = records.select(
        floor_time("event_time", _FIVE_MINUTES).alias("window_start"),
        "ip",
        (F.col("feed") == "csv").cast("long").alias("csv_count"),
        (F.col("feed") == "json").cast("long").alias("json_count"),
    )
    presence_expr = "if(sum(json_count) = 0, 'csv_only', if(sum(csv_count) = 0, 'json_only', 'both'))"
    rollup = Rollup(
        ["window_start", "ip"],
        {
            "csv_count": "sum(csv_count)",
            "json_count": "sum(json_count)",
            "presence": presence_expr,
        },
    )
    return TableOutput(
        feed_indicators, folder, rollup, rollup, partitioning("window_start")
    )


def hourly_reach_output(messages: DataFrame, folder: str) -> TableOutput:
    """Build an output of hourly connection and distinct IP counts for the JSON topic.

    Connection counts are exact. Distinct IPs are stored as an HLL sketch and its estimate.
    """
    records = filter_not_null(parse_json(messages), "event_time").select(
        floor_time("event_time", HOUR).alias("hour_start"), "ip"
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        hourly_stats = batch.groupBy("hour_start").agg(
            F.count("*").alias("connection_count"),
            distinct_sketch("ip").alias("sketch"),
        )
        return hourly_stats.withColumn("ip_estimate", F.hll_sketch_estimate("sketch"))

    union_expr = "hll_union_agg(sketch)"
    rollup = sum_rollup(
        "hour_start",
        sketch=union_expr,
        ip_estimate=f"hll_sketch_estimate({union_expr})",
    )
    return TableOutput(records, folder, aggregate_batch, rollup, by_day("hour_start"))


class AgentLeaderboard(TableOutput):
    """Maintains the top ``size`` user agents per hour in the JSON topic.

    Counts for all agents are stored in a separate table, so an agent that drops off the leaderboard
    can re-enter it. Each batch re-ranks the hours it affects. Counts only increase, so the
    highest-ranking entry ever written for a position is the current one.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        partitioning: TimePartitioning = by_day,
        size: int = 5,
    ):
        records = filter_not_null(parse_json(messages), "event_time", "browser")
        super().__init__(
            records.select(
                floor_time("event_time", HOUR).alias("hour_start"), "browser"
            ),
            f"{folder.rstrip('/')}_counts",
            summarise=lambda batch: count_by(batch, "hour_start", "browser"),
            rollup=sum_rollup("hour_start", "browser"),
            partition_by=partitioning("hour_start"),
        )
        self.size = size
        self.board = VersionedTable(self.spark, folder, partitioning("hour_start"))

    def writer(self) -> DataStreamWriter:
        writer = super().writer()
        top_entry_aggs = {
            "browser": "min_by(browser, struct(-connection_count, browser))",
            "connection_count": "max(connection_count)",
        }
        schema = self._rank(self.summarise(self.rows)).schema
        self.board.create(
            schema, Rollup(["hour_start", "agent_position"], top_entry_aggs)
        )
        return writer

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with Workspace(batch.sparkSession) as workspace:
            batch_counts = workspace.keep(self.summarise(batch))
            update_id = self.change(batch_id)
            self.table.add(batch_counts, update_id)
            counts = self.table.read(self.table.partitions_of(batch_counts))
            affected_counts = counts.join(
                batch_counts.select("hour_start").distinct(), "hour_start", "semi"
            )
            self.board.add(self._rank(affected_counts), update_id)

    def read(self) -> DataFrame:
        return self.board.read()

    def _rank(self, counts: DataFrame) -> DataFrame:
        order = [F.desc("connection_count"), F.asc("browser")]
        top_agents = top_n(counts, ["hour_start"], order, self.size, "agent_position")
        return top_agents.select(
            "hour_start", "agent_position", "browser", "connection_count"
        )


def stream_new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV topic into a registry of IPs that are not in the archive."""
    messages = stream_table(spark, data_dir, "csv_messages")
    archive = archive_rows(spark, data_dir)
    return run_available_now(
        NewAddressRegistry(messages, scratch_path(spark, "new_ips"), archive)
    )


def stream_bot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic into five-minute counts of bot, human and unknown traffic."""
    messages = stream_table(spark, data_dir, "json_messages")
    labels = read_table(spark, data_dir, "ip_labels")
    return run_available_now(
        bot_traffic_output(messages, scratch_path(spark, "bot_traffic"), labels)
    )


def stream_cross_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into a table showing whether each IP appears in one feed or both."""
    topics = stream_both_tables(spark, data_dir)
    return run_available_now(
        cross_feed_output(*topics, scratch_path(spark, "cross_feed"))
    )


def stream_approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic into hourly approximate distinct IP counts, using bounded memory."""
    messages = stream_table(spark, data_dir, "json_messages")
    return run_available_now(
        hourly_reach_output(messages, scratch_path(spark, "hourly_reach"))
    ).drop("sketch")


def stream_hourly_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic into a leaderboard of the top five user agents per hour."""
    messages = stream_table(spark, data_dir, "json_messages")
    return run_available_now(
        AgentLeaderboard(messages, scratch_path(spark, "top_agents"))
    )
