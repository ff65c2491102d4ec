"""Schema inference and consistency checks for the stored metric folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import MINUTE, floor_time, utc_date
from logtally.metrics import METRICS
from logtally.operators.counts import sum_where
from logtally.operators.strict_json import skeleton, with_member_types
from logtally.sources.metric_files import committed_lines, stored_counts
from logtally.workspace import materialize


def merged_schemas(lines: DataFrame) -> DataFrame:
    """Infer each field's merged type per folder and count the records and files that populate it.

    ``lines`` must have folder, file_id and line_text columns. Lines that are not a single JSON
    object are skipped.
    """
    shapes = lines.groupBy(
        "folder", "file_id", skeleton(F.col("line_text")).alias("kind")
    ).count()
    # Append a null sentinel member to every record so the same aggregation also counts records.
    members = with_member_types(shapes, "members", F.col("kind")).select(
        "folder", "file_id", "count", F.inline(F.array_append("members", F.lit(None)))
    )
    is_populated = F.isnotnull("type")
    field_stats = materialize(
        members.groupBy("folder", "name").agg(
            F.sort_array(F.collect_set("type")).alias("types"),
            F.sum("count").alias("record_count"),
            sum_where(is_populated, "count").alias("filled_count"),
            F.count_distinct(F.when(is_populated, F.col("file_id"))).alias(
                "file_count"
            ),
        )
    )
    record_counts = field_stats.filter(F.isnull("name")).select(
        "folder", "record_count"
    )
    merged_type = (
        F.when(F.size("types") == 1, F.get("types", 0))
        .when(F.col("types") == F.lit(["double", "long"]), "double")
        .otherwise("string")
    )
    named_fields = field_stats.filter(F.isnotnull("name")).drop("record_count")
    return named_fields.join(record_counts, "folder").select(
        "folder",
        F.col("name").alias("field_name"),
        merged_type.alias("field_type"),
        "filled_count",
        (F.col("record_count") - F.col("filled_count")).alias("missing_count"),
        "file_count",
    )


def compare_folders(counts: DataFrame) -> DataFrame:
    """Reconcile the three metrics' daily totals and count minutes where IP and agent totals differ.

    The daily metric has a longer watermark delay, so its total may exceed the others.
    """
    total_cols = {metric.name: f"{metric.name}_total" for metric in METRICS}
    minute_totals = counts.groupBy(floor_time("time", MINUTE).alias("minute")).agg(
        *(
            F.sum(F.when(F.col("metric") == name, F.col("connection_count"))).alias(
                total_col
            )
            for name, total_col in total_cols.items()
        )
    )
    is_mismatch = F.zeroifnull("ip_total") != F.zeroifnull("agent_total")
    daily_totals = minute_totals.groupBy(utc_date("minute").alias("event_date")).agg(
        *(F.sum(total_col).alias(total_col) for total_col in total_cols.values()),
        F.count_if(is_mismatch).alias("mismatched_minutes"),
    )
    is_consistent = (
        F.isnotnull("agent_total")
        & (F.col("mismatched_minutes") == 0)
        & (F.col("day_total") >= F.col("ip_total"))
    )
    return daily_totals.withColumn("is_consistent", is_consistent.eqNullSafe(True))


def infer_metric_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of each metric folder, showing fields present in only some files."""
    return merged_schemas(committed_lines(spark, data_dir))


def metric_folder_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three metric folders for daily consistency to detect data lost by a writer."""
    return compare_folders(stored_counts(committed_lines(spark, data_dir)))
