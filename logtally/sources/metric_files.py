"""Readers and parsers for the JSON Lines metric folders and the metric_lines table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import strip_white_space
from logtally.functions.times import parse_time
from logtally.metrics import BY_AGENT, BY_DAY, BY_IP, METRICS, Metric
from logtally.operators.frames import union_all, filter_not_null, with_columns_once
from logtally.operators.strict_json import integer_value, with_json_object
from logtally.sources.tables import read_table

JSON_OPTIONS = {"timeZone": "UTC"}
LISTED_METRICS_ROOT = "data/metrics"
TEXT_MEMBERS = ["window_start", "date", "ip", "browser", "collector"]


def as_metric_rows(counts: DataFrame, metric: Metric) -> DataFrame:
    """Project counts per window_start onto the metric's output schema."""
    time_col = F.col("window_start").alias(metric.time_member)
    return counts.select(time_col, *metric.keys, "connection_count")


def read_metric_folder(
    spark: SparkSession, metrics_root: str, metric: Metric
) -> DataFrame:
    """Read a folder written by this library. The schema is explicit because JSON omits nulls."""
    fields = [
        f"{metric.time_member} timestamp",
        *(f"{key} string" for key in metric.keys),
    ]
    reader = spark.read.schema(", ".join([*fields, "connection_count long"]))
    return reader.options(**JSON_OPTIONS).json(f"{metrics_root}/{metric.folder}")


def read_metric_folders(
    spark: SparkSession, metrics_root: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Union the metric folders as (metric, window_start, dimension, connection_count)."""
    return union_all(
        read_metric_folder(spark, metrics_root, metric).select(
            F.lit(metric.name).alias("metric"),
            F.col(metric.time_member).alias("window_start"),
            metric.dimension,
            "connection_count",
        )
        for metric in metrics
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON Lines files as line_text, skipping a streaming sink folder's uncommitted files."""
    return spark.read.text(paths, lineSep="\n").toDF("line_text")


def folder_lines(spark: SparkSession, metrics_root: str) -> DataFrame:
    """Like ``committed_lines``, but read the metric folders directly; file_id is the file name."""
    lines = union_all(
        spark.read.text(f"{metrics_root}/{metric.folder}", lineSep="\n").select(
            F.col("_metadata.file_name").alias("file_id"),
            F.lit(metric.folder).alias("folder"),
            F.col("value").alias("line_text"),
        )
        for metric in METRICS
    )
    return lines.filter(strip_white_space("line_text") != "")


def listed_folder(metric: Metric) -> str:
    """Return the metric's folder path as recorded in the stored_files table."""
    return f"{LISTED_METRICS_ROOT}/{metric.folder}"


def committed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines of committed metric files as (file_id, folder, line_text)."""
    files = read_table(spark, data_dir, "stored_files").filter(
        F.col("is_committed")
        & F.col("folder").isin([listed_folder(metric) for metric in METRICS])
    )
    lines = read_table(spark, data_dir, "metric_lines").filter(
        strip_white_space("line_text") != ""
    )
    return lines.join(files, "file_id").select("file_id", "folder", "line_text")


def parse_metric_lines(lines: DataFrame) -> DataFrame:
    """Parse the known fields of line_text and add is_broken. Malformed lines get null fields."""
    line = F.col("line_text")
    typed = F.col("_usual")
    variant = F.col("_odd")
    text_only = F.col("_countless")
    text_schema = ", ".join(f"{name}:string" for name in TEXT_MEMBERS)
    # Reparse a line only if its count does not match the schema. First read the count as a variant,
    # which distinguishes an integer from "5" or 5.0, then omit it: variants reject duplicate keys.
    df = with_json_object(
        lines, "_usual", line, f"{text_schema}, connection_count:long"
    )
    unparsed_line = F.when(typed.isNull(), line)
    df = with_json_object(
        df, "_odd", unparsed_line, f"{text_schema}, connection_count:variant"
    )
    df = with_json_object(
        df, "_countless", F.when(variant.isNull(), unparsed_line), text_schema
    )
    fields = {
        name: F.coalesce(typed[name], variant[name], text_only[name])
        for name in TEXT_MEMBERS
    }
    fields["connection_count"] = F.coalesce(
        typed["connection_count"], integer_value(variant["connection_count"])
    )
    fields["is_broken"] = typed.isNull() & variant.isNull() & text_only.isNull()
    return with_columns_once(df, fields).drop("_usual", "_odd", "_countless")


def stored_counts(lines: DataFrame) -> DataFrame:
    """Return (metric, time, dimension, connection_count) for lines with a valid time and count."""

    def is_metric(metric: Metric) -> Column:
        return F.substring_index("folder", "/", -1) == metric.folder

    time_text = F.when(is_metric(BY_DAY), F.col("date")).otherwise(
        F.col("window_start")
    )
    records = with_columns_once(
        parse_metric_lines(lines), {"time": parse_time(time_text)}
    )
    dimension = F.when(is_metric(BY_IP), F.col("ip")).when(
        is_metric(BY_AGENT), F.col("browser")
    )
    return filter_not_null(records, "time", "connection_count").select(
        F.coalesce(
            *(F.when(is_metric(metric), metric.name) for metric in METRICS)
        ).alias("metric"),
        "time",
        dimension.alias("dimension"),
        "connection_count",
    )
