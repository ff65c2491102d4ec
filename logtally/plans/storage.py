"""Compaction and cleanup recommendations from a data folder listing. No files are modified."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.numbers import ceil_div
from logtally.operators.frames import filter_not_null
from logtally.sinks.folders import STAGING_MARKER
from logtally.sources.tables import read_table

TARGET_FILE_BYTES = 128 * 1024 * 1024
TRANSACTIONAL_ROOT = "data/delta/"

_DATA_FILE = r"(?s)\A[^_.].*\.(?:csv|json|parquet)\z"
_RUN_FOLDER = r"(?:\A|/)batch_\d{8}_\d{6}\z"


def _in_checkpoint() -> Column:
    return F.concat("folder", F.lit("/")).contains("checkpoint/")


def plan_compaction(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compute the current and target number of data files for each folder and format.

    Excludes checkpoints, uncommitted or staged files, and transactional tables, which compaction
    must not rewrite.
    """
    data_files = files.filter(
        F.col("file_name").rlike(_DATA_FILE)
        & ~F.col("is_committed").eqNullSafe(False)
        & ~F.col("folder").startswith(TRANSACTIONAL_ROOT)
        & ~F.col("folder").contains(STAGING_MARKER)
        & ~_in_checkpoint()
    )
    file_format = F.substring_index("file_name", ".", -1).alias("file_format")
    folder_stats = data_files.groupBy("folder", file_format).agg(
        F.count("*").alias("file_count"),
        F.sum("byte_size").alias("total_bytes"),
        F.count_if(F.col("byte_size") < target_bytes / 4).alias("small_files"),
        F.greatest(ceil_div(F.sum("byte_size"), target_bytes), F.lit(1)).alias(
            "target_files"
        ),
    )
    return folder_stats.withColumn(
        "needs_compaction", F.col("file_count") > F.col("target_files")
    )


def find_stale_files(files: DataFrame, older_than: datetime) -> DataFrame:
    """Find old files that are 'uncommitted', 'temporary' or 'superseded' by a successful run."""
    labeled = files.filter(~_in_checkpoint()).withColumns(
        {
            "reason": F.when(~F.col("is_committed"), "uncommitted").when(
                F.col("folder").contains(STAGING_MARKER), "temporary"
            ),
            "report": F.regexp_replace("folder", _RUN_FOLDER, ""),
        }
    )
    run_files = labeled.filter(F.col("folder").rlike(_RUN_FOLDER))
    latest_successful_runs = (
        run_files.filter(F.col("file_name") == "_SUCCESS")
        .groupBy("report")
        .agg(F.max("folder").alias("newest_run"))
    )
    superseded = (
        run_files.filter(F.isnull("reason"))
        .join(latest_successful_runs, "report")
        .filter(F.col("folder") < F.col("newest_run"))
        .withColumn("reason", F.lit("superseded"))
    )
    candidates = filter_not_null(labeled, "reason").unionByName(
        superseded.drop("newest_run")
    )
    stale_files = candidates.filter(F.col("modified_at") < older_than)
    return stale_files.select("file_id", "folder", "byte_size", "reason")


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which folders need small-file compaction and the target file count for each."""
    return plan_compaction(read_table(spark, data_dir, "stored_files"))


def storage_cleanup_candidates(
    spark: SparkSession,
    data_dir: str,
    older_than: datetime = datetime(2025, 4, 6, tzinfo=UTC),
) -> DataFrame:
    """List stale files from failed writes, failed compactions and superseded report runs."""
    return find_stale_files(read_table(spark, data_dir, "stored_files"), older_than)
