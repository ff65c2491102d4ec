"""Intermediate data, kept in the shared folder that the cluster names in spark.checkpoint.dir."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from logtally.files import StagingDirectory
from logtally.session import is_local, settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_ROWS_PER_FILE = 2_000_000
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = StagingDirectory(spark, f"{tempfile.gettempdir()}/logtally-")
        temp_dir.discard_at_exit()
        folder = temp_dir.path
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_staging(spark: SparkSession, prefix: str) -> StagingDirectory:
    """Create an empty shared folder that is deleted when discarded or on application exit."""
    staging_dir = StagingDirectory(spark, f"{shared_folder(spark)}/{prefix}_")
    staging_dir.discard_at_exit()
    return staging_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    return create_scratch_staging(spark, prefix).path


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a nonexistent path in a new scratch folder that can also hold a sibling checkpoint."""
    return f"{create_scratch_folder(spark, name)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The result survives executor loss.

    Uses Parquet rather than a checkpoint so that readers get column pruning and Spark gets accurate
    size statistics instead of an estimate that every subsequent join would inflate.
    """
    return _write_table(df, scratch_path(df.sparkSession, "rows"))


class Workspace:
    """Context manager for a multi-step computation's intermediate tables, deleted on exit.

    A step's shuffle files are cleaned up as soon as its table is written, so disk usage is limited
    to the current step and the tables still needed instead of accumulating across steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, StagingDirectory]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*(table for table, _ in self._tables))

    def keep(self, df: DataFrame, most_rows: int | None = None) -> DataFrame:
        """Materialize ``df`` as a table that is deleted on release or when the context exits.

        For a narrow table, pass an upper bound on the row count as ``most_rows`` to derive the file
        count from it rather than from the task count. Otherwise small-file overhead would dominate
        a small step of a large job.
        """
        if most_rows is not None:
            df = df.repartition(most_rows // _ROWS_PER_FILE + 1)
        staging_dir = create_scratch_staging(self._spark, "step")
        with settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            table = _write_table(df, f"{staging_dir.path}/rows")
        self._tables.append((table, staging_dir))
        return table

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that it remains readable after the context exits."""
        with settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(df)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``. Later steps must not read them."""
        for table, staging_dir in self._tables:
            if any(table is released for released in tables):
                staging_dir.discard()


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
