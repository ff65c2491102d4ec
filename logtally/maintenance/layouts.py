"""Output file layouts for compaction: a fixed file count or a target file size."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.files import list_files
from logtally.operators.ordering import running_sum, with_running_aggregates

_MAX_WRITE_ATTEMPTS = 4


@dataclass(frozen=True)
class Source:
    """Compaction input. ``row_size`` estimates a row's size on disk, up to a constant factor."""

    folder: str
    rows: DataFrame
    row_count: int
    row_size: Column


# Writes one file per partition, overwriting the previous attempt, and returns the output path.
WriteFn = Callable[[DataFrame], str]


@dataclass(frozen=True)
class FileCountLayout:
    """A layout of exactly ``files`` files regardless of size, capped at one per row."""

    files: int

    def holds_for(
        self, spark: SparkSession, folder: str, num_files: int, row_count: int
    ) -> bool:
        return num_files == self._files_for(row_count)

    def lay_out(self, source: Source, write: WriteFn) -> None:
        row_id = F.monotonically_increasing_id()
        write(source.rows.repartitionByRange(self._files_for(source.row_count), row_id))

    def _files_for(self, row_count: int) -> int:
        return max(1, min(self.files, row_count))


@dataclass(frozen=True)
class FileSizeLayout:
    """A layout of files at most twice ``target_bytes``, averaging at least about half the target."""

    target_bytes: int

    def holds_for(
        self, spark: SparkSession, folder: str, num_files: int, row_count: int
    ) -> bool:
        return self._fits(*get_file_size_stats(spark, folder).first())

    def lay_out(self, source: Source, write: WriteFn) -> None:
        """Write the rows in pseudorandom order to evenly sized files.

        The compression ratio is only known after writing, so output that misses the target is
        rewritten with a file count based on its measured size.
        """
        spark = source.rows.sparkSession
        df = source.rows.select(
            F.struct("*").alias("row"),
            source.row_size.cast("long").alias("size"),
            F.xxhash64(F.monotonically_increasing_id()).alias("order"),
        )
        df = with_running_aggregates(
            df, [F.col("order")], {"end": running_sum(F.col("size"))}
        )
        total_row_size = df.agg(F.max("end")).first()[0] or 1
        num_files = self._files_for(
            get_file_size_stats(spark, source.folder).first().total_bytes
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            partition_id = F.floor(
                (F.col("end") - F.col("size")) / total_row_size * num_files
            ).cast("int")
            output_path = write(
                df.repartitionById(num_files, partition_id).select("row.*")
            )
            num_written, total_bytes, largest_bytes = get_file_size_stats(
                spark, output_path
            ).first()
            if self._fits(num_written, total_bytes, largest_bytes):
                break
            num_needed = self._files_for(total_bytes)
            num_files = (
                max(num_needed, 3 * num_files // 2)
                if largest_bytes > 2 * self.target_bytes
                else num_needed
            )

    def _files_for(self, total_bytes: int) -> int:
        return max(1, math.ceil(total_bytes / self.target_bytes))

    def _fits(self, num_files: int, total_bytes: int, largest_bytes: int) -> bool:
        within_file_limit = (num_files - 1) * self.target_bytes <= 2 * total_bytes
        return within_file_limit and largest_bytes <= 2 * self.target_bytes


Layout = FileCountLayout | FileSizeLayout


def get_file_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the count, total size and largest size of the data files in ``folder``."""
    return list_files(spark, folder).agg(
        F.count("*").alias("files"),
        F.zeroifnull(F.sum("byte_size")).alias("total_bytes"),
        F.zeroifnull(F.max("byte_size")).alias("largest_bytes"),
    )
