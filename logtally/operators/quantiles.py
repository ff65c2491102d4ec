"""Exact per-group quantiles, computed from histograms to avoid collecting each group's values."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.numbers import ceil_div

# Splits values of up to 60 bits into three radix digits, limiting each pass to 2**20 rows per group.
WIDE_VALUE_DIGITS = (40, 20, 0)


def exact_quantiles(
    samples: DataFrame,
    keys: Sequence[str],
    permilles: Sequence[int],
    bit_offsets: Sequence[int] = (0,),
) -> DataFrame:
    """Return the value at ascending rank ceil(n * p / 1000) for each group and permille p.

    ``samples`` must contain non-null ``keys``, an integer ``value`` and its frequency as ``weight``.
    The result contains the keys, permille, value and total_weight (n).

    By default, one task reads all distinct values of a group. For unbounded cardinality, pass
    descending ``bit_offsets`` ending in 0 to refine the quantile one radix digit at a time. Each
    offset costs one pass over ``samples``, so the input should be materialized.
    """

    def build_histogram(offset: int) -> DataFrame:
        bucket = F.shiftright("value", offset).alias("bucket")
        return samples.groupBy(*keys, bucket).agg(F.sum("weight").alias("weight"))

    def find_quantile_buckets(histogram: DataFrame) -> DataFrame:
        bucket_window = Window.partitionBy(*keys, "permille").orderBy("bucket")
        preceding_weight = F.sum("weight").over(bucket_window) - F.col("weight")
        with_relative_rank = histogram.withColumn(
            "rank", F.col("rank") - preceding_weight
        )
        return with_relative_rank.filter(
            F.col("rank").between(1, F.col("weight"))
        ).drop("weight", "parent")

    quantile_buckets = find_quantile_buckets(
        build_histogram(bit_offsets[0])
        .withColumn("total_weight", F.sum("weight").over(Window.partitionBy(*keys)))
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .withColumn("rank", ceil_div(F.col("total_weight") * F.col("permille"), 1000))
    )
    for coarse_offset, fine_offset in pairwise(bit_offsets):
        fine_histogram = build_histogram(fine_offset).withColumn(
            "parent", F.shiftright("bucket", coarse_offset - fine_offset)
        )
        quantile_buckets = find_quantile_buckets(
            fine_histogram.join(
                quantile_buckets.withColumnRenamed("bucket", "parent"),
                [*keys, "parent"],
            )
        )
    return quantile_buckets.select(
        *keys, "permille", F.col("bucket").alias("value"), "total_weight"
    )
