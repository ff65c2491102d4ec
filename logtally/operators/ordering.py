"""Order-dependent operators that never sort a whole table, or a whole hot key, in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.frames import estimate_partition_count
from logtally.workspace import materialize


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the current and all preceding rows; ``combine`` merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        F.zeroifnull(value),
        F.sum,
        lambda offset, local_sum: F.zeroifnull(offset) + local_sum,
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over the whole table, sorted by ``order_by``, which must have no ties.

    The table is range-partitioned. Each partition computes its own running aggregates and combines
    them with the total of the preceding partitions. Range boundaries are sampled, so the partitions
    are materialized: a recomputed partition must contain the same rows. Larger tables get more
    partitions rather than larger ones, and each partition runs in its own task.
    """
    num_partitions = estimate_partition_count(df)
    range_partitioned = df.repartitionByRange(num_partitions, *order_by)
    with_partition_id = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_totals = with_partition_id.groupBy("_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    # One row per partition is small enough for an unpartitioned window and a broadcast join.
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [
        spec.aggregate(F.col(name)).over(preceding_window).alias(name)
        for name, spec in aggregates.items()
    ]
    offsets = partition_totals.select(
        "_slice", F.struct(*offset_cols).alias("_carried")
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = [
        spec.combine(
            F.col("_carried")[name], spec.aggregate(spec.value).over(running_window)
        ).alias(name)
        for name, spec in aggregates.items()
    ]
    repartitioned = with_partition_id.repartitionById(num_partitions, "_slice")
    return repartitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns, *running_cols
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_col: str, block_id: Column
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's non-key columns; null for a key's first row.

    ``order_col`` must be unique within a key, and ``block_id`` must be non-decreasing in that order.
    The lag is computed within each block. Only one row per block enters the window over the whole
    key, which pairs the first row of each block with the last row of the previous block.
    """
    value_cols = [name for name in df.columns if name not in keys]
    with_block_id = df.withColumn("_block", block_id)
    previous_in_block = F.lag(F.struct(value_cols)).over(
        Window.partitionBy(*keys, "_block").orderBy(order_col)
    )
    within_blocks = with_block_id.select(
        *keys, *value_cols, previous_in_block.alias("previous")
    )
    block_boundaries = with_block_id.groupBy(*keys, "_block").agg(
        *(F.min_by(name, order_col).alias(name) for name in value_cols),
        F.struct(*(F.max_by(name, order_col).alias(name) for name in value_cols)).alias(
            "_last"
        ),
    )
    previous_block_last = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    across_blocks = block_boundaries.select(
        *keys, *value_cols, previous_block_last.alias("previous")
    )
    return within_blocks.filter(F.isnotnull("previous")).union(across_blocks)
