"""General-purpose DataFrame helpers."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    Catalyst pushes a filter below a projection by inlining the projection's expression, so
    ``where(event_time is not null)`` would parse every record again. A generator blocks this
    predicate pushdown, and the one used here emits exactly one row per input row.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, values.alias("_values")).select(
        *passthrough_cols, F.inline(F.array("_values"))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(
        reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partitions needed to keep sort or aggregation tasks small. Triggers a count.

    AQE sizes partitions by compressed bytes, but log rows are over ten times larger in memory.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))
