"""Checksums for comparing the contents of two tables without a sort or join."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Fingerprint(NamedTuple):
    """Row count and checksum of a multiset of rows, independent of row order and file layout."""

    row_count: int
    checksum: int


def row_hash(df: DataFrame) -> Column:
    """Hash the whole row, cast to decimal so that hashes can be summed without overflow.

    ``xxhash64`` skips nulls, so each column is hashed with a null flag. Nested columns are also
    hashed as JSON to capture the positions of their nulls.
    """
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        hash_inputs.append(column.isNull())
        if "<" in dtype:
            hash_inputs.append(F.to_json(column))
        if "map<" not in dtype:
            hash_inputs.append(column)
    return F.xxhash64(*hash_inputs).cast("decimal(38, 0)")


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    row_count, checksum = df.agg(F.count("*"), F.sum(row_hash(df))).first()
    return Fingerprint(row_count, int(checksum or 0))
