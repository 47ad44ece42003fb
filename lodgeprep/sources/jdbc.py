"""Database sources: whole-table reads, optionally over parallel ranges of a numeric column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RangePartitioning:
    """Split a read into ``partitions`` ranges of ``column`` between the given bounds.

    Bounds only decide the stride: rows below the lower bound (and NULLs) land in the first
    range and rows above the upper bound in the last, so no row is lost or read twice.
    """
    column: str
    lower: int
    upper: int
    partitions: int


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partitioning: RangePartitioning | None = None) -> DataFrame:
    """Reads a whole database table with the source's column types.

    Without ``partitioning`` one connection reads everything; with it, Spark opens one
    connection per range. Connection settings (user, password, driver) come from the caller.
    """
    if partitioning is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    p = partitioning
    return spark.read.jdbc(url, table, column=p.column, lowerBound=p.lower, upperBound=p.upper,
                           numPartitions=p.partitions, properties=dict(properties))
