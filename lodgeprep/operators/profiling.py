"""Profiling and summary operators: counts, NULLs, distinct values, means, frequencies, previews.

Wide profiles are computed in one pass: either one aggregate with an expression per column, or
by exploding each row into (column, value) pairs that a single partially aggregated shuffle
groups. Nothing is collected to the driver except schema metadata.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeprep.operators.impute import exact_mean


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row, ``distinct_rows``: exact count of distinct whole rows (NULLs equal)."""
    return df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def unpivot_row(df: DataFrame, items: Sequence[tuple[str, Mapping[str, Column]]],
                name_col: str = "column_name") -> DataFrame:
    """Turns a one-row aggregate into one row per item: ``(name, field...)``."""
    structs = [F.struct(F.lit(name).alias(name_col), *[v.alias(k) for k, v in fields.items()])
               for name, fields in items]
    return df.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` for each column, from one aggregate."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    return unpivot_row(agg, [(c, {"null_count": F.col(f"_{i}")}) for i, c in enumerate(columns)])


def column_pairs(df: DataFrame, columns: Sequence[str], with_position: bool = False) -> DataFrame:
    """Explodes each row into ``(column_name, value)`` pairs, values as text."""
    fields = [F.struct(*([F.lit(i + 1).alias("position")] if with_position else []),
                       F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
              for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*fields)))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for each distinct value (NULL included) of each column."""
    return column_pairs(df, columns).distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, rows)``: rows per value; NULL is a value of its own."""
    return column_pairs(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))


def column_means(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """``(column_name, n, mean)``: count and exact mean of each parsed value, one aggregate."""
    aggs = []
    for i, v in enumerate(values.values()):
        aggs += [F.count(v).alias(f"n{i}"), exact_mean(v).cast("double").alias(f"m{i}")]
    agg = df.agg(*aggs)
    return unpivot_row(agg, [(name, {"n": F.col(f"n{i}"), "mean": F.col(f"m{i}")})
                             for i, name in enumerate(values)])


def filtered_mean(df: DataFrame, values: Mapping[str, tuple[Column, Sequence]]) -> DataFrame:
    """``(column_name, n, mean)`` leaving out NULL and each column's placeholder values."""
    kept = {name: F.when(~v.isin(list(excl)), v) if excl else v
            for name, (v, excl) in values.items()}
    return column_means(df, kept)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, rows, NULLs and exact distinct non-NULL values.

    Each row is exploded into (position, value) pairs and grouped once on (position, value), with
    partial aggregation before the shuffle; a second, small aggregate per column gives the
    figures. Types come from the schema.
    """
    pairs = column_pairs(df, df.columns, with_position=True)
    grouped = pairs.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = grouped.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    names = F.array(*[F.lit(c) for c in df.columns])
    types = F.array(*[F.lit(f.dataType.simpleString()) for f in df.schema.fields])
    # Starting from the columns, an empty input has a row for each as well.
    columns = df.sparkSession.range(1, len(df.columns) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("position"))
    return columns.join(per_col, "position", "left").select(
        "position", F.element_at(names, F.col("position")).alias("column_name"),
        F.element_at(types, F.col("position")).alias("data_type"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")])


def top_values(df: DataFrame, column: str, k: int = 1) -> DataFrame:
    """The ``k`` most frequent non-NULL values with their counts and rank; ties: smaller value.

    A distributed top-k: counts are partially aggregated, then each partition keeps its best
    ``k`` before the final merge.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc(column)).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc(column))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, "rows")


def preview(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column], n: int = 20
            ) -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1 (``position``)."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("position"),
                      *columns)
