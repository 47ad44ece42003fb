"""Missing-value repair: constant, sentinel, statistical and group-wise fills.

Fitted statistics are computed in one aggregate over the whole input and attached as scalar
subqueries (one value each), so no join or driver round trip is needed and the input is scanned
once for the statistic and once for the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import _col

ROUNDINGS = ("trunc", "half_up", "half_even", "none")


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """NULL becomes a per-column constant (also for text columns, unlike ``fillna(0)``)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fill_blank(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """NULL or empty text becomes a constant; no trimming."""
    return df.withColumns({c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(v))
                           for c, v in values.items()})


def fill_strings(df: DataFrame, value: str = "NA", columns: Sequence[str] | None = None) -> DataFrame:
    """NULL becomes a marker in the given (default: every) text column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna(value, subset=list(columns))


def replace_sentinels(value: Column | str, sentinels: Sequence, fill) -> Column:
    """NULL or a placeholder value becomes ``fill``."""
    v = _col(value)
    kept = F.when(~v.isin(list(sentinels)), v) if sentinels else v
    return F.coalesce(kept, F.lit(fill) if not isinstance(fill, Column) else fill)


def exact_mean(value: Column) -> Column:
    """Mean of all values that doesn't depend on row order: an exact decimal sum by the count.

    Values are summed as decimal(38,10). If one doesn't fit, or their sum, the mean is that of the
    values as doubles. No value is left out, whatever the session's ANSI setting.
    """
    dec = value.try_cast("decimal(38,10)")
    exact = F.when(F.count(dec) == F.count(value), F.try_divide(F.try_sum(dec), F.count(dec)))
    return F.coalesce(exact.cast("double"), F.avg(value.cast("double")))


def apply_rounding(mean: Column, rounding: str) -> Column:
    if rounding not in ROUNDINGS:
        raise ValueError(f"rounding must be one of {ROUNDINGS}")
    if rounding == "trunc":
        return F.when(mean >= 0, F.floor(mean)).otherwise(F.ceil(mean))
    if rounding == "half_up":
        return F.round(mean, 0)
    if rounding == "half_even":
        return F.bround(mean, 0)
    return mean


def fitted_statistic(df: DataFrame, value: Column, rounding: str = "none",
                     sentinels: Sequence = ()) -> Column:
    """Scalar subquery: the (rounded) exact mean of ``value`` over ``df``, sentinels left out."""
    v = F.when(~value.isin(list(sentinels)), value) if sentinels else value
    return df.agg(apply_rounding(exact_mean(v), rounding).cast("double").alias("m")).scalar()


def fill_mean(df: DataFrame, column: str, value: Column | None = None, rounding: str = "none",
              sentinels: Sequence = ()) -> DataFrame:
    """NULL or sentinel becomes the mean of the remaining values; with none left, NULL stays.

    ``value`` is the parsed form of the column (default: the column itself).
    """
    v = F.col(column) if value is None else value
    stat = fitted_statistic(df, v, rounding, sentinels)
    return df.withColumn(column, replace_sentinels(v.cast("double"), sentinels, stat))


def mode_value(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the most frequent non-NULL value; ties go to the smallest value."""
    top = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).limit(1).select(column))
    return top.scalar()


def fill_mode(df: DataFrame, column: str) -> DataFrame:
    """NULL becomes the most frequent value (NULL ignored, smallest wins a tie)."""
    return df.withColumn(column, F.coalesce(F.col(column), mode_value(df, column)))


def fill_by_group(df: DataFrame, column: str, by: Column | str, value: Column | None = None,
                  rounding: str = "half_up") -> DataFrame:
    """Fills ``column`` with the rounded mean of its group, falling back to the global mean.

    The per-group statistic is one small aggregate joined back on a null-safe key. Spark picks the
    join by the statistic's size in bytes and splits a group that holds most rows.
    """
    v = F.col(column) if value is None else value
    key = _col(by)
    base = df.withColumn("_group_key", key).withColumn("_value", v)
    stats = (base.groupBy("_group_key")
             .agg(apply_rounding(exact_mean(F.col("_value")), rounding).cast("double")
                  .alias("_group_fill")))
    overall = base.agg(apply_rounding(exact_mean(F.col("_value")), rounding).cast("double")
                       .alias("m")).scalar()
    joined = base.join(stats, base["_group_key"].eqNullSafe(stats["_group_key"]), "left")
    return (joined.withColumn(column, F.coalesce(base["_value"].cast("double"),
                                                 F.col("_group_fill"), overall))
            .drop("_group_fill", "_value").drop(base["_group_key"]).drop(stats["_group_key"]))
