"""Finds which columns of two feeds hold the same values, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import strip_blanks
from lodgeprep.sources import feeds


def _values(df: DataFrame, side: str) -> DataFrame:
    """The distinct values of each column, by a 64-bit hash and the column's place."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias(side), F.xxhash64(strip_blanks(c)).alias("value"), F.col(c).isNull().alias("none"))
        for i, c in enumerate(df.columns)]))
    return df.select(cells.alias("c")).where("not c.none").select(f"c.{side}", "c.value").distinct()


def column_matches(latest: DataFrame, historical: DataFrame) -> DataFrame:
    """For each pair of a column of ``latest`` and one of ``historical``, the share of the first one's
    distinct values that the second one has too; NULL if the first has none.

    Values are texts without surrounding white space. Every value is counted once for each pair of columns
    that have it, so the work grows with the distinct values, however often they repeat.
    """
    own, other = _values(latest, "l"), _values(historical, "h")
    common = own.join(other, "value").groupBy("l", "h").agg(F.count("*").alias("common"))
    totals = own.groupBy("l").agg(F.count("*").alias("total"))
    pairs = latest.sparkSession.createDataFrame(
        [(i, a, k, b) for i, a in enumerate(latest.columns) for k, b in enumerate(historical.columns)],
        "l int, latest_column string, h int, history_column string")
    return (pairs.join(totals, "l", "left").join(common, ["l", "h"], "left")
            .select("latest_column", "history_column",
                    (F.when(F.col("total") > 0, F.coalesce("common", F.lit(0))) / F.col("total")).alias("overlap")))


def feed_column_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_matches(feeds.listing_latest(spark, folder), feeds.listing_history(spark, folder))
