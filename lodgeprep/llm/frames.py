"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeprep.sources.workspace import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as a table in the shared work folder.

    Later reads start from the table, so neither a lost executor nor a second use computes the
    rows again. All tables of one application lie in one folder named after it, which can be deleted
    once their results are stored elsewhere.
    """
    folder = new_folder(df.sparkSession, f"{df.sparkSession.sparkContext.applicationId}/{name}")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, *order: str | Column, to: str = "number") -> DataFrame:
    """The rows of ``df`` with the column ``to``: their place in the given order, from 0.

    Each task sorts one range of rows and numbers them. The few row counts of the tasks then say how
    many rows come before each range. Equal rows are numbered in any order.
    """
    rows = written(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(to, F.monotonically_increasing_id()), "numbered")
    part = free_name(df, "part")
    task, own = F.shiftright(to, 33), F.col(to).bitwiseAND((1 << 33) - 1)
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(task.alias(part)).agg(F.count("*").alias("n"))
             .select(part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    base = free_name(df, "base")
    # One short row for each task.
    return (rows.withColumn(part, task).join(F.broadcast(parts.withColumnRenamed("base", base)), part)
            .withColumn(to, own + F.col(base)).drop(part, base))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, evaluating ``value`` once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]
