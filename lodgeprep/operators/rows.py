"""Row operators: unions, exact de-duplication and row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import _col


def union_feeds(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """``UNION ALL`` by name after projecting each frame to ``columns`` (default: the first's)."""
    columns = list(columns or frames[0].columns)
    out = frames[0].select(*columns)
    for f in frames[1:]:
        out = out.unionByName(f.select(*columns))
    return out


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keeps one copy of each whole row (or of each ``subset`` key); NULLs compare equal.

    A hash aggregate with map-side partial aggregation, so heavily repeated rows collapse
    before the shuffle.
    """
    return df.dropDuplicates(list(subset) if subset else None)


#: How many numbers ``drop_rare_duplicates`` sends to every task at most.
SLOTS = 2 ** 20


def drop_rare_duplicates(df: DataFrame, compared: Sequence[str]) -> DataFrame:
    """``drop_duplicates`` for wide rows of which few repeat: only rows that may have a copy are shuffled.

    Copies have the same hash of the ``compared`` columns; choose short ones that seldom all agree. The
    hashes that occur more than once are folded into ``SLOTS`` numbers, so the table that is broadcast
    stays small at any size of ``df``. Rows that share a number by chance are compared like the others.
    """
    hashed = F.xxhash64(*compared)
    repeated = (df.groupBy(hashed.alias("hash")).count().where("count > 1")
                .select(F.pmod("hash", F.lit(SLOTS)).alias("slot")).distinct())
    rows = df.withColumn("slot", F.pmod(hashed, F.lit(SLOTS)))
    alone, maybe = (rows.join(F.broadcast(repeated), "slot", how).drop("slot") for how in ("left_anti", "left_semi"))
    return alone.unionByName(drop_duplicates(maybe))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops rows with NULL in any listed column; empty text stays.

    Written as ``isNotNull`` so the predicate reaches the Parquet reader.
    """
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Keeps rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def valid_rows(df: DataFrame, value: Column | str, sentinels: Sequence = ()) -> DataFrame:
    """Keeps rows whose (parsed) value is neither NULL nor one of the sentinels."""
    v = _col(value)
    cond = v.isNotNull()
    if sentinels:
        cond = cond & ~v.isin(list(sentinels))
    return df.where(cond)
