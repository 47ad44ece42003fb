"""Schema operators: projection, lenient typing, conformance and column backfill."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeprep.functions.parsing import is_numeric, parse_as, text_as, with_number_text
from lodgeprep.functions.recode import choose_by_key, draw_key


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ordered projection; a missing column is an error, naming every absent column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in frame: {missing}")
    return df.select(*[F.col(c) for c in columns])


def cast_columns(df: DataFrame, types: Mapping[str, str],
                 sources: Mapping[str, str] | None = None) -> DataFrame:
    """Lenient casts: bad text becomes NULL, fractions truncate toward zero for integer targets.

    ``sources`` maps a target column to the column it is cast from. Independent of ANSI mode.
    """
    sources = sources or {}
    return df.withColumns({c: parse_as(F.col(sources.get(c, c)), t) for c, t in types.items()})


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast every field the schema names; other columns and the order stay.

    Number text is checked in a projection of its own, once for each column.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    wanted = {f.name: f.dataType.simpleString() for f in schema.fields}
    numbers = {c: "" for c in df.columns if is_numeric(wanted.get(c, ""))}
    return with_number_text(df, numbers).select(*[
        text_as(f"_n_{c}", wanted[c]).alias(c) if c in numbers else
        parse_as(F.col(c), wanted[c]).alias(c) if c in wanted else F.col(c) for c in df.columns])


def align_types(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast columns shared with ``like`` to its types; integers written as text become decimal text."""
    target = {f.name: f.dataType for f in like.schema.fields}
    return df.withColumns({
        f.name: F.col(f.name).cast(target[f.name])
        for f in df.schema.fields if f.name in target and f.dataType != target[f.name]})


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, e.g. to compare or union a typed feed with a text feed."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Adds fixed-valued columns."""
    return df.withColumns({c: F.lit(v) for c, v in values.items()})


def backfill_columns(df: DataFrame, domains: Mapping[str, Sequence], keys: Sequence[str],
                     seed: int = 0) -> DataFrame:
    """Adds each column a feed lacks, drawn uniformly from a fixed domain of stand-in values.

    The values are synthetic. Each column's draw hashes the seed, the column name and ``keys``,
    so equal rows receive equal values and the result does not depend on partitioning.
    """
    keyed = df.withColumn("_draw_key", draw_key(keys))
    return keyed.withColumns({c: choose_by_key(list(vals), F.col("_draw_key"), seed, c)
                              for c, vals in domains.items()}).drop("_draw_key")
