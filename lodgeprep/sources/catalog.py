"""Publishing folders as catalog tables and querying them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeprep.sources.files import write_parquet


def _ident(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates the database if absent (optionally at a given shared location)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{loc}")


def register_table(spark: SparkSession, path: str, database: str, name: str,
                   database_location: str | None = None) -> DataFrame:
    """Publishes a Parquet folder as an external table, its schema discovered from the files.

    Re-registering points the table at ``path`` (a new location or a rewritten folder) and
    refreshes cached file listings, so readers see the new rows; if the columns have changed, the
    table is created anew. Returns the table.
    """
    ensure_database(spark, database, database_location)
    full = f"{_ident(database)}.{_ident(name)}"
    exists = spark.catalog.tableExists(f"{database}.{name}")
    if exists and spark.table(full).schema != spark.read.parquet(path).schema:
        spark.sql(f"DROP TABLE {full}")  # an external table: only the catalog entry goes
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return spark.table(f"{database}.{name}")


def run_sql(spark: SparkSession, query: str, output: str | None = None,
            mode: str = "errorifexists") -> DataFrame:
    """Runs SQL over published tables; stores the result as Parquet when ``output`` is given."""
    df = spark.sql(query)
    if output is None:
        return df
    write_parquet(df, output, mode=mode)
    return spark.read.parquet(output)
