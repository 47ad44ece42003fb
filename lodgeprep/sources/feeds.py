"""Loading the listing feeds from a folder of Parquet tables (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """The historical feed: monthly scrapes, every column text."""
    return read_table(spark, folder, "listing_history")


def listing_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest feed in its database-table form (bigint id, a few int columns)."""
    return read_table(spark, folder, "listing_latest")


def latest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The latest feed as delivered in weekly batches (delivery_id, batch_id, delivered_at first)."""
    return read_table(spark, folder, "latest_deliveries")


def listing_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest feed's next full scrape, with host ids (bigint id, other columns text)."""
    return read_table(spark, folder, "listing_current")
