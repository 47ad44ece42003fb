"""Publishing jobs: raw-zone snapshots, the clean zone, catalog tables and exports.

Zones are Parquet folders under a root the caller names (on a cluster, a shared file system).
Every write fails when its target exists unless the caller asks for ``overwrite``; all existence
checks run before the first write, so a refused run changes nothing. The clean zone is written
to a new versioned folder and the catalog table is then pointed at it, so readers of the table
see either the previous complete version or the new one, never a half-written folder, and an
interrupted run leaves nothing visible.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.columns import CORE34, clean_ddl
from lodgeprep.plans.cleaning import CLEAN_LISTINGS_SQL, clean_listings
from lodgeprep.sources import feeds
from lodgeprep.sources.catalog import register_table, run_sql
from lodgeprep.sources.files import (path_exists, read_csv, read_csv_dialect, read_feed, write_csv,
                                     write_files, write_parquet)
from lodgeprep.sources.workspace import new_folder, work_dir

CLEAN_SCHEMA = clean_ddl(CORE34)
#: Folder name of empty text, which Spark would otherwise write as NULL.
EMPTY = "__EMPTY__"

# Listings and mean price per room type, over the published table.
ROOM_TYPE_SUMMARY_QUERY = ("SELECT room_type, count(*) AS listings, avg(price) AS mean_price "
                           "FROM {table} GROUP BY room_type")


def ingest_table(source: DataFrame, raw_path: str, files: int | None = 1,
                 mode: str = "errorifexists") -> DataFrame:
    """Copies a source table unchanged (names, order, types, NULLs) into the raw zone.

    ``files`` fixes the number of Parquet files; with None each task writes its own. Returns the
    raw zone as written.
    """
    if files is None:
        write_parquet(source, raw_path, mode)
    else:
        write_files(source, raw_path, files, mode)
    return source.sparkSession.read.parquet(raw_path)


def ingest_partitioned(source: DataFrame, raw_path: str, column: str = "id",
                       partitions: int = 4, files: int = 1,
                       mode: str = "errorifexists") -> DataFrame:
    """As ``ingest_table``, reading ``partitions`` ranges of ``column`` side by side.

    Each range has its own filter, which the source applies, and about as many rows as the others.
    NULLs belong to the first one. With ``files=None`` each range becomes a file.
    """
    shares = [k / partitions for k in range(1, partitions)]
    edges = source.agg(F.percentile_approx(column, shares)).first()[0] if shares else []
    at, edges = F.col(column), sorted(set(edges or []))
    ranges = [source]
    if edges:
        ranges = [source.where((at <= edges[0]) | at.isNull()),
                  *[source.where((at > a) & (at <= b)) for a, b in zip(edges, edges[1:])],
                  source.where(at > edges[-1])]
    rows = reduce(DataFrame.union, ranges)
    return ingest_table(rows.repartitionByRange(partitions, column) if files is None else rows, raw_path, files, mode)


@dataclass(frozen=True)
class Zones:
    """Where a publication lives: zone folders under ``root`` and the catalog table."""
    root: str
    database: str = "listings"
    table: str = "clean_listings"

    @property
    def raw(self) -> str:
        """Holds one folder for each copy of the latest feed's table."""
        return f"{self.root}/raw/listing_latest"

    @property
    def clean(self) -> str:
        """Holds one folder for each version of the clean table."""
        return f"{self.root}/clean"

    @property
    def database_location(self) -> str:
        return f"{self.root}/catalog/{self.database}.db"


def _check_targets(spark: SparkSession, zones: Zones, mode: str) -> None:
    if mode == "overwrite":
        return
    existing = [p for p in (zones.raw, zones.clean) if path_exists(spark, p)]
    if spark.catalog.databaseExists(zones.database) and spark.catalog.tableExists(
            f"{zones.database}.{zones.table}"):
        existing.append(f"{zones.database}.{zones.table}")
    if existing:
        raise FileExistsError(f"targets exist (pass mode='overwrite'): {existing}")


def publish_listings(spark: SparkSession, latest_source: DataFrame, historical_path: str,
                     zones: Zones, mode: str = "errorifexists", files: int | None = None,
                     steps: tuple[str, ...] = ("ingest", "clean", "register")) -> DataFrame:
    """The whole flow: snapshot the latest table, clean both feeds, publish for SQL.

    1. ``ingest``: the latest feed's table is copied unchanged to a new folder of the raw zone. Earlier
       copies stay, so a run that stops leaves them readable.
    2. ``clean``: the historical feed (Parquet or headed CSV) and the raw-zone copy are cleaned and written to a new
       version folder of the clean zone.
    3. ``register``: the catalog table is created (database too, if absent) or re-pointed at
       the new version and refreshed.

    ``steps`` runs a prefix of the flow (e.g. ingestion only). Returns the registered table.
    """
    _check_targets(spark, zones, mode)
    raw = ingest_table(latest_source, f"{zones.raw}/copy-{uuid.uuid4().hex}", files=files)
    if "clean" not in steps:
        return raw
    clean = clean_listings(read_feed(spark, historical_path), raw)
    version = f"{zones.clean}/listings-{uuid.uuid4().hex}"
    write_parquet(clean, version)
    if "register" not in steps:
        return spark.read.parquet(version)
    return register_table(spark, version, zones.database, zones.table, zones.database_location)


def map_order(latitude: Column, longitude: Column) -> Column:
    """The place of a point on a curve that visits near points one after another (a Z-order curve).

    Both coordinates are scaled to 31 bits, whose bits then take turns.
    """
    def spread(share: Column) -> Column:
        bits = F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * ((1 << 31) - 1)).cast("long")
        for step, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                           (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, step)).bitwiseAND(F.lit(mask))
        return bits
    return F.shiftleft(spread((latitude + 90) / 180), 1).bitwiseOR(spread((longitude + 180) / 360))


def publish_in_map_order(df: DataFrame, path: str, files: int = 16, mode: str = "errorifexists") -> DataFrame:
    """Writes ``df`` as up to ``files`` equally large files, each with homes that are close on the map.

    Returns the name, row count and bounds of each file. A reader that looks at a small area skips the
    others by these bounds, which Parquet keeps too. Rows without coordinates share the first files.
    """
    work_dir(df.sparkSession)
    place = map_order(F.col("latitude"), F.col("longitude")).asc_nulls_first()
    # The hash lets homes at one place share several files.
    order = [place, F.xxhash64(*df.columns)]
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    counts = dict(rows.groupBy(F.spark_partition_id()).count().collect())
    before = [0, *accumulate(counts.get(p, 0) for p in range(max(counts, default=0) + 1))]
    number = F.get(F.lit(before), F.spark_partition_id()) + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    file = F.floor(number * files / max(before[-1], 1)).cast("int")
    (rows.repartitionById(files, file).write.mode(mode).option("maxRecordsPerFile", 0).parquet(path))
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("rows"), *[f(c).alias(f"{name}_{c}") for c in ("latitude", "longitude")
                                      for name, f in (("min", F.min), ("max", F.max))])


def export_csv(df: DataFrame, path: str, schema: str, mode: str = "errorifexists") -> DataFrame:
    """Writes headed CSV and reads it back with ``schema`` in the same dialect."""
    write_csv(df, path, mode)
    return read_csv(df.sparkSession, path, schema)


def publish_partitioned(df: DataFrame, path: str, column: str, schema: str,
                        mode: str = "errorifexists") -> DataFrame:
    """Writes Parquet with one folder per value of the text ``column``; NULL and empty text have
    their own.

    Read back with the declared schema, so folder values stay text; a filter on ``column`` then
    lists only the matching folder.
    """
    value = F.col(column)
    write_parquet(df.withColumn(column, F.when(value == "", EMPTY).otherwise(value)), path, mode=mode,
                  partition_by=[column])
    back = df.sparkSession.read.schema(schema).parquet(path)
    return back.withColumn(column, F.when(value == EMPTY, "").otherwise(value))


# ---------------------------------------------------------------------------------------------
# Jobs: each call publishes into fresh folders under the session's shared work folder and a
# fresh table name, so calls never collide.


def _fresh_zones(spark: SparkSession) -> Zones:
    return Zones(new_folder(spark, "zones"), "listings",
                 f"clean_listings_{uuid.uuid4().hex[:10]}")


def ingest_latest_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_table(feeds.listing_latest(spark, folder), new_folder(spark, "raw-latest"))


def ingest_latest_partitioned_read_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_partitioned(feeds.listing_latest(spark, folder), new_folder(spark, "raw-latest"),
                              "id", partitions=4)


def publish_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_listings(spark, feeds.listing_latest(spark, folder),
                            f"{folder.rstrip('/')}/listing_history.parquet", _fresh_zones(spark))


def republish_after_interruption_job(spark: SparkSession, folder: str) -> DataFrame:
    """A publication stopped after ingestion, then run again in full with overwrite."""
    zones = _fresh_zones(spark)
    latest = feeds.listing_latest(spark, folder)
    history = f"{folder.rstrip('/')}/listing_history.parquet"
    publish_listings(spark, latest, history, zones, steps=("ingest",))
    return publish_listings(spark, latest, history, zones, mode="overwrite")


def _register_clean(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    path = new_folder(spark, "clean-zone")
    write_parquet(clean_listings(feeds.listing_history(spark, folder),
                                 feeds.listing_latest(spark, folder)), path)
    zones = _fresh_zones(spark)
    table = register_table(spark, path, zones.database, zones.table, zones.database_location)
    return f"{zones.database}.{zones.table}", table


def register_clean_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return _register_clean(spark, folder)[1]


def query_published_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    ident, _ = _register_clean(spark, folder)
    return run_sql(spark, ROOM_TYPE_SUMMARY_QUERY.format(table=ident),
                   output=new_folder(spark, "room-type-summary"))


def export_clean_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_listings(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))
    return export_csv(clean, new_folder(spark, "clean-csv"), CLEAN_SCHEMA)


def compact_clean_output_job(spark: SparkSession, folder: str, files: int = 1) -> DataFrame:
    clean = clean_listings(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))
    path = new_folder(spark, "clean-compact")
    write_files(clean, path, files)
    return spark.read.parquet(path)


def publish_partitioned_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_listings(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))
    return publish_partitioned(clean, new_folder(spark, "clean-by-month"), "month", CLEAN_SCHEMA)


def publish_in_map_order_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    clean = clean_listings(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))
    return publish_in_map_order(clean, output or new_folder(spark, "clean-by-map"))


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads single-quoted, padded CSV; values trimmed, empty text as NULL, all columns text."""
    df = read_csv_dialect(spark, path, quote="'", trim=True)
    trimmed = {c: F.regexp_replace(F.col(c), r"^\s+|\s+$", "") for c in df.columns}
    return df.select(*[F.nullif(trimmed[c], F.lit("")).alias(c) for c in df.columns])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

# The raw zone holds the latest table unchanged.
RAW_SNAPSHOT_SQL = "SELECT * FROM listing_latest"

# Listings and mean price per room type of the published clean table.
ROOM_TYPE_SUMMARY_SQL = (f"WITH clean AS ({CLEAN_LISTINGS_SQL})\n"
                         + ROOM_TYPE_SUMMARY_QUERY.format(table="clean"))

# The clean table with month moved last, as folder-per-month storage returns it.
CLEAN_BY_MONTH_SQL = (f"WITH clean AS ({CLEAN_LISTINGS_SQL})\nSELECT "
                      + ", ".join(f'"{c}"' for c in CORE34 if c != "month")
                      + ", month FROM clean")
