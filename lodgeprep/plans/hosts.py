"""One current record per host, from the historical feed and the current scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import whole_number
from lodgeprep.sources import feeds

SETTLED = ["host_name", "host_since", "host_is_superhost", "host_identity_verified"]


def host_directory(historical: DataFrame, current: DataFrame) -> DataFrame:
    """One row per host id, settling host fields that disagree between rows.

    Each field takes its newest value that isn't NULL; of several on one date, the smallest text.
    With it come the host's first and last scrape date and its distinct listings in each feed.

    Rows are reduced to one per host and date first, and then to one per host, so a property manager
    with a tenth of all rows is summed up before any shuffle.
    """
    none = F.lit(None).cast("bigint")
    rows = historical.select("host_id", "last_scraped", *SETTLED, whole_number("id").alias("history_id"),
                             none.alias("current_id"))
    rows = rows.unionByName(current.select("host_id", "last_scraped", *SETTLED, none.alias("history_id"),
                                           F.col("id").alias("current_id"))).where("host_id IS NOT NULL")
    by_date = rows.groupBy("host_id", "last_scraped").agg(*[F.min(c).alias(c) for c in SETTLED])
    settled = by_date.groupBy("host_id").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("last_scraped", c)))[c].alias(c) for c in SETTLED],
        F.min("last_scraped").alias("first_scraped"), F.max("last_scraped").alias("last_scraped"))
    counts = rows.groupBy("host_id").agg(F.count_distinct("history_id").alias("history_listings"),
                                         F.count_distinct("current_id").alias("current_listings"))
    return settled.join(counts, "host_id")


def host_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    return host_directory(feeds.listing_history(spark, folder), feeds.listing_current(spark, folder))


# Reference SQL (DuckDB): the newest value of each field, and distinct listings by feed.
HOST_DIRECTORY_SQL = (
    "WITH rows AS (SELECT host_id, last_scraped, " + ", ".join(SETTLED)
    + ", CASE WHEN regexp_full_match(trim(id, e' \\t\\n\\r\\f\\v'), '[+-]?[0-9]+') THEN "
      "TRY_CAST(trim(id, e' \\t\\n\\r\\f\\v') AS BIGINT) END AS history_id, NULL::BIGINT AS current_id FROM listing_history "
      "UNION ALL SELECT host_id, last_scraped, " + ", ".join(SETTLED)
    + ", NULL, id FROM listing_current) SELECT host_id, "
    + ", ".join(f"first({c} ORDER BY last_scraped DESC NULLS LAST, {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                for c in SETTLED)
    + ", min(last_scraped) AS first_scraped, max(last_scraped) AS last_scraped, "
      "count(DISTINCT history_id) AS history_listings, count(DISTINCT current_id) AS current_listings "
      "FROM rows WHERE host_id IS NOT NULL GROUP BY host_id")
