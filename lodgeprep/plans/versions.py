"""The terms of each listing over time, as a table of versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import whole_number
from lodgeprep.plans import sqlexpr as S
from lodgeprep.sources import feeds

TERMS = ["host_id", "room_type", "minimum_nights", "instant_bookable", "cancellation_policy"]


def listing_versions(historical: DataFrame) -> DataFrame:
    """One row for each period in which a listing kept its host and booking terms.

    A version holds from ``valid_from`` up to, but without, ``valid_to``, the first scrape of the next
    one (NULL for the last). ``scrapes`` counts its scrape dates. Where rows of one listing and date
    disagree, each term is its smallest value. Rows without a whole number as id or without a date
    don't count, and repeated rows make no difference.
    """
    dated = (historical.select(whole_number("id").alias("id"), "last_scraped", *TERMS)
             .where("id is not null and last_scraped is not null")
             .groupBy("id", "last_scraped").agg(*[F.min(c).alias(c) for c in TERMS]))
    by_date = Window.partitionBy("id").orderBy("last_scraped")
    terms = F.struct(*TERMS)
    new = ~F.lag(terms).over(by_date).eqNullSafe(terms)
    versions = (dated.withColumn("new", new.cast("int"))
                .withColumn("version", F.sum("new").over(by_date))
                .groupBy("id", "version", *TERMS)
                .agg(F.min("last_scraped").alias("valid_from"), F.count("*").alias("scrapes")))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select("id", "valid_from", following.alias("valid_to"), *TERMS, "scrapes")


def listing_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return listing_versions(feeds.listing_history(spark, folder))


_MIN_TERMS = ", ".join(f"min({c}) AS {c}" for c in TERMS)
_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in TERMS)
# Periods of equal terms: a date opens one unless all terms equal those of the date before.
LISTING_VERSIONS_SQL = f"""
WITH d AS (SELECT {S.whole_id('id')} AS id, last_scraped, {_MIN_TERMS} FROM listing_history
           WHERE {S.whole_id('id')} IS NOT NULL AND last_scraped IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND {_SAME} THEN 0 ELSE 1 END AS new FROM d
      WINDOW w AS (PARTITION BY id ORDER BY last_scraped)),
v AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY last_scraped) AS version FROM n)
SELECT id, min(last_scraped) AS valid_from,
       lead(min(last_scraped)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       {', '.join(f'any_value({c}) AS {c}' for c in TERMS)}, count(*) AS scrapes
FROM v GROUP BY id, version"""
