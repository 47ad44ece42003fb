"""Price quantiles for any span of scrape dates, from small summaries of each date.

A summary holds up to 200 of a date's prices at evenly spaced ranks, each with the number of prices that
it stands for. Those of a span together give its quantiles, and each date adds at most a 400th of its
prices to the error in rank. A date with fewer prices is kept whole. A summary depends on its own
date only, so a new scrape adds one and changes none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import parse_double
from lodgeprep.sources import feeds
from lodgeprep.sources.files import write_parquet
from lodgeprep.sources.workspace import new_folder

PRICES = 200
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def summarize_prices(historical: DataFrame, prices: int = PRICES) -> DataFrame:
    """Rows (last_scraped, price, weight, total): the summary of each date with its number of prices.

    Rows count if they have a date and a price above 0.
    """
    counts = (historical.select("last_scraped", parse_double("price", strip="$,").alias("price"))
              .where("last_scraped is not null and price > 0").groupBy("last_scraped", "price").count())
    up_to = Window.partitionBy("last_scraped").orderBy("price")
    date = Window.partitionBy("last_scraped")
    ranked = counts.select("last_scraped", "price", "count", F.sum("count").over(up_to).alias("last"),
                           F.sum("count").over(date).alias("total"))
    kept = F.least(F.lit(prices), "total")

    def chosen(rank):
        """How many of the evenly spaced ranks lie at or below this one."""
        return F.floor(rank * kept / F.col("total") + 0.5)

    n = chosen(F.col("last")) - chosen(F.col("last") - F.col("count"))
    return (ranked.withColumn("weight", n * F.col("total") / kept).where("weight > 0")
            .select("last_scraped", "price", "weight", "total"))


def quantiles_by_span(summaries: DataFrame) -> DataFrame:
    """For each pair of dates, the number of prices from the first to the last and their quantiles."""
    dates = summaries.groupBy("last_scraped").agg(F.first("total").alias("total"))
    before = dates.select(F.col("last_scraped").alias("from_scraped"))
    # The pairs of dates are the result itself.
    spans = before.join(dates.select(F.col("last_scraped").alias("to_scraped")), F.expr("from_scraped <= to_scraped"))
    span = ["from_scraped", "to_scraped"]
    inside = F.expr("last_scraped between from_scraped and to_scraped")
    n = spans.join(dates, inside).groupBy(*span).agg(F.sum("total").alias("n"))
    up_to = Window.partitionBy(*span).orderBy("price")
    prices = (spans.join(summaries, inside).groupBy(*span, "price").agg(F.sum("weight").alias("weight"))
              .withColumn("rank", F.sum("weight").over(up_to)).join(n, span))
    return prices.groupBy(*span, "n").agg(*[
        F.coalesce(F.min(F.when(F.col("rank") >= F.ceil(q * F.col("n")) - 0.001, F.col("price"))), F.max("price"))
        .alias(name) for name, q in QUANTILES.items()])


def price_quantiles_by_span_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Stores the summaries of the historical feed, and answers every span from them alone."""
    store = store or new_folder(spark, "price-summaries")
    write_parquet(summarize_prices(feeds.listing_history(spark, folder)), store)
    return quantiles_by_span(spark.read.parquet(store))
