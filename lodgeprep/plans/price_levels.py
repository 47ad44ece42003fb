"""Finds when the price level of a neighbourhood shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import parse_double
from lodgeprep.sources import feeds

#: What each period costs, in squared differences of logarithms. A higher cost gives fewer periods.
PERIOD_COST = 5.0
SHIFT = ("neighbourhood_cleansed string, from_scraped string, to_scraped string, rows long, typical_price double, "
         "change double")


def cut_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, period_cost: float) -> list[int]:
    """Where the periods of the cheapest cut begin, for dates with ``n`` values each and their sums.

    The cheapest cut of all dates up to one consists of its last period and the cheapest cut before that.
    """
    n, total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, total, squares))
    cost, begin = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        spread = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
        ways = cost[:end] + spread + period_cost
        begin[end] = np.argmin(ways)
        cost[end] = ways[begin[end]]
    starts, at = [], len(n) - 1
    while at > 0:
        at = int(begin[at])
        starts.append(at)
    return starts[::-1]


def price_level_shifts(historical: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Periods of scrape dates with one price level in each neighbourhood, and the change between them.

    The periods minimise the squared differences of the logarithms of prices to their period's mean, plus
    ``period_cost`` for each period. Rows count if they have a neighbourhood, a date and a price above 0.
    Prices are summed up by date first, so a group holds one row for each date, whatever its prices.
    """
    dates = (historical.select("neighbourhood_cleansed", "last_scraped", F.log(F.when(
                 parse_double("price", strip="$,") > 0, parse_double("price", strip="$,"))).alias("x")).dropna()
             .groupBy("neighbourhood_cleansed", "last_scraped")
             .agg(F.count("*").alias("n"), F.sum("x").alias("total"), F.sum(F.col("x") ** 2).alias("squares")))

    def periods(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("last_scraped", key=lambda c: c.str.encode("utf-8"))
        n, middle = group["n"].to_numpy(float), group["total"].sum() / group["n"].sum()
        # Sums around the mean of all prices keep small differences exact.
        total = group["total"].to_numpy() - n * middle
        squares = group["squares"].to_numpy() - 2 * middle * group["total"].to_numpy() + n * middle**2
        starts = cut_periods(n, total, squares, period_cost)
        ends = [*starts[1:], len(group)]
        level = np.array([np.exp(middle + total[a:b].sum() / n[a:b].sum()) for a, b in zip(starts, ends, strict=True)])
        day = group["last_scraped"].to_numpy()
        return pd.DataFrame({
            "neighbourhood_cleansed": group["neighbourhood_cleansed"].iloc[0], "from_scraped": day[starts],
            "to_scraped": [day[b - 1] for b in ends],
            "rows": [int(n[a:b].sum()) for a, b in zip(starts, ends, strict=True)], "typical_price": level,
            "change": [None, *(level[1:] / level[:-1] - 1)]})

    return dates.groupBy("neighbourhood_cleansed").applyInPandas(periods, SHIFT)


def price_level_shifts_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_level_shifts(feeds.listing_history(spark, folder))
