"""Quantiles of spans against all their prices."""

import math
import random
from bisect import bisect_left, bisect_right

from lodgeprep.plans.price_spans import QUANTILES, quantiles_by_span, summarize_prices


def test_ranks_stay_within_one_percent(spark):
    draw = random.Random(2)
    prices = {"2019-01": [draw.randint(1, 5000) for _ in range(3000)], "2019-02": [100.0] * 900 + [7.5],
              "2019-03": [4.0], "2019-04": [draw.expovariate(0.01) + 1 for _ in range(1500)], "2019-05": [3.0, 1.0]}
    rows = [(d, f"${p:,.2f}") for d, own in prices.items() for p in own]
    rows += [("2019-06", "$0.00"), ("2019-06", None), ("2019-06", "free"), (None, "$5.00")]
    df = spark.createDataFrame(rows, "last_scraped string, price string").repartition(4)
    summaries = summarize_prices(df)
    assert summaries.groupBy("last_scraped").count().agg({"count": "max"}).first()[0] <= 200
    found = quantiles_by_span(summaries).collect()
    assert len(found) == 15
    for r in found:
        own = sorted(round(p, 2) for d, x in prices.items() if r["from_scraped"] <= d <= r["to_scraped"] for p in x)
        assert r["n"] == len(own)
        for name, q in QUANTILES.items():
            first, last, exact = bisect_left(own, r[name]) + 1, bisect_right(own, r[name]), math.ceil(q * len(own))
            assert last >= first and max(first - exact, exact - last, 0) <= max(1, 0.01 * len(own))
    older = {tuple(r) for r in quantiles_by_span(summarize_prices(df.where("last_scraped < '2019-05'"))).collect()}
    assert older == {tuple(r) for r in found if r["to_scraped"] < "2019-05"}
