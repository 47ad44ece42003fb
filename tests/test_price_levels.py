"""Periods of the cheapest cut against trying every cut."""

import math
import random
from itertools import combinations

import numpy as np

from lodgeprep.plans.price_levels import cut_periods, price_level_shifts


def cost(values, starts):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(values)]):
        own = [x for day in values[a:b] for x in day]
        total += 5 + sum((x - sum(own) / len(own)) ** 2 for x in own)
    return total


def test_cut_equals_exhaustive_search():
    draw = random.Random(4)
    for _ in range(60):
        days = draw.randint(1, 8)
        values = [[draw.gauss(draw.choice([4, 6]), .5) for _ in range(draw.randint(1, 6))] for _ in range(days)]
        found = cut_periods(*(np.array([f(x) for x in values], float) for f in
                              (len, sum, lambda x: sum(v * v for v in x))), 5.0)
        every = [(0, *c) for k in range(days) for c in combinations(range(1, days), k)]
        assert math.isclose(cost(values, found), min(cost(values, list(s)) for s in every), abs_tol=1e-6)


def test_shift(spark):
    rows = [("Lapa", f"2019-0{m}-01", f"${100 if m < 4 else 200}.00") for m in range(1, 7) for _ in range(20)]
    rows += [("Urca", "2019-01-01", "$1,000.00"), ("Urca", None, "$5"), (None, "2019-01-01", "$5"), ("Urca", "2019-02-01", "$0")]
    df = spark.createDataFrame(rows, "neighbourhood_cleansed string, last_scraped string, price string").repartition(3)
    found = sorted((*r[:4], round(r[4], 6), r[5] and round(r[5], 6)) for r in price_level_shifts(df).collect())
    assert found == [("Lapa", "2019-01-01", "2019-03-01", 60, 100.0, None),
                     ("Lapa", "2019-04-01", "2019-06-01", 60, 200.0, 1.0),
                     ("Urca", "2019-01-01", "2019-01-01", 1, 1000.0, None)]
