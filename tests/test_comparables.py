"""Comparable homes against comparing all of them, in buildings, far away and at equal distances."""

import math
import random
from statistics import median

from lodgeprep.plans.comparables import SIDE, SIZES, comparable_home_prices, nearest_homes


def km(a, b):
    (p, l1), (q, l2) = [(math.radians(x[1]), math.radians(x[2])) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_comparables_equal_all_pairs(spark):
    draw = random.Random(1)
    homes = [(i, -22.97, -43.18, "room", 2, 100.0 + i % 9) for i in range(60)]  # one building
    homes += [(7, -22.97, -43.18, "room", 2, 50.0 + i) for i in range(15)]  # one id with many prices
    homes += [(100 + i, -22.9 + draw.gauss(0, .02), -43.2 + draw.gauss(0, .02), "room", 2, 80.0 + i) for i in range(150)]
    homes += [(400 + i, draw.uniform(-90, 90), draw.uniform(-180, 180), "room", 2, 10.0 + i) for i in range(12)]
    homes += [(500 + i, 10.0, 20.0 + i, "house", 4, 1.0 + i) for i in range(3)] + [(600, 0.0, 0.0, "tent", 1, 9.0)]
    rows = [(i, str(a), f" {b}", t, f"{g}.0", f"${p}") for i, a, b, t, g, p in homes]
    rows += [(900, None, "1", "room", "2", "$5"), (901, "1", "1", "room", "2", "$0.00"), (902, "1", "1", "room", "2", "x")]
    df = spark.createDataFrame(rows + rows[:5], "id long, latitude string, longitude string, room_type string, "
                               "accommodates string, price string").repartition(4)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in comparable_home_prices(df).collect()}
    assert set(found) == set(homes)
    for h in homes:
        near = sorted((km(h, x), x[0], x[5]) for x in homes if x[0] != h[0] and x[3:5] == h[3:5])[:10]
        n, price, far = found[h]
        assert n == len(near)
        if near:
            assert price == median(x[2] for x in near) and math.isclose(far, near[-1][0], abs_tol=1e-6)
        else:
            assert price is None and far is None
    assert comparable_home_prices(df.limit(0)).count() == 0


def test_growing_tables_are_not_broadcast(spark):
    rows = [(i, str(i / 1000), "1", "room", "2", "$5") for i in range(300)]
    found = comparable_home_prices(spark.createDataFrame(
        rows, "id long, latitude string, longitude string, room_type string, accommodates string, price string"))
    assert len(found.collect()) == 300
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_homes_in_reach_are_ranked(spark, monkeypatch):
    seen = []
    frame = type(spark.range(0))
    keep = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: seen.append(keep(df)) or seen[-1])
    # The cube of home 0 is full of its own prices, and the others begin 1.3 cubes further north.
    homes = [(0, at, 1.0 + i) for at in (0.0, 0.0001) for i in range(10)] + [(i, 0.0015 + i / 1e5, 5.0) for i in range(1, 31)]
    found = nearest_homes(spark.createDataFrame(
        [(i, at, 1.0, "room", 2, price) for i, at, price in homes],
        "id long, latitude double, longitude double, room_type string, accommodates int, price double"))
    assert found.count() == 32 * 10
    ranked = [r for df in seen if "near_id" in df.columns for r in df.collect()]
    assert ranked
    assert all(r["size"] == SIZES - 1 or 2 * math.sin(r.km / 2 / 6371) < SIDE * 2 ** r["size"] for r in ranked)
