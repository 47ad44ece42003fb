"""Approximate and sampled results stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from lodgeprep.plans import cleaning, feed_reports, reports
from lodgeprep.sources import feeds


def test_distinct_listings_estimate(spark, folder):
    h = feeds.listing_history(spark, folder)
    est = {r[0]: r[1] for r in feed_reports.approx_distinct_listings(h).collect()}
    exact = {r[0]: r[1] for r in h.groupBy("neighbourhood_cleansed")
             .agg(F.count_distinct("id")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_distinct_row_estimate(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    est = {r[0]: (r[1], r[2]) for r in feed_reports.approx_distinct_row_count(h, l_).collect()}
    exact = {r[0]: (r[1], r[2]) for r in cleaning.merge_audit(h, l_).collect()}
    for feed, (rows, distinct) in exact.items():
        assert est[feed][0] == rows
        assert abs(est[feed][1] - distinct) <= 0.03 * distinct


def test_top_hosts_counter(spark, folder):
    h = feeds.listing_history(spark, folder)
    top = feed_reports.approx_top_hosts(h).collect()
    total = h.count()
    exact = {r[0]: r[1] for r in h.where(F.col("host_id").isNotNull()).groupBy("host_id")
             .count().collect()}
    assert len(top) <= 10 and [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["rows_estimate"] - exact[r["host_id"]]) <= 0.005 * total
    heavy = {k for k, n in exact.items() if n >= 0.02 * total}
    assert heavy <= {r["host_id"] for r in top} or len(heavy) > 10


def test_top_hosts_with_few_counters(spark):
    # Made-up host ids: one heavy host among many light ones, with few counters.
    rows = [("heavy",)] * 300 + [(f"h{i}",) for i in range(700)] + [(None,)] * 900
    df = spark.createDataFrame(rows, "host_id string").repartition(4)
    top = feed_reports.approx_top_hosts(df, k=1, tracked=64).collect()
    assert [(r["rank"], r["host_id"]) for r in top] == [(1, "heavy")]
    assert abs(top[0]["rows_estimate"] - 300) <= 40


def test_price_quantiles_ranks(spark, folder):
    clean = cleaning.clean_listings(feeds.listing_history(spark, folder),
                                    feeds.listing_latest(spark, folder))
    prices = {}
    for r in clean.select("room_type", "price").where(F.col("price").isNotNull()).collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in reports.approx_price_quantiles(clean).collect():
        vals = sorted(prices[r["room_type"]])
        n = len(vals)
        assert r["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(x - target) for x in ranks) <= max(0.01 * n, 1)


def test_sample_is_reproducible_and_sized(spark, folder):
    clean = cleaning.clean_listings(feeds.listing_history(spark, folder),
                                    feeds.listing_latest(spark, folder))
    a = sorted(map(tuple, reports.sample_listings(clean, seed=3).collect()), key=str)
    b = sorted(map(tuple, reports.sample_listings(clean.repartition(5), seed=3).collect()),
               key=str)
    assert a == b
    sizes = {r[0]: r[1] for r in clean.groupBy("room_type").count().collect()}
    got = {}
    for r in a:
        got[r[12]] = got.get(r[12], 0) + 1
    for rt, n in sizes.items():
        assert abs(got.get(rt, 0) - n / 100) <= 3 * math.sqrt(n * 0.01) + 1


def test_harmonize_is_partition_independent(spark, folder):
    latest = feeds.listing_latest(spark, folder)
    a = cleaning.harmonize_latest(latest, seed=1).collect()
    b = cleaning.harmonize_latest(latest.repartition(7), seed=1).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    doms = cleaning.BACKFILL_DOMAINS
    for r in a:
        assert r["security_deposit"] in doms["security_deposit"]
        assert r["month"] in doms["month"] and r["city"] == "Rio de Janeiro"


def test_harmonized_merge_adds_up(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    rows = {r[0]: (r[1], r[2]) for r in cleaning.merge_harmonized_feeds(h, l_).collect()}
    assert rows["union"][0] == rows["historical"][0] + rows["harmonized_latest"][0]
    assert rows["union"][1] <= rows["historical"][1] + rows["harmonized_latest"][1]


def test_sample_before_cleaning_keeps_clean_rows(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    clean = cleaning.clean_listings(h, l_)
    sample = reports.sample_clean_listings(h, l_, seed=5, fraction=0.2)
    got = [tuple(r) for r in sample.collect()]
    all_rows = {tuple(r) for r in clean.collect()}
    assert got and all(r in all_rows for r in got)
    assert abs(len(got) - 0.2 * len(all_rows)) <= 3 * math.sqrt(len(all_rows) * 0.16) + 1
    again = [tuple(r) for r in reports.sample_clean_listings(h.repartition(3), l_, seed=5,
                                                             fraction=0.2).collect()]
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_equal_hosts_are_ordered_by_id(spark):
    df = spark.createDataFrame([(f"h{i}",) for i in (5, 2, 9, 1, 7, 3, 8, 8)], "host_id string")
    top = feed_reports.approx_top_hosts(df, k=4).collect()
    assert [tuple(r) for r in top] == [(1, "h8", 2), (2, "h1", 1), (3, "h2", 1), (4, "h3", 1)]
