"""Laws the job outputs state, checked directly rather than through reference SQL."""

from collections import Counter

from pyspark.sql import functions as F

from lodgeprep.functions.parsing import whole_number
from lodgeprep.operators import impute
from lodgeprep.plans import cleaning, feed_reports, reports
from lodgeprep.sources import feeds


def test_counts_add_up(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    valid = h.where(whole_number("id").isNotNull()).count()
    assert feed_reports.host_portfolio(h).agg(F.sum("rows")).first()[0] == valid
    totals = {"historical": h.count(), "latest": l_.count()}
    for r in feed_reports.value_counts(h, l_).groupBy("feed", "column_name").agg(
            F.sum("rows")).collect():
        assert r[2] == totals[r[0]]
    overlap = {r[0]: r[1] for r in feed_reports.cross_feed_overlap(h, l_).collect()}
    ids = h.select(whole_number("id").alias("i")).union(l_.select(F.col("id").alias("i"))) \
        .where(F.col("i").isNotNull()).distinct().count()
    assert sum(overlap.values()) == ids
    clean = cleaning.clean_listings(h, l_)
    contrib = {(r[0], r[1]): r[2] for r in cleaning.clean_feed_contribution(h, l_).collect()}
    assert contrib[("historical", "after_drops")] + contrib[("latest", "after_drops")] == \
        clean.count()
    shares = reports.review_score_distribution(clean).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_idempotent_repairs(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    clean = cleaning.clean_listings(h, l_)
    once = reports.unify_vocabulary(clean)
    twice = reports.unify_vocabulary(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    fills = {"host_response_time": "within an hour", "neighbourhood": "Unknown"}
    f1 = impute.fill_constants(h, fills)
    f2 = impute.fill_constants(f1, fills)
    assert Counter(map(tuple, f1.collect())) == Counter(map(tuple, f2.collect()))


def test_dedupe_is_idempotent_and_audit_consistent(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    rows = cleaning.project_union(h, l_, cleaning.CORE34)
    once = rows.dropDuplicates()
    assert once.dropDuplicates().count() == once.count()
    audit = {r[0]: (r[1], r[2]) for r in cleaning.merge_audit(h, l_).collect()}
    assert audit["union"][0] == audit["historical"][0] + audit["latest"][0]
    assert audit["union"][1] == once.count()
