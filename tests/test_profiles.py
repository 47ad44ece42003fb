"""Profiles, schema comparison and list parsing against direct computations."""

from collections import Counter

from pyspark.sql import functions as F

from lodgeprep.functions.lists import amenity_items, verification_items
from lodgeprep.plans import feed_reports
from lodgeprep.sources import feeds


def test_profile_and_null_counts(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    prof = {(r["feed"], r["column_name"]): r for r in feed_reports.profile_feeds(h, l_).collect()}
    nulls = {(r[0], r[1]): r[2] for r in feed_reports.null_counts(h, l_).collect()}
    for feed, df in (("historical", h), ("latest", l_)):
        n = df.count()
        for i, f in enumerate(df.schema.fields):
            p = prof[(feed, f.name)]
            assert p["position"] == i + 1 and p["data_type"] == f.dataType.simpleString()
            assert p["rows"] == n
            exact_nulls = df.where(F.col(f.name).isNull()).count()
            assert p["nulls"] == exact_nulls == nulls[(feed, f.name)]
        for c in ("id", "name", "price"):
            assert prof[(feed, c)]["distinct_values"] == df.select(c).where(
                F.col(c).isNotNull()).distinct().count()


def test_schema_diff(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    rows = {r[0]: r for r in feed_reports.feed_schema_diff(h, l_).collect()}
    assert rows["id"]["status"] == "both_differ"
    assert rows["name"]["status"] == "both_same"
    assert rows["col0"]["status"] == "historical_only"
    assert set(rows) == set(h.columns) | set(l_.columns)


def test_list_items(spark):
    # Made-up amenity and verification texts covering quotes, brackets and blanks.
    df = spark.createDataFrame([
        ('{TV,"Air conditioning","Washer, dryer",Wifi,TV}', "['email', 'phone']"),
        ("[TV, Wifi ,]", "None"),
        ("{}", None)], "a string, v string")
    got = [(r[0], r[1]) for r in df.select(amenity_items("a"), verification_items("v")).collect()]
    assert got[0] == (["TV", "Air conditioning", "Washer, dryer", "Wifi"], ["email", "phone"])
    assert got[1] == (["TV", "Wifi"], [])
    assert got[2] == ([], [])


def test_amenity_and_verification_counts(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    amen = {r[0]: (r[1], r[2]) for r in feed_reports.amenity_counts(h, l_).collect()}
    rows = Counter()
    for r in h.select(feed_reports.whole_number("id").alias("i"), amenity_items("amenities")) \
            .where(F.col("i").isNotNull()).collect():
        rows.update(r[1])
    for r in l_.select(amenity_items("amenities")).collect():
        rows.update(r[0])
    assert {k: v[1] for k, v in amen.items()} == dict(rows)
    ver = {r[0]: r[2] for r in feed_reports.host_verification_counts(h).collect()}
    vrows = Counter()
    for r in h.select(verification_items("host_verifications")).collect():
        vrows.update(r[0])
    assert ver == dict(vrows)


def test_duplicate_id_report(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    rep = {(r[0], r[1], r[2]): (r[3], r[4]) for r in
           feed_reports.duplicate_id_report(h, l_).collect()}
    exact = Counter((r[0], r[1]) for r in h.select("id", "last_scraped").collect())
    for (i, d), n in exact.items():
        if n > 1:
            assert rep[("historical", i, d)][0] == n
    assert all(v[0] > 1 and 1 <= v[1] <= v[0] for v in rep.values())


def test_quarantine_keeps_every_row_once(spark, folder, tmp_dir):
    h = feeds.listing_history(spark, folder)
    q = feed_reports.split_quarantine(h, f"{tmp_dir}/split")
    loadable = spark.read.parquet(f"{tmp_dir}/split/reason=loadable")
    assert loadable.columns == h.columns
    assert q.count() + loadable.count() == h.count()
    back = Counter(map(tuple, loadable.collect())) + Counter(
        map(tuple, spark.read.parquet(f"{tmp_dir}/split").where(F.col("reason") != "loadable")
            .select(*h.columns).collect()))
    assert back == Counter(map(tuple, h.collect()))
