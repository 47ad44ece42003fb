"""Versions of listings, with rows written by hand for each rule."""

from lodgeprep.plans.versions import listing_versions

ROWS = [  # id, date, host, room type, nights, instant, policy
    ("1", "2019-01-05", "h", "r", "1", "t", "flexible"),
    (" 1 ", "2019-02-05", "h", "r", "1", "t", "flexible"),  # the same listing and terms
    ("1", "2019-03-05", "h", "r", "2", "t", "flexible"),
    ("1", "2019-04-05", "h", "r", "1", "t", "flexible"),  # back to the first terms: a new version
    ("2", "2019-01-05", None, "r", "1", None, "b"),
    ("2", "2019-01-05", None, "r", None, None, "a"),  # rows disagree: the smallest value counts
    ("2", "2019-02-05", None, "r", "1", None, "a"),
    ("2", "2019-03-05", "h", "r", "1", None, "a"),  # from NULL to a value is a change
    ("2", None, "h", "x", "1", None, "a"),
    ("a text", "2019-01-05", "h", "r", "1", "t", "a"),
]


def test_versions(spark):
    df = spark.createDataFrame(ROWS + ROWS[::-2], "id string, last_scraped string, host_id string, room_type string, "
                               "minimum_nights string, instant_bookable string, cancellation_policy string")
    assert sorted(map(tuple, listing_versions(df.repartition(5)).collect())) == [
        (1, "2019-01-05", "2019-03-05", "h", "r", "1", "t", "flexible", 2),
        (1, "2019-03-05", "2019-04-05", "h", "r", "2", "t", "flexible", 1),
        (1, "2019-04-05", None, "h", "r", "1", "t", "flexible", 1),
        (2, "2019-01-05", "2019-03-05", None, "r", "1", None, "a", 2),
        (2, "2019-03-05", None, "h", "r", "1", None, "a", 1)]
