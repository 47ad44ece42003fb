from helpers import assert_same
from lodgeprep.plans import hosts


def test_directory_matches_sql(spark, folder):
    assert_same(hosts.host_directory_job(spark, folder), folder, hosts.HOST_DIRECTORY_SQL)


def test_newest_value_wins_field_by_field(spark):
    # Made-up hosts.
    cols = "id {}, last_scraped string, host_id string, " + ", ".join(f"{c} string" for c in hosts.SETTLED)
    history = spark.createDataFrame(
        [("1", "2020-01-01", "h", "Ana", "2010", "t", None), ("1", "2020-02-01", "h", None, "2011", "f", None),
         (" 2 ", "2020-02-01", "h", "", "2012", "t", None), ("x", None, "h", "Zoe", None, None, None),
         ("3", "2020-01-01", None, "Nobody", None, None, None)], cols.format("string"))
    current = spark.createDataFrame([(1, "2019-01-01", "h", "Old", "2000", "f", "t")], cols.format("bigint"))
    assert [tuple(r) for r in hosts.host_directory(history, current).collect()] == [
        ("h", "", "2011", "f", "t", "2019-01-01", "2020-02-01", 2, 1)]
