"""Column matches against sets of values in plain Python."""

from lodgeprep.plans.column_matches import column_matches
from lodgeprep.sources import feeds


def test_overlap_equals_sets(spark, folder):
    latest, history = feeds.listing_latest(spark, folder), feeds.listing_history(spark, folder)
    latest = latest.select("id", "name", "price", "city").selectExpr("*", "cast(null as string) as nothing")
    history = history.select("id", "name", "host_name", "price", "city")
    own, other = ({c: {str(r[c]).strip() for r in df.collect() if r[c] is not None} for c in df.columns}
                  for df in (latest, history))
    found = {(r[0], r[1]): r[2] for r in column_matches(latest, history).collect()}
    assert found == {(a, b): len(x & y) / len(x) if x else None for a, x in own.items() for b, y in other.items()}
    assert found["id", "id"] > 0.5 and found["id", "city"] == 0
