"""Plan shape of the main jobs: pushed filters, pruned columns, one shuffle, no Python."""

from lodgeprep.plans import cleaning, reports
from lodgeprep.sources import feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_listings_plan(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    plan = _plan(cleaning.clean_listings(h, l_))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "IsNotNull(name)" in plan and "IsNotNull(host_name)" in plan
    assert "description" not in plan and "listing_url" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert python_node not in plan


def test_sample_filter_runs_before_the_shuffle(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    plan = _plan(reports.sample_clean_listings(h, l_))
    below_shuffle = plan.split("Exchange hashpartitioning", 1)[1]
    assert "xxhash64" in below_shuffle


def test_detailed_merge_lets_rows_without_a_copy_past_the_shuffle(spark, folder):
    h, l_ = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    assert "LeftAnti, BuildRight" in _plan(cleaning.merge_detailed_feeds(h, l_))
