"""Every job that has reference SQL returns exactly what the SQL states, on odd and small tables."""

import pytest

from helpers import assert_same
from lodgeprep.plans import ( incremental
                             )


def test_one_step_upsert_matches_batchwise(spark, folder):
    from lodgeprep.sources import feeds
    one = incremental.upsert_latest_state(feeds.listing_latest(spark, folder),
                                          feeds.latest_deliveries(spark, folder))
    assert_same(one, folder, incremental.UPSERT_LATEST_STATE_SQL)
