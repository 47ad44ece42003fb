"""Delivery streams and batch-by-batch upserts: exactly once, resumable, equal to batch SQL."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, multiset
from lodgeprep.plans import incremental
from lodgeprep.sources import feeds
from lodgeprep.streaming import deliveries as D


def stage(spark, folder, tmp_dir, newest_first=False):
    """Writes each delivery batch as its own files of a landing folder, in or against their order."""
    table = feeds.latest_deliveries(spark, folder)
    landing = f"{tmp_dir}/landing"
    for b in sorted((r[0] for r in table.select("batch_id").distinct().collect()), reverse=newest_first):
        table.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{landing}/batch_{b}")
    return landing, table.schema


def test_clean_stream_restarts_exactly_once(spark, folder, tmp_dir):
    landing, schema = stage(spark, folder, tmp_dir)
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    D.stream_clean(spark, landing, schema, out, ck, stop_after_batches=3, files_per_trigger=1)
    final = D.stream_clean(spark, landing, schema, out, ck)
    assert_same(final, folder, incremental.CLEAN_DELIVERIES_SQL)
    # Running again over the same landing folder adds nothing.
    assert multiset(D.stream_clean(spark, landing, schema, out, ck).collect()) == \
        multiset(final.collect())


@pytest.mark.parametrize("job,sql", [
    (D.stream_dedupe, incremental.DEDUPED_DELIVERIES_SQL),
    (D.stream_latest_state, incremental.STREAM_LATEST_STATE_SQL),
    (D.stream_null_counts, incremental.STREAM_NULL_COUNTS_SQL),
    (D.stream_batch_audit, incremental.STREAM_BATCH_AUDIT_SQL),
    (D.stream_weekly_prices, incremental.STREAM_WEEKLY_NEIGHBOURHOOD_PRICES_SQL),
])
def test_streams_match_batch_sql(spark, tmp_dir, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing, schema = stage(spark, folder, tmp_dir, newest_first=True)
    assert_same(job(spark, landing, schema, f"{tmp_dir}/out", f"{tmp_dir}/ck", files_per_trigger=2),
                folder, sql)


def test_batches_resume_and_reapply_is_noop(spark, folder, tmp_dir):
    snap, dels = feeds.listing_latest(spark, folder), feeds.latest_deliveries(spark, folder)
    root = f"{tmp_dir}/state"
    # The newest batches arrive first, then all others.
    newest = sorted(r[0] for r in dels.select("batch_id").distinct().collect())[-4:]
    incremental.apply_batches(spark, snap, dels.where(F.col("batch_id").isin(newest)), root, max_batches=3)
    assert sorted(D.committed(spark, root)) == newest[:3]
    resumed = incremental.apply_batches(spark, snap, dels, root)
    assert_same(resumed, folder, incremental.UPSERT_LATEST_STATE_SQL)
    parts = D.committed(spark, root)
    again = incremental.apply_batches(spark, snap, dels, root)
    assert D.committed(spark, root) == parts
    assert multiset(again.collect()) == multiset(resumed.collect())


def test_late_arrivals_never_win(spark, folder):
    snap, dels = feeds.listing_latest(spark, folder), feeds.latest_deliveries(spark, folder)
    state = incremental.upsert_latest_state(snap, dels)
    late = incremental.late_arrivals(dels).select("delivery_id")
    winners = state.where(F.col("batch_id").isNotNull()).join(
        dels.select("id", "delivery_id", "last_scraped", "delivered_at"),
        ["id", "last_scraped", "delivered_at"])
    assert winners.join(late, "delivery_id").count() == 0
