"""Keeping the latest feed's state current from weekly delivery batches.

The state holds one row per listing: its newest observation (greatest scrape date, then latest
delivery time, then greatest delivery id). Because "newest wins" is a maximum, merging is
order-free and idempotent: applying a batch twice, or a late record after a newer one, changes
nothing. ``apply_batches`` commits each batch on its own, so a stopped run resumes with the batches
that aren't committed yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeprep.columns import CORE34
from lodgeprep.plans import sqlexpr as S
from lodgeprep.plans.cleaning import (STANDARD_NUMERIC, _select,
                                      _standard_sql_rules, apply_rules, standard_rules)
from lodgeprep.sources import feeds
from lodgeprep.sources.workspace import new_folder
from lodgeprep.streaming.deliveries import committed, new_part, newest_per_listing, read_parts

STATE_EXTRA = ["batch_id", "delivered_at"]


def observations(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Snapshot rows (no batch, no delivery time: older than any delivery) and delivered rows."""
    cols = snapshot.columns
    base = snapshot.select(*cols, F.lit(None).cast("bigint").alias("batch_id"),
                           F.lit(None).cast("timestamp").alias("delivered_at"),
                           F.lit(None).cast("bigint").alias("delivery_id"))
    return base.unionByName(deliveries.select(*cols, "batch_id", "delivered_at", "delivery_id"))


def merge_newest(obs: DataFrame, columns: list[str]) -> DataFrame:
    """One row per listing id: its newest observation, as a single partial aggregate."""
    return newest_per_listing(obs, columns)


def upsert_latest_state(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The merged state in one pass: snapshot and every delivery, newest observation per id."""
    cols = snapshot.columns + STATE_EXTRA
    return merge_newest(observations(snapshot, deliveries), cols + ["delivery_id"]).select(*cols)


def apply_batches(spark: SparkSession, snapshot: DataFrame, deliveries: DataFrame,
                  state_root: str, max_batches: int | None = None) -> DataFrame:
    """Applies each delivery batch once and returns the state after all batches applied so far.

    For each batch its newest row per listing is committed as a folder of its own. The complete
    folders are the log of applied batches: a rerun applies every batch that has none yet, in
    whatever order batches arrive, and a stop loses only the batch being written. ``max_batches``
    bounds the batches applied in this run. The snapshot and the batches are merged once, at the
    end; "newest wins" doesn't depend on the order.
    """
    cols = snapshot.columns + STATE_EXTRA
    kept = cols + ["delivery_id"]
    done = committed(spark, state_root)
    # Batch ids are few (one per week); only they reach the driver.
    pending = sorted({r[0] for r in deliveries.select("batch_id").distinct().collect()} - set(done))
    for b in pending[:max_batches]:
        batch = deliveries.where(F.col("batch_id") == b).select(*kept)
        merge_newest(batch, kept).write.parquet(new_part(state_root, b))
    state = observations(snapshot, deliveries.limit(0)).select(*kept)
    parts = list(committed(spark, state_root).values())
    state = state.unionByName(read_parts(spark, state_root, parts, state.schema))
    return merge_newest(state, kept).select(*cols)


def clean_state(state: DataFrame) -> DataFrame:
    """Cleans the current rows with the standard per-column rules; keeps scrape date and batch."""
    kept = state.where(F.col("name").isNotNull() & F.col("host_name").isNotNull())
    text = kept.select(*[F.col(c).cast("string").alias(c) for c in CORE34], "last_scraped",
                       "batch_id")
    return apply_rules(text, CORE34 + ["last_scraped", "batch_id"], standard_rules(),
                       STANDARD_NUMERIC)


def late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Delivered records that arrived after a newer observation of the same listing.

    Over distinct deliveries, ``newest_before`` is the greatest scrape date among records of
    the listing delivered strictly earlier; the record is late when that is newer than its own.

    A listing can be delivered very often, so no window runs over all its records: records are
    split by UTC delivery day. Earlier days contribute through a per-(listing, day) maximum and
    a prefix over days (one row per day); the same day contributes through a window over that
    day's records only.
    """
    micros = F.unix_micros("delivered_at")
    d = deliveries.dropDuplicates(["delivery_id"]).select(
        "delivery_id", "id", "batch_id", "last_scraped", "delivered_at",
        F.floor(micros / F.lit(86_400_000_000)).alias("_day"))
    per_day = d.groupBy("id", "_day").agg(F.max("last_scraped").alias("_day_max"))
    days = Window.partitionBy("id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select("id", "_day", F.max("_day_max").over(days).alias("_prior"))
    same_day = (Window.partitionBy("id", "_day").orderBy(micros)
                .rangeBetween(Window.unboundedPreceding, -1))
    within = d.select("*", F.max("last_scraped").over(same_day).alias("_same"))
    seen = within.join(before, ["id", "_day"]).select(
        "delivery_id", "id", "batch_id", "last_scraped",
        F.greatest("_prior", "_same").alias("newest_before"))
    return seen.where(F.col("newest_before") > F.col("last_scraped"))


# ---------------------------------------------------------------------------------------------
# Jobs.


def upsert_latest_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return apply_batches(spark, feeds.listing_latest(spark, folder),
                         feeds.latest_deliveries(spark, folder), new_folder(spark, "latest-state"))


def incremental_clean_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the batches with a stop after five of them, resumes, and cleans the state."""
    root = new_folder(spark, "latest-state")
    snapshot, deliveries = feeds.listing_latest(spark, folder), feeds.latest_deliveries(spark,
                                                                                        folder)
    apply_batches(spark, snapshot, deliveries, root, max_batches=5)
    return clean_state(apply_batches(spark, snapshot, deliveries, root))


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(feeds.latest_deliveries(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LATEST45 = [
    "id", "name", "description", "host_name", "host_response_time", "host_listings_count",
    "host_verifications", "host_identity_verified", "neighbourhood", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds", "amenities",
    "price", "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "instant_bookable",
    "minimum_minimum_nights", "maximum_maximum_nights", "calculated_host_listings_count",
    "security_deposit", "guests_included", "extra_people", "cancellation_policy", "month",
    "city", "last_scraped", "host_since", "host_is_superhost", "last_review"]

_OBS = ("SELECT " + ", ".join(S.q(c) for c in _LATEST45)
        + ", CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMP) AS delivered_at, "
          "CAST(NULL AS BIGINT) AS delivery_id FROM listing_latest UNION ALL SELECT "
        + ", ".join(S.q(c) for c in _LATEST45)
        + ", batch_id, CAST(delivered_at AS TIMESTAMP), delivery_id FROM latest_deliveries")

def _nulls_first(c: str) -> str:
    """A struct field that orders like Spark's: NULL below every value."""
    return f"'{c}': {{'n': {S.q(c)} IS NOT NULL, 'v': {S.q(c)}}}"


# Newest observation per listing over the snapshot and all deliveries.
UPSERT_LATEST_STATE_SQL = (
    f"WITH o AS ({_OBS})\nSELECT " + ", ".join(f"w.{S.q(c)}.v AS {S.q(c)}" for c in
                                               _LATEST45 + STATE_EXTRA)
    + " FROM (SELECT id AS gid, max({'k1': coalesce(last_scraped, ''), 'k2': "
      "coalesce(delivered_at, TIMESTAMP '0001-01-01'), 'k3': coalesce(delivery_id, -1), "
    + ", ".join(_nulls_first(c) for c in _LATEST45 + STATE_EXTRA)
    + "}) AS w FROM o GROUP BY id)")

# Clean rows of the current state.
INCREMENTAL_CLEAN_DELIVERIES_SQL = (
    f"WITH st AS ({UPSERT_LATEST_STATE_SQL}),\n"
    f"t AS (SELECT {S.text_cols(CORE34)}, last_scraped, batch_id FROM st WHERE name IS NOT NULL "
    f"AND host_name IS NOT NULL)\n"
    f"SELECT {_select(_standard_sql_rules(), CORE34 + ['last_scraped', 'batch_id'])} FROM t")

# Late deliveries with the newest scrape date delivered before them.
LATE_ARRIVAL_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT ON (delivery_id) delivery_id, id, batch_id, last_scraped, "
    "delivered_at FROM latest_deliveries),\n"
    "n AS (SELECT r.delivery_id, r.id, r.batch_id, r.last_scraped, max(s.last_scraped) AS "
    "newest_before FROM d r JOIN d s ON s.id = r.id AND s.delivered_at < r.delivered_at "
    "GROUP BY ALL)\n"
    "SELECT * FROM n WHERE newest_before > last_scraped")

_CLEAN_DELIVERY_RULES = _select(_standard_sql_rules(), ["delivery_id", "batch_id"] + CORE34)
# Distinct deliveries with a name and host name, cleaned by the standard rules.
CLEAN_DELIVERIES_SQL = (
    f"SELECT {_CLEAN_DELIVERY_RULES} FROM (SELECT delivery_id, batch_id, {S.text_cols(CORE34)} "
    f"FROM (SELECT DISTINCT * FROM latest_deliveries) WHERE name IS NOT NULL AND host_name IS "
    f"NOT NULL)")

# Distinct deliveries, listing columns first.
DEDUPED_DELIVERIES_SQL = ("SELECT DISTINCT " + ", ".join(S.q(c) for c in _LATEST45)
                          + ", delivery_id, batch_id, CAST(delivered_at AS TIMESTAMP) AS "
                            "delivered_at FROM latest_deliveries")

# Newest delivered record per listing.
STREAM_LATEST_STATE_SQL = (
    "SELECT " + ", ".join(f"w.{S.q(c)}.v AS {S.q(c)}" for c in
                          _LATEST45 + ["delivery_id", "batch_id", "delivered_at"])
    + " FROM (SELECT id AS gid, max({'k1': coalesce(last_scraped, ''), 'k2': delivered_at, "
      "'k3': delivery_id, "
    + ", ".join(_nulls_first(c) for c in _LATEST45 + ["delivery_id", "batch_id"])
    + ", 'delivered_at': {'n': true, 'v': CAST(delivered_at AS TIMESTAMP)}}) AS w "
      "FROM latest_deliveries GROUP BY id)")

_DELIVERY_COLUMNS = ["delivery_id", "batch_id", "delivered_at"] + _LATEST45
# NULLs per column over distinct deliveries.
STREAM_NULL_COUNTS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM latest_deliveries)\n" + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS records, count(*) FILTER (WHERE {S.q(c)} IS "
        f"NULL) AS nulls FROM d" for c in _DELIVERY_COLUMNS))

# Per weekly batch audit.
STREAM_BATCH_AUDIT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM latest_deliveries)\n"
    "SELECT batch_id, (SELECT count(*) FROM latest_deliveries r WHERE r.batch_id = d.batch_id) "
    "AS records, count(*) AS deliveries, count(DISTINCT id) AS listings, count(*) FILTER "
    "(WHERE CAST(CAST(delivered_at AS TIMESTAMP) AS DATE) - TRY_CAST(last_scraped AS DATE) > 7) "
    "AS late, CAST(min(delivered_at) AS TIMESTAMP) AS first_delivered, "
    "CAST(max(delivered_at) AS TIMESTAMP) AS last_delivered FROM d GROUP BY batch_id")

# Distinct deliveries per 7-day window and neighbourhood with mean price.
STREAM_WEEKLY_NEIGHBOURHOOD_PRICES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM latest_deliveries)\n"
    "SELECT make_timestamp(CAST(floor(epoch_us(delivered_at) / 604800000000) AS BIGINT) * "
    "604800000000) AS window_start, neighbourhood, count(*) AS records, "
    f"{S.exact_mean(S.dbl(S.q('price'), '$,'))} AS mean_price FROM d GROUP BY ALL")

# Deliveries after which a listing didn't arrive for 28 days, up to the latest delivery of all.
STOPPED_LISTINGS_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, id, delivered_at FROM latest_deliveries)
SELECT id, delivered_at AS last_delivered,
       (SELECT count(*) FROM d b WHERE b.id = a.id AND b.delivered_at <= a.delivered_at) AS deliveries
FROM (SELECT DISTINCT id, delivered_at FROM d) a
WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.id = a.id AND b.delivered_at > a.delivered_at
                  AND b.delivered_at <= a.delivered_at + INTERVAL 28 DAY)
  AND (SELECT max(delivered_at) FROM d) > a.delivered_at + INTERVAL 28 DAY"""
