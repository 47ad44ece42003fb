"""Reports and repairs over the raw feeds: profiles, hosts, price histories, overlaps.

Everything is grouped aggregation with map-side partial aggregation, so a host or a listing
that owns a large share of the rows (property managers do) is collapsed before the shuffle.
Windows are only used over already aggregated, per-listing sequences of scrape dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodgeprep.functions.lists import amenity_items, verification_items
from lodgeprep.functions.parsing import parse_double, parse_integer, whole_number
from lodgeprep.operators import impute, profiling
from lodgeprep.columns import CORE34
from lodgeprep.operators.schema import as_text
from lodgeprep.operators.schema import cast_columns as lenient_casts
from lodgeprep.plans import sqlexpr as S
from lodgeprep.sources import feeds
from lodgeprep.sources.workspace import new_folder

# Coded columns of the historical feed whose raw vocabularies are listed.
CODED_COLUMNS = ["month", "instant_bookable", "cancellation_policy", "city",
                 "host_response_time", "room_type"]
# Categorical columns counted in both feeds.
CATEGORICAL_COLUMNS = ["room_type", "property_type", "host_response_time",
                       "cancellation_policy", "instant_bookable"]
# Numeric columns averaged over the values that parse; True marks money.
MEAN_COLUMNS = {"accommodates": False, "bathrooms": False, "bedrooms": False, "beds": False,
                "price": True, "security_deposit": True, "minimum_minimum_nights": False,
                "maximum_maximum_nights": False, "review_scores_rating": False}
# Columns tracked per scrape date for missing values.
TRACKED_COLUMNS = ["name", "host_name", "host_response_time", "neighbourhood", "city",
                   "bathrooms", "bedrooms", "beds", "price", "security_deposit",
                   "review_scores_rating", "minimum_minimum_nights", "maximum_maximum_nights"]
# Lenient types of the historical feed's numeric columns.
CAST_TYPES = {"id": "bigint", "latitude": "double", "longitude": "double", "accommodates": "int",
              "bedrooms": "int", "beds": "int", "availability_365": "int",
              "number_of_reviews": "int", "review_scores_rating": "double",
              "minimum_minimum_nights": "int", "maximum_maximum_nights": "int"}


def _valid(historical: DataFrame) -> DataFrame:
    """Historical rows whose id is a whole number, with ``_lid`` the id as bigint."""
    return historical.withColumn("_lid", whole_number("id")).where(F.col("_lid").isNotNull())


def host_portfolio(historical: DataFrame) -> DataFrame:
    """Per host_id: distinct listings, rows, first and last scrape, and share of counted rows."""
    valid = _valid(historical)
    total = valid.agg(F.count(F.lit(1))).scalar()
    return valid.groupBy("host_id").agg(
        F.count_distinct("_lid").alias("listings"), F.count(F.lit(1)).alias("rows"),
        F.min("last_scraped").alias("first_scraped"), F.max("last_scraped").alias("last_scraped"),
    ).withColumn("share", F.col("rows") / total)


def price_history_per_listing(historical: DataFrame) -> DataFrame:
    """Per listing id: distinct scrapes, first/last scrape, price range and rows."""
    price = parse_double("price", strip="$,")
    return _valid(historical).groupBy(F.col("_lid").alias("id")).agg(
        F.count_distinct("last_scraped").alias("scrapes"),
        F.min("last_scraped").alias("first_scraped"), F.max("last_scraped").alias("last_scraped"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.count(F.lit(1)).alias("rows"))


def price_change_events(historical: DataFrame) -> DataFrame:
    """Every price change between consecutive scrape dates of a listing.

    The price of a date is the smallest parsed price among its rows. Rows are first reduced to
    one per (listing, date), so the per-listing window only sees one row per scrape date.
    """
    daily = (_valid(historical).where(F.col("last_scraped").isNotNull())
             .groupBy(F.col("_lid").alias("id"), "last_scraped")
             .agg(F.min(parse_double("price", strip="$,")).alias("price")))
    w = Window.partitionBy("id").orderBy("last_scraped")
    seq = daily.select("id", F.lag("last_scraped").over(w).alias("previous_scraped"),
                       F.lag("price").over(w).alias("previous_price"), "last_scraped", "price")
    return seq.where(F.col("previous_price").isNotNull() & F.col("price").isNotNull()
                     & (F.col("price") != F.col("previous_price"))) \
        .withColumn("change", F.col("price") - F.col("previous_price"))


def amenity_counts(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Listings and rows offering each amenity, over both feeds' list-like text."""
    h = _valid(historical).select(F.col("_lid").alias("lid"), "amenities")
    l_ = latest.select(F.col("id").cast("bigint").alias("lid"), "amenities")
    items = h.unionByName(l_).where(F.col("lid").isNotNull()).select(
        "lid", F.explode(amenity_items("amenities")).alias("amenity"))
    return items.groupBy("amenity").agg(F.count_distinct("lid").alias("listings"),
                                        F.count(F.lit(1)).alias("rows"))


def host_verification_counts(historical: DataFrame) -> DataFrame:
    """Distinct hosts and rows using each verification method."""
    items = historical.select("host_id", F.explode(verification_items("host_verifications"))
                              .alias("verification"))
    return items.groupBy("verification").agg(F.count_distinct("host_id").alias("hosts"),
                                             F.count(F.lit(1)).alias("rows"))


def approx_distinct_listings(historical: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listing ids per neighbourhood, bounded memory per group."""
    return historical.groupBy("neighbourhood_cleansed").agg(
        F.approx_count_distinct("id", rsd).alias("listings_estimate"))


def row_fingerprint(df: DataFrame) -> Column:
    """64-bit hash of a whole row; NULL positions are part of the input, so NULLs compare equal."""
    nulls = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0"))
                              for c in df.columns])
    return F.xxhash64(nulls, *[F.col(c) for c in df.columns])


def approx_distinct_row_count(historical: DataFrame, latest: DataFrame,
                              lg_config_k: int = 16) -> DataFrame:
    """Exact rows and estimated distinct whole rows of each feed and their union.

    Each feed gets one mergeable HLL sketch of row fingerprints in a single pass; the union's
    estimate merges the two sketches, so no de-duplication shuffle is needed.
    """
    h = as_text(historical.select(*CORE34))
    l_ = as_text(latest.select(*CORE34))
    tagged = (h.select(F.lit("historical").alias("feed"), row_fingerprint(h).alias("fp"))
              .unionByName(l_.select(F.lit("latest").alias("feed"), row_fingerprint(l_)
                                     .alias("fp"))))
    per_feed = tagged.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"),
                                          F.hll_sketch_agg("fp", lg_config_k).alias("sk"))
    names = historical.sparkSession.createDataFrame([("historical",), ("latest",)], "feed string")
    union = per_feed.agg(F.lit("union").alias("feed"), F.sum("rows").alias("rows"),
                         F.hll_union_agg("sk").alias("sk"))
    both = names.join(per_feed, "feed", "left").unionByName(union)  # an empty feed has a row too
    return both.select("feed", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                       F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).cast("bigint")
                       .alias("distinct_estimate"))


def approx_top_hosts(historical: DataFrame, k: int = 10, tracked: int = 20_000) -> DataFrame:
    """The ``k`` heaviest hosts by rows, estimated in one pass with ``tracked`` counters at most.

    Hosts with equal estimates are ordered by host_id, so more than ``k`` are taken from the counters.
    """
    top = historical.where(F.col("host_id").isNotNull()).agg(
        F.expr(f"approx_top_k(host_id, {max(k, tracked // 20)}, {tracked})").alias("top"))
    ordered = F.array_sort("top", lambda a, b: F.when(a["count"] != b["count"], F.when(
        a["count"] > b["count"], -1).otherwise(1)).when(a["item"] < b["item"], -1).when(
        a["item"] > b["item"], 1).otherwise(0))
    return top.select(F.posexplode(F.slice(ordered, 1, k)).alias("place", "t")).select(
        (F.col("place") + 1).cast("int").alias("rank"), F.col("t.item").alias("host_id"),
        F.col("t.count").cast("bigint").alias("rows_estimate"))


def _per_feed(historical: DataFrame, latest: DataFrame, fn) -> DataFrame:
    return fn(historical).select(F.lit("historical").alias("feed"), "*").unionByName(
        fn(latest).select(F.lit("latest").alias("feed"), "*"))


def null_counts(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """NULLs per column of both raw feeds (empty text is not NULL)."""
    return _per_feed(historical, latest, profiling.null_counts)


def distinct_values(historical: DataFrame) -> DataFrame:
    """Every distinct raw value (NULL included) of the historical feed's coded columns."""
    return profiling.distinct_values(historical, CODED_COLUMNS)


def _mean_values(df: DataFrame) -> dict[str, Column]:
    return {c: parse_double(c, strip="$," if money else "") for c, money in MEAN_COLUMNS.items()}


def column_means(historical: DataFrame) -> DataFrame:
    """Count and exact mean of each numeric column over the values that parse."""
    return profiling.column_means(historical, _mean_values(historical))


def filtered_mean(historical: DataFrame) -> DataFrame:
    """Mean price without 0 and mean maximum nights without the 999999999 placeholder."""
    return profiling.filtered_mean(historical, {
        "price": (parse_double("price", strip="$,"), [0]),
        "maximum_maximum_nights": (parse_double("maximum_maximum_nights"), [999999999])})


def value_counts(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows per value of the categorical columns, per feed; NULL is a value."""
    return _per_feed(historical, latest,
                     lambda df: profiling.value_counts(df, CATEGORICAL_COLUMNS))


def profile_feeds(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Position, name, type, rows, NULLs and distinct values of every column of both feeds."""
    return _per_feed(historical, latest, profiling.profile)


def top_values(historical: DataFrame, latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent neighbourhoods of each feed; rank 1 is the mode."""
    return _per_feed(historical, latest,
                     lambda df: profiling.top_values(df, "neighbourhood", k))


def null_counts_by_scrape(historical: DataFrame) -> DataFrame:
    """Rows, NULLs and NULL share of the tracked columns per scrape date."""
    grouped = historical.groupBy("last_scraped").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(TRACKED_COLUMNS)])
    out = grouped.select("last_scraped", "rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("nulls"))
        for i, c in enumerate(TRACKED_COLUMNS)])))
    return out.select("last_scraped", "column_name", "rows", "nulls",
                      (F.col("nulls") / F.col("rows")).alias("null_share"))


def feed_schema_diff(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Columns each feed lacks and columns whose types differ, from the two schemas."""
    spark = historical.sparkSession
    schema = "column_name string, data_type string"
    h = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in historical.schema],
                              schema)
    l_ = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in latest.schema],
                               schema)
    j = h.alias("h").join(l_.alias("l"), "column_name", "full")
    ht, lt = F.col("h.data_type"), F.col("l.data_type")
    status = (F.when(lt.isNull(), "historical_only").when(ht.isNull(), "latest_only")
              .when(ht == lt, "both_same").otherwise("both_differ"))
    return j.select("column_name", ht.alias("history_type"), lt.alias("latest_type"),
                    status.alias("status"))


def missing_rows(historical: DataFrame) -> DataFrame:
    """Historical rows whose price is NULL (identity columns only)."""
    return historical.where(F.col("price").isNull()).select("col0", "id", "last_scraped")


def valid_rows(historical: DataFrame) -> DataFrame:
    """Historical rows whose maximum nights parse and are not the 999999999 placeholder."""
    v = parse_double("maximum_maximum_nights")
    return historical.select("col0", "id", "last_scraped", v.alias("maximum_maximum_nights")) \
        .where(F.col("maximum_maximum_nights").isNotNull()
               & (F.col("maximum_maximum_nights") != 999999999))


def cast_columns(historical: DataFrame) -> DataFrame:
    """Lenient typing of the numeric text columns; bad text and overflow become NULL."""
    return lenient_casts(historical.select("col0", *CAST_TYPES), CAST_TYPES)


def fill_mode(historical: DataFrame) -> DataFrame:
    """Missing response times filled with the most frequent one (ties: smallest text)."""
    rows = historical.select("col0", "id", "last_scraped", "host_response_time")
    return impute.fill_mode(rows, "host_response_time")


def fill_by_group(latest: DataFrame) -> DataFrame:
    """Missing bathrooms filled with the rounded mean of listings hosting as many guests."""
    rows = latest.select("id", "last_scraped",
                         parse_integer("accommodates", "int").alias("accommodates"),
                         parse_double("bathrooms").alias("bathrooms"))
    return impute.fill_by_group(rows, "bathrooms", "accommodates", rounding="half_up") \
        .select("id", "last_scraped", "accommodates", "bathrooms")


def normalize_rating_scales(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Overall rating of both feeds on one 100-point scale: 0..5 times 20, (5, 100] kept."""
    def one(df: DataFrame, feed: str) -> DataFrame:
        r = parse_double("review_scores_rating")
        scaled = F.when((r >= 0) & (r <= 5), r * 20).when((r > 5) & (r <= 100), r)
        return df.select(F.lit(feed).alias("feed"), F.col("id").cast("string").alias("id"),
                         "last_scraped", scaled.alias("rating_100"))
    return one(historical, "historical").unionByName(one(latest, "latest"))


def _ids(historical: DataFrame, latest: DataFrame) -> DataFrame:
    return (historical.select(whole_number("id").alias("id"), F.lit(1).alias("h"))
            .unionByName(latest.select(F.col("id").cast("bigint").alias("id"),
                                       F.lit(0).alias("h")))
            .where(F.col("id").isNotNull()))


def cross_feed_overlap(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct listing ids in the historical feed only, the latest only, or both."""
    per_id = _ids(historical, latest).groupBy("id").agg(F.max("h").alias("h"),
                                                        F.min("h").alias("l0"))
    t = per_id.agg(F.count_if((F.col("h") == 1) & (F.col("l0") == 1)).alias("historical_only"),
                   F.count_if(F.col("h") == 0).alias("latest_only"),
                   F.count_if((F.col("h") == 1) & (F.col("l0") == 0)).alias("both"))
    return t.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("presence"), F.col(c).cast("bigint").alias("listings"))
        for c in ("historical_only", "latest_only", "both")])))


def listing_latest_observation(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Per listing id across both feeds: the most recently scraped row and the row count.

    A single aggregate: the winner is the maximum of (last_scraped, feed preference, name,
    price), so a listing with many observations never needs all of them in one place.
    """
    obs = (historical.select(whole_number("id").alias("id"), F.lit(0).alias("pref"),
                             "last_scraped", "name", "price")
           .unionByName(latest.select(F.col("id").cast("bigint").alias("id"),
                                      F.lit(1).alias("pref"), "last_scraped", "name", "price"))
           .where(F.col("id").isNotNull()))
    # Ordering key with NULL text as the smallest value, then the row itself.
    key = F.struct(F.coalesce("last_scraped", F.lit("")).alias("k1"), "pref",
                   F.coalesce("name", F.lit("")).alias("k2"),
                   F.coalesce("price", F.lit("")).alias("k3"), "last_scraped", "name", "price")
    win = obs.groupBy("id").agg(F.max(key).alias("w"), F.count(F.lit(1)).alias("observations"))
    return win.select("id", F.when(F.col("w.pref") == 1, "latest").otherwise("historical")
                      .alias("source"), F.col("w.last_scraped").alias("last_scraped"),
                      "observations", F.col("w.name").alias("name"),
                      F.col("w.price").alias("price"))


def duplicate_id_report(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Observation keys (feed, id, last_scraped) with several rows, and their distinct rows."""
    def one(df: DataFrame, feed: str) -> DataFrame:
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return whole.groupBy(F.col("id").cast("string").alias("id"), "last_scraped").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
            .where(F.col("rows") > 1).select(F.lit(feed).alias("feed"), "id", "last_scraped",
                                             F.col("rows").cast("bigint").alias("rows"),
                                             "distinct_rows")
    return one(historical, "historical").unionByName(one(latest, "latest"))


def new_listings_per_scrape(historical: DataFrame) -> DataFrame:
    """Distinct listings per scrape date and how many of them are seen for the first time."""
    pairs = (_valid(historical).where(F.col("last_scraped").isNotNull())
             .select(F.col("_lid").alias("id"), "last_scraped").distinct())
    first = F.min("last_scraped").over(Window.partitionBy("id"))
    flagged = pairs.withColumn("_new", F.col("last_scraped") == first)
    return flagged.groupBy("last_scraped").agg(F.count(F.lit(1)).alias("listings"),
                                               F.count_if("_new").alias("new_listings"))


def host_consistency_report(historical: DataFrame) -> DataFrame:
    """Hosts whose repeated host fields disagree, with distinct values of each (NULL counts)."""
    def values(c: str) -> Column:
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")
    out = historical.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        values("host_name").alias("names"), values("host_since").alias("since_values"),
        values("host_is_superhost").alias("superhost_values"))
    return out.where((F.col("names") > 1) | (F.col("since_values") > 1)
                     | (F.col("superhost_values") > 1))


def host_listing_count_check(historical: DataFrame) -> DataFrame:
    """Hosts whose reported listing count disagrees with the listings seen in the same scrape.

    Per (host_id, scrape date): ``reported`` is the largest parsed
    ``calculated_host_listings_count`` among the host's rows, ``seen`` the distinct valid
    listing ids of the host in that scrape; rows where both are known and differ.
    """
    valid = _valid(historical).where(F.col("host_id").isNotNull())
    per = valid.groupBy("host_id", "last_scraped").agg(
        F.max(parse_integer("calculated_host_listings_count", "int")).alias("reported"),
        F.count_distinct("_lid").alias("seen"))
    return per.where(F.col("reported").isNotNull() & (F.col("reported") != F.col("seen"))) \
        .withColumn("difference", F.col("reported") - F.col("seen"))


LOADABLE = "loadable"


def quarantine_reason(historical: DataFrame) -> Column:
    """The first failing check of a historical row, or ``loadable``.

    ``bad_id``: the trimmed id is not a whole number fitting 64 bits; ``bad_coordinates``:
    latitude or longitude missing or not a number; ``bad_price``: a price that is present but
    not a number after dropping '$' and ','.
    """
    price = F.col("price")
    return (F.when(whole_number("id").isNull(), F.lit("bad_id"))
            .when(parse_double("latitude").isNull() | parse_double("longitude").isNull(),
                  F.lit("bad_coordinates"))
            .when(price.isNotNull() & parse_double(price, strip="$,").isNull(), F.lit("bad_price"))
            .otherwise(F.lit(LOADABLE)))


def split_quarantine(historical: DataFrame, root: str, mode: str = "errorifexists") -> DataFrame:
    """Writes every historical row exactly once, into ``reason=loadable`` or a quarantine folder.

    One pass and one write: rows are partitioned by their reason, so the loadable rows
    (``<root>/reason=loadable``, columns unchanged) and each quarantine reason get their own
    folder. Returns the quarantined rows: col0, id, last_scraped and reason.
    """
    historical.withColumn("reason", quarantine_reason(historical)).write.mode(mode) \
        .partitionBy("reason").parquet(root)
    spark = historical.sparkSession
    full = StructType(list(historical.schema.fields) + [StructField("reason", StringType())])
    out = spark.read.schema(full).parquet(root)
    return out.where(F.col("reason") != LOADABLE).select("col0", "id", "last_scraped", "reason")


# ---------------------------------------------------------------------------------------------
# Jobs reading a folder of feeds.

def _h(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.listing_history(spark, folder)


def _l(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.listing_latest(spark, folder)


def host_portfolio_job(spark: SparkSession, folder: str) -> DataFrame:
    return host_portfolio(_h(spark, folder))


def price_history_per_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_history_per_listing(_h(spark, folder))


def price_change_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_change_events(_h(spark, folder))


def amenity_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return amenity_counts(_h(spark, folder), _l(spark, folder))


def host_verification_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return host_verification_counts(_h(spark, folder))


def approx_distinct_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_listings(_h(spark, folder))


def approx_distinct_row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_row_count(_h(spark, folder), _l(spark, folder))


def approx_top_hosts_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_hosts(_h(spark, folder))


def null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts(_h(spark, folder), _l(spark, folder))


def distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(_h(spark, folder))


def column_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_means(_h(spark, folder))


def filtered_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return filtered_mean(_h(spark, folder))


def value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(_h(spark, folder), _l(spark, folder))


def profile_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_feeds(_h(spark, folder), _l(spark, folder))


def top_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_values(_h(spark, folder), _l(spark, folder))


def null_counts_by_scrape_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts_by_scrape(_h(spark, folder))


def feed_schema_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_schema_diff(_h(spark, folder), _l(spark, folder))


def missing_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_rows(_h(spark, folder))


def valid_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return valid_rows(_h(spark, folder))


def cast_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return cast_columns(_h(spark, folder))


def fill_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_mode(_h(spark, folder))


def fill_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_by_group(_l(spark, folder))


def normalize_rating_scales_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_rating_scales(_h(spark, folder), _l(spark, folder))


def cross_feed_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_feed_overlap(_h(spark, folder), _l(spark, folder))


def listing_latest_observation_job(spark: SparkSession, folder: str) -> DataFrame:
    return listing_latest_observation(_h(spark, folder), _l(spark, folder))


def duplicate_id_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_id_report(_h(spark, folder), _l(spark, folder))


def new_listings_per_scrape_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_listings_per_scrape(_h(spark, folder))


def host_consistency_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return host_consistency_report(_h(spark, folder))


def host_listing_count_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return host_listing_count_check(_h(spark, folder))


def quarantine_unparseable_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_quarantine(_h(spark, folder), new_folder(spark, "historical-split"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names).

_VID = S.whole_id("id")
_VALID = f"(SELECT *, {_VID} AS lid FROM listing_history WHERE {_VID} IS NOT NULL)"

# Portfolio of each host.
HOST_PORTFOLIO_SQL = (
    f"WITH v AS {_VALID}\n"
    "SELECT host_id, count(DISTINCT lid) AS listings, count(*) AS rows, "
    "min(last_scraped) AS first_scraped, max(last_scraped) AS last_scraped, "
    "CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM v) AS share FROM v GROUP BY host_id")

_PRICE = S.dbl(S.q("price"), "$,")
# Price range and scrape span per listing.
PRICE_HISTORY_PER_LISTING_SQL = (
    f"SELECT lid AS id, count(DISTINCT last_scraped) AS scrapes, min(last_scraped) AS "
    f"first_scraped, max(last_scraped) AS last_scraped, min({_PRICE}) AS min_price, "
    f"max({_PRICE}) AS max_price, count(*) AS rows FROM {_VALID} GROUP BY lid")

# Price changes between consecutive scrape dates.
PRICE_CHANGE_EVENTS_SQL = (
    f"WITH d AS (SELECT lid AS id, last_scraped, min({_PRICE}) AS price FROM {_VALID} "
    f"WHERE last_scraped IS NOT NULL GROUP BY ALL),\n"
    "s AS (SELECT id, lag(last_scraped) OVER w AS previous_scraped, lag(price) OVER w AS "
    "previous_price, last_scraped, price FROM d WINDOW w AS (PARTITION BY id ORDER BY "
    "last_scraped))\n"
    "SELECT *, price - previous_price AS change FROM s WHERE previous_price IS NOT NULL AND "
    "price IS NOT NULL AND price <> previous_price")

# Distinct raw values of the coded columns.
DISTINCT_VALUES_SQL = "\nUNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {S.q(c)} AS value FROM listing_history"
    for c in CODED_COLUMNS)

# Exact means of the numeric columns over the values that parse.
COLUMN_MEANS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({S.dbl(S.q(c), '$,' if m else '')}) AS n, "
    f"{S.exact_mean(S.dbl(S.q(c), '$,' if m else ''))} AS mean FROM listing_history"
    for c, m in MEAN_COLUMNS.items())

_MAXN = S.dbl(S.q("maximum_maximum_nights"))
# Means without placeholder values.
FILTERED_MEAN_SQL = (
    f"SELECT 'price' AS column_name, count(p) AS n, {S.exact_mean('p')} AS mean FROM "
    f"(SELECT CASE WHEN {_PRICE} <> 0 THEN {_PRICE} END AS p FROM listing_history)\n"
    f"UNION ALL SELECT 'maximum_maximum_nights', count(p), {S.exact_mean('p')} FROM "
    f"(SELECT CASE WHEN {_MAXN} <> 999999999 THEN {_MAXN} END AS p FROM listing_history)")

# Rows per value of the categorical columns.
VALUE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, CAST({S.q(c)} AS VARCHAR) AS value, "
    f"count(*) AS rows FROM {t} GROUP BY {S.q(c)}"
    for feed, t in (("historical", "listing_history"), ("latest", "listing_latest"))
    for c in CATEGORICAL_COLUMNS)

# Top five neighbourhoods per feed.
TOP_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT * FROM (SELECT '{feed}' AS feed, CAST(row_number() OVER (ORDER BY count(*) DESC, "
    f"neighbourhood) AS INTEGER) AS rank, neighbourhood, count(*) AS rows FROM {t} WHERE "
    f"neighbourhood IS NOT NULL GROUP BY neighbourhood) WHERE rank <= 5"
    for feed, t in (("historical", "listing_history"), ("latest", "listing_latest")))

# NULL share per scrape date.
NULL_COUNTS_BY_SCRAPE_SQL = "\nUNION ALL ".join(
    f"SELECT last_scraped, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "
    f"{S.q(c)} IS NULL) AS nulls, CAST(count(*) FILTER (WHERE {S.q(c)} IS NULL) AS DOUBLE) / "
    f"count(*) AS null_share FROM listing_history GROUP BY last_scraped"
    for c in TRACKED_COLUMNS)

# Historical rows with a NULL price.
MISSING_ROWS_SQL = "SELECT col0, id, last_scraped FROM listing_history WHERE price IS NULL"

# Historical rows with a real maximum nights value.
VALID_ROWS_SQL = (f"SELECT col0, id, last_scraped, {_MAXN} AS maximum_maximum_nights FROM "
                  f"listing_history WHERE {_MAXN} IS NOT NULL AND {_MAXN} <> 999999999")

_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER"}
# Lenient typing of the numeric columns.
CAST_COLUMNS_SQL = "SELECT col0, " + ", ".join(
    (S.whole(S.q(c), _SQL_TYPES[t]) if t in _SQL_TYPES else S.dbl(S.q(c))) + f" AS {S.q(c)}"
    for c, t in CAST_TYPES.items()) + " FROM listing_history"

# Response times filled with the mode.
FILL_MODE_SQL = (
    "WITH m AS (SELECT host_response_time AS v FROM listing_history WHERE host_response_time "
    "IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)\n"
    "SELECT col0, id, last_scraped, coalesce(host_response_time, (SELECT v FROM m)) AS "
    "host_response_time FROM listing_history")

_ACC = S.whole(S.q("accommodates"))
_BATH = S.dbl(S.q("bathrooms"))
# Bathrooms filled per accommodates group.
FILL_BY_GROUP_SQL = (
    f"WITH r AS (SELECT id, last_scraped, {_ACC} AS accommodates, {_BATH} AS bathrooms FROM "
    f"listing_latest),\n"
    f"g AS (SELECT accommodates, round(CAST(sum(CAST(bathrooms AS DECIMAL(38,18))) AS DECIMAL"
    f"(38,18)) / nullif(count(bathrooms), 0)) AS fill FROM r GROUP BY accommodates),\n"
    f"a AS (SELECT round(CAST(sum(CAST(bathrooms AS DECIMAL(38,18))) AS DECIMAL(38,18)) / "
    f"nullif(count(bathrooms), 0)) AS fill FROM r)\n"
    f"SELECT r.id, r.last_scraped, r.accommodates, CAST(coalesce(r.bathrooms, g.fill, "
    f"(SELECT fill FROM a)) AS DOUBLE) AS bathrooms FROM r LEFT JOIN g ON r.accommodates IS NOT "
    f"DISTINCT FROM g.accommodates")

_RATE = S.dbl(S.q("review_scores_rating"))
# Ratings on the 100-point scale.
NORMALIZE_RATING_SCALES_SQL = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(id AS VARCHAR) AS id, last_scraped, CASE WHEN {_RATE} "
    f"BETWEEN 0 AND 5 THEN {_RATE} * 20 WHEN {_RATE} > 5 AND {_RATE} <= 100 THEN {_RATE} END "
    f"AS rating_100 FROM {t}"
    for feed, t in (("historical", "listing_history"), ("latest", "listing_latest")))

# Presence of listing ids in the two feeds.
CROSS_FEED_OVERLAP_SQL = (
    f"WITH h AS (SELECT DISTINCT {_VID} AS id FROM listing_history WHERE {_VID} IS NOT NULL),\n"
    "l AS (SELECT DISTINCT id FROM listing_latest)\n"
    "SELECT 'historical_only' AS presence, (SELECT count(*) FROM h WHERE id NOT IN (SELECT id "
    "FROM l)) AS listings\nUNION ALL SELECT 'latest_only', (SELECT count(*) FROM l WHERE id NOT "
    "IN (SELECT id FROM h))\nUNION ALL SELECT 'both', (SELECT count(*) FROM h WHERE id IN "
    "(SELECT id FROM l))")

# Current observation of each listing across both feeds.
LISTING_LATEST_OBSERVATION_SQL = (
    f"WITH o AS (SELECT {_VID} AS id, 0 AS pref, last_scraped, name, price FROM listing_history "
    f"WHERE {_VID} IS NOT NULL UNION ALL SELECT id, 1, last_scraped, name, price FROM "
    f"listing_latest)\n"
    "SELECT id, CASE WHEN w.pref = 1 THEN 'latest' ELSE 'historical' END AS source, "
    "w.ls AS last_scraped, observations, w.name AS name, w.price AS price FROM (SELECT id, "
    "max({'k1': coalesce(last_scraped, ''), 'pref': pref, 'k2': coalesce(name, ''), "
    "'k3': coalesce(price, ''), 'ls': last_scraped, 'name': name, 'price': price}) AS w, "
    "count(*) AS observations FROM o GROUP BY id)")

# Distinct listings and first sightings per scrape date.
NEW_LISTINGS_PER_SCRAPE_SQL = (
    f"WITH p AS (SELECT DISTINCT lid AS id, last_scraped FROM {_VALID} WHERE last_scraped IS "
    f"NOT NULL), f AS (SELECT id, min(last_scraped) AS first FROM p GROUP BY id)\n"
    "SELECT p.last_scraped, count(*) AS listings, count(*) FILTER (WHERE p.last_scraped = "
    "f.first) AS new_listings FROM p JOIN f USING (id) GROUP BY p.last_scraped")

# Hosts with disagreeing host fields.
HOST_CONSISTENCY_REPORT_SQL = (
    "SELECT * FROM (SELECT host_id, count(DISTINCT host_name) + max(CASE WHEN host_name IS NULL "
    "THEN 1 ELSE 0 END) AS names, count(DISTINCT host_since) + max(CASE WHEN host_since IS NULL "
    "THEN 1 ELSE 0 END) AS since_values, count(DISTINCT host_is_superhost) + max(CASE WHEN "
    "host_is_superhost IS NULL THEN 1 ELSE 0 END) AS superhost_values FROM listing_history "
    "WHERE host_id IS NOT NULL GROUP BY host_id) WHERE names > 1 OR since_values > 1 OR "
    "superhost_values > 1")

_LAT, _LON = S.dbl(S.q("latitude")), S.dbl(S.q("longitude"))
# Quarantined historical rows with their first failing check.
QUARANTINE_UNPARSEABLE_ROWS_SQL = (
    f"SELECT * FROM (SELECT col0, id, last_scraped, CASE WHEN {_VID} IS NULL THEN 'bad_id' "
    f"WHEN {_LAT} IS NULL OR {_LON} IS NULL THEN 'bad_coordinates' WHEN price IS NOT NULL AND "
    f"{_PRICE} IS NULL THEN 'bad_price' ELSE 'loadable' END AS reason FROM listing_history) "
    f"WHERE reason <> 'loadable'")

# NULLs per column of both feeds.
NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, column_name, null_count FROM (UNPIVOT (SELECT count(*) - "
    f"count(COLUMNS(*)) AS '\\0' FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"
    for feed, t in (("historical", "listing_history"), ("latest", "listing_latest")))

# Observation keys with several rows, per feed.
DUPLICATE_ID_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(id AS VARCHAR) AS id, last_scraped, CAST(sum(n) AS BIGINT) "
    f"AS rows, count(*) AS distinct_rows FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) "
    f"GROUP BY id, last_scraped HAVING sum(n) > 1"
    for feed, t in (("historical", "listing_history"), ("latest", "listing_latest")))

_VERIF = ("CASE WHEN host_verifications IS NULL OR trim(host_verifications) = 'None' THEN "
          "CAST([] AS VARCHAR[]) ELSE list_distinct(list_filter(list_transform(string_split("
          "regexp_replace(host_verifications, '^\\s*\\[|\\]\\s*$', '', 'g'), ','), "
          "lambda x: regexp_replace(x, '^[\\s'']+|[\\s'']+$', '', 'g')), lambda x: x <> '')) END")
# Hosts and rows per verification method.
HOST_VERIFICATION_COUNTS_SQL = (
    f"SELECT verification, count(DISTINCT host_id) AS hosts, count(*) AS rows FROM (SELECT "
    f"host_id, unnest({_VERIF}) AS verification FROM listing_history) GROUP BY verification")

_AMEN = ("list_distinct(list_filter(list_transform(regexp_extract_all(regexp_replace(amenities, "
         "'^\\s*[\\{\\[]|[\\}\\]]\\s*$', '', 'g'), '(\"[^\"]*\"|[^,\"]+)+', 0), lambda x: "
         "regexp_replace(replace(x, '\"', ''), '^\\s+|\\s+$', '', 'g')), lambda x: x <> ''))")
# Listings and rows per amenity across both feeds.
AMENITY_COUNTS_SQL = (
    f"WITH src AS (SELECT {_VID} AS lid, amenities FROM listing_history UNION ALL SELECT id, "
    f"amenities FROM listing_latest)\n"
    f"SELECT amenity, count(DISTINCT lid) AS listings, count(*) AS rows FROM (SELECT lid, "
    f"unnest({_AMEN}) AS amenity FROM src WHERE lid IS NOT NULL) GROUP BY amenity")

# Hosts whose reported listing count differs from the listings seen in a scrape.
HOST_LISTING_COUNT_CHECK_SQL = (
    f"SELECT *, reported - seen AS difference FROM (SELECT host_id, last_scraped, "
    f"max({S.whole(S.q('calculated_host_listings_count'))}) AS reported, count(DISTINCT lid) "
    f"AS seen FROM {_VALID} WHERE host_id IS NOT NULL GROUP BY ALL) WHERE reported IS NOT NULL "
    f"AND reported <> seen")

# Column types of both feeds under Spark's names, from DuckDB's catalog of the views.
_SPARK_TYPE = ("CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' "
               "WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
               "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END")
_COLUMNS = (f"SELECT table_name, column_name, column_index AS position, {_SPARK_TYPE} AS t "
            f"FROM duckdb_columns() WHERE table_name IN ('listing_history', 'listing_latest')")

# Columns each feed lacks and columns whose types differ.
FEED_SCHEMA_DIFF_SQL = (
    f"WITH c AS ({_COLUMNS}),\n"
    "h AS (SELECT column_name, t FROM c WHERE table_name = 'listing_history'),\n"
    "l AS (SELECT column_name, t FROM c WHERE table_name = 'listing_latest')\n"
    "SELECT coalesce(h.column_name, l.column_name) AS column_name, h.t AS history_type, "
    "l.t AS latest_type, CASE WHEN l.t IS NULL THEN 'historical_only' WHEN h.t IS NULL THEN "
    "'latest_only' WHEN h.t = l.t THEN 'both_same' ELSE 'both_differ' END AS status "
    "FROM h FULL OUTER JOIN l ON h.column_name = l.column_name")

# Position, type, rows, NULLs and distinct non-NULL values of every column of both feeds.
PROFILE_FEEDS_SQL = f"WITH c AS ({_COLUMNS})\n" + "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(c.position AS INTEGER) AS position, c.column_name, "
    f"c.t AS data_type, (SELECT count(*) FROM {t}) AS rows, n.nulls, d.distinct_values FROM c "
    f"JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM {t}) ON COLUMNS(*) "
    f"INTO NAME column_name VALUE nulls) n USING (column_name) "
    f"JOIN (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) AS '\\0' FROM {t}) ON COLUMNS(*) "
    f"INTO NAME column_name VALUE distinct_values) d USING (column_name) "
    f"WHERE c.table_name = '{t}'"
    for feed, t in (("historical", "listing_history"), ("latest", "listing_latest")))
