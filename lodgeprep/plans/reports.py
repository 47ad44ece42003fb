"""Reports over the clean listings table: prices, seasonality, availability, ratings, geography.

Each report is one grouped aggregate over the clean table (partial aggregation before the
shuffle, so a neighbourhood or room type holding a large share of rows costs no more than any
other). Shares use the grand total as a scalar subquery rather than a window over everything.
Group statistics that must be joined back to rows (price fences) are small per-group tables,
broadcast after an explicit size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeprep.columns import CORE34
from lodgeprep.functions.recode import MONTH_NAMES
from lodgeprep.operators.geo import grid_cell
from lodgeprep.operators.profiling import preview
from lodgeprep.plans import sqlexpr as S
from lodgeprep.plans.cleaning import (CLEAN_LISTINGS_HOSTS_SQL, CLEAN_LISTINGS_SQL,
                                      STANDARD_NUMERIC, apply_rules, clean_listings,
                                      clean_listings_hosts, merged_rows, standard_rules)
from lodgeprep.sources import feeds

# Room types with their own column in the neighbourhood cross-tab, and the column names.
ROOM_TYPE_COLUMNS = {"Entire home/apt": "entire_home", "Private room": "private_room",
                     "Shared room": "shared_room", "Hotel room": "hotel_room"}

# Short month spellings of the latest feed and their full names.
MONTH_ABBREVIATIONS = {"jan": "january", "feb": "february", "mar": "march", "apr": "april",
                       "aug": "august", "sep": "september", "oct": "october",
                       "nov": "november", "dec": "december"}
UNIFIED_CITY = "Rio de Janeiro"


def price_quantiles(clean: DataFrame, by: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Exact lower quantiles of the price per group, with the group's figures.

    Rows are counted per (group, price) first, so a large group reaches the running counts as its
    distinct prices only.
    """
    prices = clean.groupBy(*by, "price").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*by)
    valued = F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0)
    prices = prices.withColumns({"below": F.sum(valued).over(group.orderBy("price")),
                                 "priced": F.sum(valued).over(group)})
    return prices.groupBy(*by).agg(
        F.sum("n").alias("rows"), (F.sum(F.col("price") * F.col("n")) / F.nullif(F.max("priced"), F.lit(0))).alias("mean_price"),
        *[F.min(F.when(F.col("below") >= F.col("priced") * q, F.col("price"))).alias(name)
          for name, q in quantiles.items()],
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def neighbourhood_price_stats(clean: DataFrame) -> DataFrame:
    """Rows and price level (mean, lower median, min, max) per neighbourhood and room type."""
    return price_quantiles(clean, ["neighbourhood", "room_type"], {"median_price": 0.5})


def price_by_month(clean: DataFrame) -> DataFrame:
    """Rows, mean price and mean 30-day availability per month value (exact text)."""
    return clean.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("price").alias("mean_price"),
        F.avg("availability_30").alias("mean_availability_30"))


def availability_summary(clean: DataFrame) -> DataFrame:
    """Mean availability over 30/60/90/365 days and the fully booked 30-day share, per room type."""
    a30 = F.col("availability_30")
    return clean.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(a30).alias("mean_30"),
        F.avg("availability_60").alias("mean_60"), F.avg("availability_90").alias("mean_90"),
        F.avg("availability_365").alias("mean_365"),
        F.try_divide(F.count_if(a30 == 0), F.count(a30)).cast("double").alias("booked_30"))


def superhost_comparison(clean_hosts: DataFrame) -> DataFrame:
    """Rows, mean rating, mean price and instant-booking share per superhost flag text."""
    return clean_hosts.groupBy("host_is_superhost").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("review_scores_rating").alias("mean_rating"),
        F.avg("price").alias("mean_price"),
        (F.count_if(F.col("instant_bookable") == "yes") / F.count(F.lit(1))).alias(
            "share_instant"))


def review_score_distribution(clean: DataFrame) -> DataFrame:
    """Rows and share of all rows per clean 10-point rating (default and out-of-scale included)."""
    total = clean.agg(F.count(F.lit(1))).scalar()
    return clean.groupBy("review_scores_rating").agg(F.count(F.lit(1)).alias("rows")).select(
        "review_scores_rating", "rows", (F.col("rows") / total).alias("share"))


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and 95th percentile per room type, with bounded memory.

    Greenwald-Khanna summaries with rank error at most n / ``accuracy`` per group; every value
    returned is an actual price of the group.
    """
    probs = [0.25, 0.5, 0.75, 0.95]
    q = F.percentile_approx("price", probs, accuracy)
    out = clean.groupBy("room_type").agg(F.count("price").alias("n"), q.alias("_q"))
    return out.select("room_type", "n", *[F.col("_q")[i].alias(name) for i, name in
                                          enumerate(["p25", "p50", "p75", "p95"])])


def sample_listings(clean: DataFrame, seed: int = 0, fraction: float = 0.01) -> DataFrame:
    """Keeps each row with probability ``fraction``, reproducibly under any partitioning.

    The draw is a 64-bit hash of the seed and the row's values (with its NULL positions), mapped
    to [0, 1); every room type (stratum) gets about ``fraction`` of its rows. Rows are unchanged.
    """
    nulls = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0"))
                              for c in clean.columns])
    h = F.xxhash64(F.lit(int(seed)), nulls, *[F.col(c) for c in clean.columns])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return clean.where(u < F.lit(fraction))


def geo_grid_density(clean: DataFrame, cell: float = 0.01) -> DataFrame:
    """Rows, distinct listings and mean price per grid cell named by its south-west corner."""
    located = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(
        grid_cell(F.col("latitude"), cell).alias("cell_lat"),
        grid_cell(F.col("longitude"), cell).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("listings"),
          F.avg("price").alias("mean_price"))


def outlier_prices(clean: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows priced above their room type's fence Q3 + k (Q3 - Q1), with that fence.

    Quartiles are exact lower quantiles per group, found from the rows per distinct price. The
    per-group fences are a small table joined back to the rows.
    """
    fences = price_quantiles(clean, ["room_type"], {"q1": 0.25, "q3": 0.75}).select(F.col("room_type").alias("_rt"),
             (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("fence"))
    joined = clean.join(fences, clean["room_type"].eqNullSafe(fences["_rt"]))
    return joined.where(F.col("price") > F.col("fence")).select("id", "room_type", "price",
                                                                 "fence")


def room_type_by_neighbourhood(clean: DataFrame) -> DataFrame:
    """Cross-tab: per neighbourhood, rows of each main room type, of any other type, and total."""
    rt = F.col("room_type")
    counts = [F.count_if(rt == F.lit(v)).alias(name) for v, name in ROOM_TYPE_COLUMNS.items()]
    other = F.count_if(rt.isNull() | ~rt.isin(list(ROOM_TYPE_COLUMNS))).alias("other")
    return clean.groupBy("neighbourhood").agg(*counts, other, F.count(F.lit(1)).alias("total"))


def unify_vocabulary(clean: DataFrame) -> DataFrame:
    """Maps short month spellings to full names and every spelling of the city to one name.

    Idempotent: full names and the unified city map to themselves.
    """
    m = F.col("month")
    lookup = F.create_map(*[F.lit(x) for kv in MONTH_ABBREVIATIONS.items() for x in kv])
    city = F.lower(F.regexp_replace(F.col("city"), r"^\s+|\s+$", ""))
    return clean.withColumns({
        "month": F.coalesce(F.try_element_at(lookup, m), m),
        "city": F.when(city.isin("rio", "rio de janeiro"), F.lit(UNIFIED_CITY)).otherwise(
            F.col("city")),
    })


def validate_clean_listings(clean: DataFrame) -> DataFrame:
    """Violations of each promise of the clean table, always all eight checks.

    One grouping on all columns yields both the distinct-row count and, weighted by each
    group's size, the row-level checks.
    """
    groups = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    r = F.col("review_scores_rating")
    checks = {
        "name_null": F.col("name").isNull(),
        "host_name_null": F.col("host_name").isNull(),
        "price_null": F.col("price").isNull(),
        "rooms_null": F.col("bathrooms").isNull() | F.col("bedrooms").isNull()
        | F.col("beds").isNull(),
        "rating_out_of_range": r.isNull() | (r < -2) | (r > 10),
        "flag_vocab": F.col("instant_bookable").isNull()
        | ~F.col("instant_bookable").isin("yes", "no"),
        "month_vocab": F.col("month").isNull() | ~F.col("month").isin(MONTH_NAMES),
    }
    aggs = [rows_where(c).alias(name) for name, c in checks.items()]
    aggs.append((F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).cast("bigint")
                .alias("repeated_rows"))
    totals = groups.agg(*aggs)
    names = list(checks) + ["repeated_rows"]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("violations")) for c in names])))


# ---------------------------------------------------------------------------------------------
# Jobs over the clean table built from a folder of feeds.


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_listings(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))


def neighbourhood_price_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return neighbourhood_price_stats(_clean(spark, folder))


def price_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_by_month(_clean(spark, folder))


def availability_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return availability_summary(_clean(spark, folder))


def superhost_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return superhost_comparison(clean_listings_hosts(feeds.listing_history(spark, folder),
                                                     feeds.listing_latest(spark, folder)))


def review_score_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_score_distribution(_clean(spark, folder))


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles(_clean(spark, folder))


def sample_clean_listings(historical: DataFrame, latest: DataFrame, seed: int = 0,
                          fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of the clean table, drawn before the cleaning.

    Cleaning maps each merged raw row to one clean row, so sampling the raw rows and cleaning
    the kept ones gives clean rows unchanged. The draw then reads plain text columns, and the
    sampling filter runs below the de-duplication shuffle: only the sample is shuffled.
    """
    rows = merged_rows(historical, latest, CORE34, ["name", "host_name"])
    kept = sample_listings(rows, seed, fraction)
    return apply_rules(kept, CORE34, standard_rules(), STANDARD_NUMERIC)


def sample_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_clean_listings(feeds.listing_history(spark, folder),
                                 feeds.listing_latest(spark, folder), seed=0)


def geo_grid_density_job(spark: SparkSession, folder: str) -> DataFrame:
    return geo_grid_density(_clean(spark, folder))


def outlier_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return outlier_prices(_clean(spark, folder))


def room_type_by_neighbourhood_job(spark: SparkSession, folder: str) -> DataFrame:
    return room_type_by_neighbourhood(_clean(spark, folder))


def unify_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    return unify_vocabulary(_clean(spark, folder))


def validate_clean_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_clean_listings(_clean(spark, folder))


def preview_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    order = [F.asc_nulls_first(c) for c in ("id", "name", "neighbourhood", "room_type", "price")]
    return preview(_clean(spark, folder), ["id", "name", "neighbourhood", "room_type", "price"],
                   order, 20)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), each over the standard clean table.

_WITH_CLEAN = f"WITH clean AS ({CLEAN_LISTINGS_SQL})\n"

# Price level per neighbourhood and room type.
NEIGHBOURHOOD_PRICE_STATS_SQL = _WITH_CLEAN + (
    "SELECT neighbourhood, room_type, count(*) AS rows, avg(price) AS mean_price, "
    "quantile_disc(price, 0.5) AS median_price, min(price) AS min_price, max(price) AS max_price "
    "FROM clean GROUP BY ALL")

# Rows and means per month value.
PRICE_BY_MONTH_SQL = _WITH_CLEAN + (
    "SELECT month, count(*) AS rows, avg(price) AS mean_price, "
    "avg(availability_30) AS mean_availability_30 FROM clean GROUP BY month")

# Availability per room type.
AVAILABILITY_SUMMARY_SQL = _WITH_CLEAN + (
    "SELECT room_type, count(*) AS rows, avg(availability_30) AS mean_30, "
    "avg(availability_60) AS mean_60, avg(availability_90) AS mean_90, "
    "avg(availability_365) AS mean_365, CAST(count(*) FILTER (WHERE availability_30 = 0) AS "
    "DOUBLE) / nullif(count(availability_30), 0) AS booked_30 FROM clean GROUP BY room_type")

# Superhosts against other hosts in the host-aware clean table.
SUPERHOST_COMPARISON_SQL = (
    f"WITH clean AS ({CLEAN_LISTINGS_HOSTS_SQL})\n"
    "SELECT host_is_superhost, count(*) AS rows, avg(review_scores_rating) AS mean_rating, "
    "avg(price) AS mean_price, CAST(count(*) FILTER (WHERE instant_bookable = 'yes') AS DOUBLE) "
    "/ count(*) AS share_instant FROM clean GROUP BY host_is_superhost")

# Distribution of the clean rating.
REVIEW_SCORE_DISTRIBUTION_SQL = _WITH_CLEAN + (
    "SELECT review_scores_rating, count(*) AS rows, "
    "CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM clean) AS share "
    "FROM clean GROUP BY review_scores_rating")

# Grid cells of 0.01 degree.
GEO_GRID_DENSITY_SQL = _WITH_CLEAN + (
    "SELECT floor(latitude * 100) / 100 AS cell_lat, floor(longitude * 100) / 100 AS cell_lon, "
    "count(*) AS rows, count(DISTINCT id) AS listings, avg(price) AS mean_price FROM clean "
    "WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2")

# Rows above their room type's fence.
OUTLIER_PRICES_SQL = _WITH_CLEAN + (
    ", f AS (SELECT room_type, quantile_disc(price, 0.75) + 3 * (quantile_disc(price, 0.75) - "
    "quantile_disc(price, 0.25)) AS fence FROM clean GROUP BY room_type)\n"
    "SELECT c.id, c.room_type, c.price, f.fence FROM clean c JOIN f ON c.room_type IS NOT "
    "DISTINCT FROM f.room_type WHERE c.price > f.fence")

# Cross-tab of room types per neighbourhood.
ROOM_TYPE_BY_NEIGHBOURHOOD_SQL = _WITH_CLEAN + (
    "SELECT neighbourhood, "
    + ", ".join(f"count(*) FILTER (WHERE room_type = '{v}') AS {n}"
                for v, n in ROOM_TYPE_COLUMNS.items())
    + ", count(*) FILTER (WHERE room_type IS NULL OR room_type NOT IN ("
    + ", ".join(f"'{v}'" for v in ROOM_TYPE_COLUMNS)
    + ")) AS other, count(*) AS total FROM clean GROUP BY neighbourhood")

# One vocabulary for month and city.
UNIFY_VOCABULARY_SQL = _WITH_CLEAN + "SELECT " + ", ".join(
    "CASE " + " ".join(f"WHEN month = '{a}' THEN '{b}'" for a, b in MONTH_ABBREVIATIONS.items())
    + " ELSE month END AS month" if c == "month" else
    "CASE WHEN lower(trim(city)) IN ('rio', 'rio de janeiro') THEN 'Rio de Janeiro' ELSE city "
    "END AS city" if c == "city" else S.q(c) for c in CORE34) + " FROM clean"

# Promise checks of the clean table.
VALIDATE_CLEAN_LISTINGS_SQL = _WITH_CLEAN + (
    "SELECT * FROM (VALUES "
    "('name_null', (SELECT count(*) FROM clean WHERE name IS NULL)), "
    "('host_name_null', (SELECT count(*) FROM clean WHERE host_name IS NULL)), "
    "('price_null', (SELECT count(*) FROM clean WHERE price IS NULL)), "
    "('rooms_null', (SELECT count(*) FROM clean WHERE bathrooms IS NULL OR bedrooms IS NULL OR "
    "beds IS NULL)), "
    "('rating_out_of_range', (SELECT count(*) FROM clean WHERE review_scores_rating IS NULL OR "
    "review_scores_rating < -2 OR review_scores_rating > 10)), "
    "('flag_vocab', (SELECT count(*) FROM clean WHERE instant_bookable IS NULL OR "
    "instant_bookable NOT IN ('yes', 'no'))), "
    "('month_vocab', (SELECT count(*) FROM clean WHERE month IS NULL OR month NOT IN ("
    + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "))), "
    "('repeated_rows', (SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT * "
    "FROM clean)))) AS t(\"check\", violations)")

# First twenty clean rows in the fixed order.
PREVIEW_ROWS_SQL = _WITH_CLEAN + (
    "SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, neighbourhood "
    "NULLS FIRST, room_type NULLS FIRST, price NULLS FIRST) AS INTEGER) AS position, id, name, "
    "neighbourhood, room_type, price FROM clean ORDER BY position LIMIT 20")
