"""The listing cleaning jobs: merge both feeds, remove repeats, repair and type the columns.

``clean_listings`` is the standard job. It projects both feeds to the 34 listing columns, unions
them, drops exact repeated rows, drops rows without a name or host name, parses every number
from its text, fills missing and placeholder values with fixed defaults, rounds, rescales the
rating to 10 points, recodes flags and month numbers, and types the result. The variants differ
in the columns they keep and in a few rules; each is documented on its function.

Plan shape: one scan per feed with the needed columns only, the NULL filters pushed into both
scans, a union, one hash aggregate for the whole-row de-duplication (partial aggregation before
the shuffle collapses heavily repeated rows), then a single projection of built-in expressions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.columns import CORE34, DETAIL41, HOST38, LATEST34, WIDE51
from lodgeprep.functions.parsing import (parse_double, strip_blanks, text_to_decimal, text_to_double,
                                         text_to_integer, text_to_rounded, with_number_text)
from lodgeprep.functions.recode import (MONTH_NAMES, flag_to_label, month_name, month_title, recode,
                                        replace_values, rescale_score)
from lodgeprep.operators.impute import fitted_statistic, replace_sentinels
from lodgeprep.operators.rows import drop_duplicates, drop_missing, drop_rare_duplicates, union_feeds
from lodgeprep.operators.schema import as_text, backfill_columns, conform_schema, select_columns
from lodgeprep.plans import sqlexpr as S
from lodgeprep.sources import feeds
from lodgeprep.sources.files import write_parquet
from lodgeprep.sources.workspace import new_folder

# Fixed repair values of the standard job, by column.
PRICE_DEFAULT = 542.0              # missing or zero price
RATING_DEFAULT = 7                 # missing rating, on the 10-point scale
NIGHTS_MAX_PLACEHOLDER = 999999999  # "no maximum" placeholder of maximum_maximum_nights
STANDARD_FILLS = {
    "host_response_time": "within an hour",
    "neighbourhood": "Unknown",
    "city": "Rio",
    "security_deposit": 0.0,
    "extra_people": 0,
    "bathrooms": 1,
    "bedrooms": 1,
    "beds": 3,
    "minimum_minimum_nights": 5,
    "maximum_maximum_nights": 1104,
}

# Cancellation policy recode of the detailed job; every other value, NULL included, gets DEFAULT.
POLICY_RECODE = {"strict_14_with_grace_period": "within_15_days", "flexible": "flexible"}
POLICY_DEFAULT = "10%_of_cancellation_charges"

# Domains of the six columns the latest feed lacks, drawn per row when harmonising it.
BACKFILL_DOMAINS = {
    "security_deposit": [0, 900, 333, 100, 161, 200, 678, 567, 500, 200, 108, 372, 417, 1000,
                         800, 713],
    "guests_included": [1, 2, 3],
    "extra_people": [1, 2, 3],
    "cancellation_policy": ["flexible", "within_15_days", "10%_of_cancellation_charges"],
    "month": ["jan", "feb", "mar", "apr", "may", "june", "july", "aug", "sep", "oct", "nov",
              "dec"],
}
HARMONIZED_CITY = "Rio de Janeiro"

_INT_TRUNCATED = ["accommodates", "guests_included", "availability_30", "availability_60",
                  "availability_90", "availability_365", "number_of_reviews",
                  "calculated_host_listings_count"]


def project_union(historical: DataFrame, latest: DataFrame, columns: list[str]) -> DataFrame:
    """Both feeds projected to ``columns`` as text, in that order, and unioned (all rows)."""
    return union_feeds([as_text(select_columns(historical, columns)),
                        as_text(select_columns(latest, columns))], columns)


def _n(c: str) -> Column:
    """The validated number text of column ``c`` (added by ``with_number_text``)."""
    return F.col(f"_n_{c}")


# Numeric columns of the standard rules, with the characters stripped before parsing.
STANDARD_NUMERIC = {
    "id": "", "host_listings_count": "", "latitude": "", "longitude": "", "price": "$,",
    "security_deposit": "$,", "extra_people": "$,", "review_scores_rating": "", "month": "",
    "maximum_maximum_nights": "", "bathrooms": "", "bedrooms": "", "beds": "",
    "minimum_minimum_nights": "", **{c: "" for c in _INT_TRUNCATED},
}


def standard_rules(price_fill: Column | None = None,
                   fractional_extra_people: bool = False) -> dict[str, Column]:
    """Per-column expressions of the standard cleaning, over the projected text columns."""
    if price_fill is None:
        return dict(_fixed_standard_rules(fractional_extra_people))
    return _build_standard_rules(price_fill, fractional_extra_people)


@lru_cache(maxsize=4)
def _fixed_standard_rules(fractional_extra_people: bool) -> dict[str, Column]:
    # The fixed rules are built once per process: building them is many JVM calls.
    return _build_standard_rules(None, fractional_extra_people)


def _build_standard_rules(price_fill: Column | None,
                          fractional_extra_people: bool) -> dict[str, Column]:
    c = F.col
    price = text_to_double(_n("price"))
    rules = {
        "id": text_to_integer(_n("id"), "bigint"),
        "host_response_time": F.coalesce(c("host_response_time"),
                                         F.lit(STANDARD_FILLS["host_response_time"])),
        "host_listings_count": text_to_rounded(_n("host_listings_count")),
        "neighbourhood": F.coalesce(c("neighbourhood"), F.lit(STANDARD_FILLS["neighbourhood"])),
        "city": F.coalesce(c("city"), F.lit(STANDARD_FILLS["city"])),
        "latitude": text_to_double(_n("latitude")),
        "longitude": text_to_double(_n("longitude")),
        "price": F.coalesce(F.when(price != 0, price),
                            F.lit(PRICE_DEFAULT) if price_fill is None else price_fill),
        "security_deposit": F.coalesce(text_to_double(_n("security_deposit")),
                                       F.lit(STANDARD_FILLS["security_deposit"])),
        "review_scores_rating": F.coalesce(
            rescale_score("review_scores_rating", number=_n("review_scores_rating")),
            F.lit(RATING_DEFAULT)),
        "instant_bookable": flag_to_label("instant_bookable", missing="yes"),
        "month": month_name("month", number=_n("month")),
        "maximum_maximum_nights": F.coalesce(
            F.round(replace_sentinels(text_to_decimal(_n("maximum_maximum_nights")),
                                      [NIGHTS_MAX_PLACEHOLDER], F.lit(None)), 0).try_cast("int"),
            F.lit(STANDARD_FILLS["maximum_maximum_nights"])),
    }
    for name in ("bathrooms", "bedrooms", "beds", "minimum_minimum_nights"):
        rules[name] = F.coalesce(text_to_rounded(_n(name)), F.lit(STANDARD_FILLS[name]))
    if fractional_extra_people:
        rules["extra_people"] = F.coalesce(text_to_double(_n("extra_people")), F.lit(0.0))
    else:
        rules["extra_people"] = F.coalesce(text_to_rounded(_n("extra_people")),
                                           F.lit(STANDARD_FILLS["extra_people"]))
    for name in _INT_TRUNCATED:
        rules[name] = text_to_integer(_n(name), "int")
    return rules


def apply_rules(df: DataFrame, columns: list[str], rules: dict[str, Column],
                numeric: dict[str, str]) -> DataFrame:
    """Validates the numeric text once, then one projection of each column through its rule."""
    staged = with_number_text(df, {c: s for c, s in numeric.items() if c in df.columns})
    return staged.select(*[(rules[c] if c in rules else F.col(c)).alias(c) for c in columns])


def merged_rows(historical: DataFrame, latest: DataFrame, columns: list[str],
                required: list[str]) -> DataFrame:
    """Projection, union, whole-row de-duplication, then the drop of incomplete rows.

    De-duplication runs on the raw projected text, before any repair, so rows that cleaning
    would make equal both survive.
    """
    return drop_missing(drop_duplicates(project_union(historical, latest, columns)), required)


def clean_listings(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """The standard clean table: 34 typed listing columns from both feeds."""
    rows = merged_rows(historical, latest, CORE34, ["name", "host_name"])
    return apply_rules(rows, CORE34, standard_rules(), STANDARD_NUMERIC)


def clean_listings_fitted(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Standard cleaning with a fitted price fill and a fractional ``extra_people``.

    The price fill is the mean of all parsed non-zero prices of the surviving rows, truncated
    toward zero; it is computed exactly (decimal sum over count) as one scalar aggregate.
    """
    rows = merged_rows(historical, latest, CORE34, ["name", "host_name"])
    fill = fitted_statistic(rows, parse_double("price", strip="$,"), "trunc", [0])
    rules = standard_rules(price_fill=fill, fractional_extra_people=True)
    return apply_rules(rows, CORE34, rules, STANDARD_NUMERIC)


def clean_listings_hosts(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Standard cleaning over 38 columns: host status and dates kept, and required.

    Rows without ``host_is_superhost`` or ``host_since`` are dropped too; a missing
    ``last_review`` becomes the text ``NA``. The other added columns stay as text.
    """
    rows = merged_rows(historical, latest, HOST38,
                       ["name", "host_name", "host_is_superhost", "host_since"])
    rules = standard_rules()
    rules["last_review"] = F.coalesce(F.col("last_review"), F.lit("NA"))
    return apply_rules(rows, HOST38, rules, STANDARD_NUMERIC)


_DETAILED_DOUBLES = ["host_listings_count", "latitude", "longitude", "bathrooms", "bedrooms",
                     "beds", "review_scores_rating", "review_scores_accuracy",
                     "review_scores_cleanliness", "review_scores_checkin",
                     "review_scores_communication", "review_scores_location",
                     "review_scores_value", "minimum_minimum_nights", "maximum_maximum_nights"]
DETAILED_NUMERIC = {"id": "", "security_deposit": "$,", "price": "$,", "extra_people": "$,",
                    "month": "", **{c: "" for c in _DETAILED_DOUBLES},
                    **{c: "" for c in _INT_TRUNCATED}}


def detailed_rules() -> dict[str, Column]:
    return dict(_detailed_rules())


@lru_cache(maxsize=1)
def _detailed_rules() -> dict[str, Column]:
    c = F.col
    rules: dict[str, Column] = {
        "id": text_to_integer(_n("id"), "bigint"),
        "host_response_time": F.coalesce(F.nullif(c("host_response_time"), F.lit("")),
                                         F.lit("within a few hours")),
        "security_deposit": F.coalesce(text_to_double(_n("security_deposit")), F.lit(0.0)),
        "price": text_to_double(_n("price")),
        "extra_people": text_to_double(_n("extra_people")),
        "instant_bookable": flag_to_label("instant_bookable", missing="yes"),
        "cancellation_policy": recode("cancellation_policy", POLICY_RECODE, POLICY_DEFAULT),
        "month": month_title("month", number=_n("month")),
    }
    for name in _DETAILED_DOUBLES:
        rules[name] = text_to_double(_n(name))
    for name in _INT_TRUNCATED:
        rules[name] = text_to_integer(_n(name), "int")
    return rules


def clean_listings_detailed(historical: DataFrame) -> DataFrame:
    """Types and recodes the historical feed's 41 detailed columns, keeping every row.

    No de-duplication and no row drops; rooms, nights and scores keep their fractions and the
    rating is not rescaled. Missing deposit becomes 0, missing or empty response time
    ``within a few hours``, the policy is recoded to three values and the month to its
    capitalised name.
    """
    return apply_rules(select_columns(historical, DETAIL41), DETAIL41, detailed_rules(),
                       DETAILED_NUMERIC)


_DETAILED_TYPES = {"id": "bigint", "price": "double", "security_deposit": "double", "extra_people": "double",
                   **{c: "double" for c in _DETAILED_DOUBLES}, **{c: "int" for c in _INT_TRUNCATED}}


def merge_detailed_feeds(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Both feeds in the 41 detailed columns, exact repeated rows dropped, typed by
    ``clean_listings_detailed``'s rules.

    The latest feed is partly recoded already, so its own policy and month texts are known too.
    Missing minimum nights take the exact mean of all parsed values, rounded half to even.
    """
    rows = drop_rare_duplicates(project_union(historical, latest, DETAIL41),
                                [c for c in DETAIL41 if c not in ("description", "amenities")])
    plain = {c: F.translate(c, "$,", "") for c in ("price", "security_deposit", "extra_people")}
    month = F.lower(strip_blanks("month"))
    texts = {m: name for m, name in zip(BACKFILL_DOMAINS["month"], MONTH_NAMES, strict=True)}
    typed = conform_schema(rows.withColumns(plain), ", ".join(f"{c} {t}" for c, t in _DETAILED_TYPES.items()))
    nights = F.col("minimum_minimum_nights")
    return typed.withColumns({
        "host_response_time": F.coalesce(F.nullif("host_response_time", F.lit("")), F.lit("within a few hours")),
        "security_deposit": F.coalesce("security_deposit", F.lit(0.0)),
        "instant_bookable": flag_to_label("instant_bookable", missing="yes"),
        "cancellation_policy": recode("cancellation_policy", POLICY_RECODE | {
            v: v for v in POLICY_RECODE.values()}, POLICY_DEFAULT),
        "month": F.coalesce(month_title("month"), F.initcap(replace_values(F.when(month.isin(list(texts)), month), texts))),
        "minimum_minimum_nights": F.coalesce(nights, fitted_statistic(typed, nights, "half_even")),
    })


def clean_listings_availability(historical: DataFrame) -> DataFrame:
    """The 51-column availability view: label availability, fill missing minimum nights.

    ``has_availability`` t/f becomes yes/no, missing or empty becomes no. Minimum nights are
    parsed and a missing value takes the exact mean of the parsed values, rounded half to even.
    Every other column stays as text.
    """
    rows = select_columns(historical, WIDE51)
    nights = parse_double("minimum_minimum_nights")
    fill = fitted_statistic(rows, nights, "half_even")
    rules = {
        "has_availability": flag_to_label("has_availability", missing="no"),
        "minimum_minimum_nights": F.coalesce(nights, fill),
    }
    return apply_rules(rows, WIDE51, rules, {})


def harmonize_latest(latest: DataFrame, seed: int = 0) -> DataFrame:
    """Gives the latest feed the historical 40-column shape.

    Keeps its 34 shared columns unchanged and adds the six it lacks: a fixed city, and stand-in
    values drawn from fixed domains. Each draw hashes the seed, the column name and the row's 34
    values, so equal rows get equal values on any partitioning. The values are synthetic.
    """
    base = select_columns(latest, LATEST34)
    out = backfill_columns(base, BACKFILL_DOMAINS, LATEST34, seed)
    out = out.withColumns({
        "security_deposit": F.col("security_deposit").cast("int"),
        "guests_included": F.col("guests_included").cast("int"),
        "extra_people": F.col("extra_people").cast("int"),
        "city": F.lit(HARMONIZED_CITY),
    })
    return out


def feed_audit(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Total and distinct whole rows of two text frames and of their union, in one shuffle.

    Rows are grouped once on all columns with a per-feed row count; every figure is then a
    sum over those groups. NULLs compare equal and text compares exactly.
    """
    cols = left.columns
    tagged = union_feeds([left.withColumn("_in_left", F.lit(1)),
                          right.withColumn("_in_left", F.lit(0))], cols + ["_in_left"])
    groups = tagged.groupBy(*cols).agg(F.sum("_in_left").alias("nl"),
                                       F.count(F.lit(1)).alias("n"))
    totals = groups.agg(
        F.sum("nl").alias("rl"), F.sum(F.col("n") - F.col("nl")).alias("rr"),
        F.count_if(F.col("nl") > 0).alias("dl"), F.count_if(F.col("n") > F.col("nl")).alias("dr"),
        F.sum("n").alias("ru"), F.count(F.lit(1)).alias("du"))

    def row(name: str, r: str, d: str) -> Column:
        return F.struct(F.lit(name).alias("feed"),
                        F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows"),
                        F.col(d).cast("bigint").alias("distinct_rows"))
    return totals.select(F.inline(F.array(row(left_name, "rl", "dl"), row(right_name, "rr", "dr"),
                                          row("union", "ru", "du"))))


def merge_audit(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Total and distinct rows of each feed, projected to the 34 columns as text, and their union."""
    return feed_audit(as_text(select_columns(historical, CORE34)),
                      as_text(select_columns(latest, CORE34)), "historical", "latest")


def merge_harmonized_feeds(historical: DataFrame, latest: DataFrame, seed: int = 0) -> DataFrame:
    """Audit of the merge of the historical feed with the harmonised latest feed (40 columns)."""
    harmonized = harmonize_latest(latest, seed)
    cols = harmonized.columns
    return feed_audit(as_text(select_columns(historical, cols)), as_text(harmonized),
                      "historical", "harmonized_latest")


def clean_feed_contribution(historical: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows each feed brings to the clean table, and how many each step removes.

    Steps: ``input`` rows; ``after_repeats`` distinct projected rows, each counted once, for the
    historical feed when it occurs there and else for the latest; ``after_drops`` those with a
    name and a host name. One grouping of the union on all 34 columns gives every figure.
    """
    h = as_text(select_columns(historical, CORE34)).withColumn("_h", F.lit(1))
    l_ = as_text(select_columns(latest, CORE34)).withColumn("_h", F.lit(0))
    groups = (union_feeds([h, l_], CORE34 + ["_h"])
              .groupBy(*CORE34)
              .agg(F.sum("_h").alias("nh"), F.count(F.lit(1)).alias("n")))
    complete = F.col("name").isNotNull() & F.col("host_name").isNotNull()
    in_h = F.col("nh") > 0
    t = groups.agg(
        F.sum("nh").alias("ih"), F.sum(F.col("n") - F.col("nh")).alias("il"),
        F.count_if(in_h).alias("rh"), F.count_if(~in_h).alias("rl"),
        F.count_if(in_h & complete).alias("dh"), F.count_if(~in_h & complete).alias("dl"))
    def row(feed: str, step: str, col: str) -> Column:
        return F.struct(F.lit(feed).alias("feed"), F.lit(step).alias("step"),
                        F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias("rows"))
    return t.select(F.inline(F.array(
        row("historical", "input", "ih"), row("historical", "after_repeats", "rh"),
        row("historical", "after_drops", "dh"), row("latest", "input", "il"),
        row("latest", "after_repeats", "rl"), row("latest", "after_drops", "dl"))))


# ---------------------------------------------------------------------------------------------
# Jobs: read the feeds from a folder of tables and run the plans above.


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)


def clean_listings_job(spark: SparkSession, folder: str, output: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Cleans both feeds of ``folder`` and writes the clean zone as Parquet at ``output``.

    Fails when ``output`` exists unless ``mode='overwrite'``. Returns the written zone.
    """
    output = output or new_folder(spark, "clean-zone")
    write_parquet(clean_listings(*_feeds(spark, folder)), output, mode=mode)
    return spark.read.parquet(output)


def clean_listings_fitted_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_listings_fitted(*_feeds(spark, folder))


def clean_listings_hosts_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_listings_hosts(*_feeds(spark, folder))


def clean_listings_detailed_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_listings_detailed(feeds.listing_history(spark, folder))


def merge_detailed_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_detailed_feeds(*_feeds(spark, folder))


def clean_listings_availability_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_listings_availability(feeds.listing_history(spark, folder))


def harmonize_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return harmonize_latest(feeds.listing_latest(spark, folder), seed=0)


def merge_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_audit(*_feeds(spark, folder))


def merge_harmonized_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_harmonized_feeds(*_feeds(spark, folder), seed=0)


def clean_feed_contribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_feed_contribution(*_feeds(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).


def _standard_sql_rules(price_fill: str = str(PRICE_DEFAULT), fractional_extra: bool = False,
                        ) -> dict[str, str]:
    q = S.q
    price = S.dbl(q("price"), "$,")
    months = "[" + ", ".join(f"'{m}'" for m in
                             ["january", "february", "march", "april", "may", "june", "july",
                              "august", "september", "october", "november", "december"]) + "]"
    m = S.whole(q("month"))
    mx = S.dec(q("maximum_maximum_nights"))
    r = {
        "id": S.whole(q("id"), "BIGINT"),
        "host_response_time": "coalesce(host_response_time, 'within an hour')",
        "host_listings_count": S.rnd(q("host_listings_count")),
        "neighbourhood": "coalesce(neighbourhood, 'Unknown')",
        "city": "coalesce(city, 'Rio')",
        "latitude": S.dbl(q("latitude")),
        "longitude": S.dbl(q("longitude")),
        "price": f"coalesce(CASE WHEN {price} <> 0 THEN {price} END, {price_fill})",
        "security_deposit": f"coalesce({S.dbl(q('security_deposit'), '$,')}, 0.0)",
        "review_scores_rating":
            f"coalesce(TRY_CAST(floor(({S.dbl(q('review_scores_rating'))} - 10.0) / 9.0) "
            f"AS INTEGER), 7)",
        "instant_bookable": "CASE WHEN instant_bookable = 't' THEN 'yes' WHEN instant_bookable "
                            "= 'f' THEN 'no' WHEN instant_bookable IS NULL OR instant_bookable "
                            "= '' THEN 'yes' ELSE instant_bookable END",
        "month": f"CASE WHEN {m} BETWEEN 1 AND 12 THEN {months}[{m}] ELSE month END",
        "maximum_maximum_nights":
            f"coalesce(TRY_CAST(round(CASE WHEN {mx} = 999999999 THEN NULL ELSE {mx} END) "
            f"AS INTEGER), 1104)",
        "bathrooms": f"coalesce({S.rnd(q('bathrooms'))}, 1)",
        "bedrooms": f"coalesce({S.rnd(q('bedrooms'))}, 1)",
        "beds": f"coalesce({S.rnd(q('beds'))}, 3)",
        "minimum_minimum_nights": f"coalesce({S.rnd(q('minimum_minimum_nights'))}, 5)",
        "extra_people": (f"coalesce({S.dbl(q('extra_people'), '$,')}, 0.0)" if fractional_extra
                         else f"coalesce({S.rnd(q('extra_people'), 'INTEGER', '$,')}, 0)"),
    }
    for name in _INT_TRUNCATED:
        r[name] = S.whole(q(name))
    return r


def _select(rules: dict[str, str], columns: list[str]) -> str:
    return ",\n  ".join(f"{rules.get(c, S.q(c))} AS {S.q(c)}" for c in columns)


def _merged_sql(columns: list[str], required: list[str]) -> str:
    cols = S.text_cols(columns)
    req = " AND ".join(f"{S.q(c)} IS NOT NULL" for c in required)
    return (f"SELECT * FROM (SELECT DISTINCT * FROM (SELECT {cols} FROM listing_history "
            f"UNION ALL SELECT {cols} FROM listing_latest)) WHERE {req}")


# Clean table of the standard job.
CLEAN_LISTINGS_SQL = (f"SELECT {_select(_standard_sql_rules(), CORE34)}\n"
                      f"FROM ({_merged_sql(CORE34, ['name', 'host_name'])})")

_FITTED_PRICE = S.dbl(S.q("price"), "$,")
# Clean table with the fitted (truncated mean) price fill and fractional extra_people.
CLEAN_LISTINGS_FITTED_SQL = (
    f"WITH m AS ({_merged_sql(CORE34, ['name', 'host_name'])}),\n"
    f"f AS (SELECT trunc(CAST(sum(CAST(p AS DECIMAL(38,18))) AS DOUBLE) / nullif(count(p), 0)) "
    f"AS fill FROM (SELECT CASE WHEN {_FITTED_PRICE} <> 0 THEN {_FITTED_PRICE} END AS p FROM m))\n"
    f"SELECT {_select(_standard_sql_rules('(SELECT fill FROM f)', True), CORE34)}\nFROM m")

_HOST_RULES = dict(_standard_sql_rules(), last_review="coalesce(last_review, 'NA')")
# Clean table of the host-aware variant (38 columns).
CLEAN_LISTINGS_HOSTS_SQL = (
    f"SELECT {_select(_HOST_RULES, HOST38)}\nFROM "
    f"({_merged_sql(HOST38, ['name', 'host_name', 'host_is_superhost', 'host_since'])})")


def _detailed_sql_rules() -> dict[str, str]:
    q = S.q
    titles = "[" + ", ".join(f"'{m}'" for m in
                             ["January", "February", "March", "April", "May", "June", "July",
                              "August", "September", "October", "November", "December"]) + "]"
    m = S.whole(q("month"))
    r = {
        "id": S.whole(q("id"), "BIGINT"),
        "host_response_time": "coalesce(nullif(host_response_time, ''), 'within a few hours')",
        "security_deposit": f"coalesce({S.dbl(q('security_deposit'), '$,')}, 0.0)",
        "price": S.dbl(q("price"), "$,"),
        "extra_people": S.dbl(q("extra_people"), "$,"),
        "instant_bookable": _standard_sql_rules()["instant_bookable"],
        "cancellation_policy": "CASE WHEN cancellation_policy = 'strict_14_with_grace_period' "
                               "THEN 'within_15_days' WHEN cancellation_policy = 'flexible' "
                               "THEN 'flexible' ELSE '10%_of_cancellation_charges' END",
        "month": f"CASE WHEN {m} BETWEEN 1 AND 12 THEN {titles}[{m}] END",
    }
    for name in ("host_listings_count", "latitude", "longitude", "bathrooms", "bedrooms", "beds",
                 "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                 "review_scores_checkin", "review_scores_communication",
                 "review_scores_location", "review_scores_value", "minimum_minimum_nights",
                 "maximum_maximum_nights"):
        r[name] = S.dbl(q(name))
    for name in _INT_TRUNCATED:
        r[name] = S.whole(q(name))
    return r


# Detailed 41-column typing of the historical feed, every row kept.
CLEAN_LISTINGS_DETAILED_SQL = f"SELECT {_select(_detailed_sql_rules(), DETAIL41)}\nFROM listing_history"

_DETAILED_RULES = _detailed_sql_rules()
_MERGED_RULES = _DETAILED_RULES | {
    "cancellation_policy": f"CASE WHEN cancellation_policy = 'within_15_days' THEN cancellation_policy "
                           f"ELSE {_DETAILED_RULES['cancellation_policy']} END",
    "month": f"coalesce({_DETAILED_RULES['month']}, CASE lower({S.trimmed('month')}) "
             + " ".join(f"WHEN '{m}' THEN '{name.capitalize()}'" for m, name in
                        zip(BACKFILL_DOMAINS["month"], MONTH_NAMES, strict=True)) + " END)",
    "minimum_minimum_nights": f"coalesce({S.dbl('minimum_minimum_nights')}, (SELECT round_even("
                              f"{S.exact_mean(S.dbl('minimum_minimum_nights'))}, 0) FROM m))",
}
_DETAILED_TEXT = S.text_cols(DETAIL41)
# Both feeds in the detailed shape, repeats dropped, minimum nights filled.
MERGE_DETAILED_FEEDS_SQL = (
    f"WITH m AS (SELECT {_DETAILED_TEXT} FROM listing_history UNION SELECT {_DETAILED_TEXT} FROM listing_latest)\n"
    f"SELECT {_select(_MERGED_RULES, DETAIL41)}\nFROM m")

_NIGHTS = S.dbl(S.q("minimum_minimum_nights"))
# The 51-column availability view with fitted minimum nights.
CLEAN_LISTINGS_AVAILABILITY_SQL = (
    f"WITH f AS (SELECT round_even(CAST(sum(CAST({_NIGHTS} AS DECIMAL(38,18))) AS DOUBLE) / "
    f"nullif(count({_NIGHTS}), 0), 0) AS fill FROM listing_history)\n"
    "SELECT " + _select({
        "has_availability": "CASE WHEN has_availability = 't' THEN 'yes' WHEN has_availability "
                            "= 'f' THEN 'no' WHEN has_availability IS NULL OR has_availability "
                            "= '' THEN 'no' ELSE has_availability END",
        "minimum_minimum_nights": f"coalesce({_NIGHTS}, (SELECT fill FROM f))",
    }, WIDE51) + "\nFROM listing_history")


def _audit_sql(left: str, right: str, left_name: str, right_name: str) -> str:
    return (
        f"WITH l AS ({left}), r AS ({right}),\n"
        f"u AS (SELECT * FROM l UNION ALL SELECT * FROM r)\n"
        f"SELECT '{left_name}' AS feed, (SELECT count(*) FROM l) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM l)) AS distinct_rows\n"
        f"UNION ALL SELECT '{right_name}', (SELECT count(*) FROM r), "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM r))\n"
        f"UNION ALL SELECT 'union', (SELECT count(*) FROM u), "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM u))")


# Row and distinct-row counts of both feeds (34 text columns) and their union.
MERGE_AUDIT_SQL = _audit_sql(f"SELECT {S.text_cols(CORE34)} FROM listing_history",
                             f"SELECT {S.text_cols(CORE34)} FROM listing_latest",
                             "historical", "latest")

# Rows each feed contributes at each step of the standard job.
CLEAN_FEED_CONTRIBUTION_SQL = (
    f"WITH h AS (SELECT {S.text_cols(CORE34)} FROM listing_history),\n"
    f"l AS (SELECT {S.text_cols(CORE34)} FROM listing_latest),\n"
    f"dh AS (SELECT DISTINCT * FROM h), dl AS (SELECT * FROM (SELECT DISTINCT * FROM l) "
    f"EXCEPT SELECT * FROM dh)\n"
    "SELECT 'historical' AS feed, 'input' AS step, (SELECT count(*) FROM h) AS rows\n"
    "UNION ALL SELECT 'historical', 'after_repeats', (SELECT count(*) FROM dh)\n"
    "UNION ALL SELECT 'historical', 'after_drops', (SELECT count(*) FROM dh WHERE name IS NOT "
    "NULL AND host_name IS NOT NULL)\n"
    "UNION ALL SELECT 'latest', 'input', (SELECT count(*) FROM l)\n"
    "UNION ALL SELECT 'latest', 'after_repeats', (SELECT count(*) FROM dl)\n"
    "UNION ALL SELECT 'latest', 'after_drops', (SELECT count(*) FROM dl WHERE name IS NOT NULL "
    "AND host_name IS NOT NULL)")


def _draw_sql(values: list, keys: list[str], seed: int, salt: str) -> str:
    parts = [f"'{seed}'", f"'{salt}'"] + [f"coalesce(CAST({S.q(k)} AS VARCHAR), chr(2))"
                                         for k in keys]
    digest = f"md5(concat_ws(chr(1), {', '.join(parts)}))"
    h = f"CAST('0x' || substr({digest}, 1, 15) AS BIGINT)"
    lst = "[" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values) + "]"
    return f"{lst}[({h} % {len(values)}) + 1]"


# The latest feed in the 40-column shape, backfilled columns drawn with seed 0.
HARMONIZE_LATEST_SQL = (
    "SELECT " + ", ".join(S.q(c) for c in LATEST34) + ", "
    + ", ".join(f"CAST({_draw_sql(v, LATEST34, 0, c)} AS "
                f"{'INTEGER' if c in ('security_deposit', 'guests_included', 'extra_people') else 'VARCHAR'}) "
                f"AS {S.q(c)}" for c, v in BACKFILL_DOMAINS.items())
    + f", '{HARMONIZED_CITY}' AS city FROM listing_latest")

# Row and distinct-row counts of the historical feed, the harmonised latest feed and their union.
MERGE_HARMONIZED_FEEDS_SQL = _audit_sql(
    f"SELECT {S.text_cols(LATEST34 + list(BACKFILL_DOMAINS) + ['city'])} FROM listing_history",
    f"SELECT {S.text_cols(LATEST34 + list(BACKFILL_DOMAINS) + ['city'])} FROM "
    f"({HARMONIZE_LATEST_SQL})", "historical", "harmonized_latest")
