"""Suggests the usual spelling for rare spellings of neighbourhoods and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import strip_blanks
from lodgeprep.sources import feeds

#: How many times as many rows the usual spelling has, at least.
TIMES = 10
COLUMNS = ["neighbourhood", "city"]


def one_edit_apart(forms: DataFrame, by: str, form: str = "form") -> DataFrame:
    """Pairs (``by``, form, other) of distinct forms with one character inserted, deleted or replaced.

    ``forms`` has distinct rows (``by``, form). Two such texts have a text in common among themselves and
    what remains of them without any one character. They are joined on hashes of these, and then
    compared, so no two texts meet that are far apart.
    """
    text = F.col(form)
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    own = F.array(F.xxhash64(text))
    keys = F.when(F.length(text) > 0, F.array_distinct(F.concat(own, shorter))).otherwise(own)
    left = forms.withColumn("key", F.explode(keys)).select(by, text.alias("form"), "key")
    right = left.select(by, F.col("form").alias("other"), "key")
    return (left.join(right, [by, "key"]).where("form <> other").select(by, "form", "other").distinct()
            .where(F.levenshtein("form", "other", 1) == 1))


def suggest_spelling_fixes(historical: DataFrame, latest: DataFrame, times: int = TIMES) -> DataFrame:
    """One row for each value that is alike to one with at least ``times`` its rows, over both feeds.

    Values are alike if at most one edit lies between them, apart from case and surrounding white space.
    The suggestion is the one with the fewest edits, then the most rows, then the smallest text.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COLUMNS]))
    values = (historical.select(*COLUMNS).unionByName(latest.select(*COLUMNS)).select(named.alias("v")).select("v.*")
              .where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("rows"))
              .withColumn("form", F.lower(strip_blanks("value"))))
    # Within a form only its most frequent value can be suggested.
    best = F.min(F.struct((-F.col("rows")).alias("rows"), "value"))
    forms = values.groupBy("column_name", "form").agg(best.alias("same"))
    near = (one_edit_apart(forms.select("column_name", "form"), "column_name")
            .join(forms.select("column_name", F.col("form").alias("other"), "same"), ["column_name", "other"])
            .groupBy("column_name", "form").agg(F.min("same").alias("near")))

    def usual(found: str, edits: int):
        rows = -F.col(f"{found}.rows")
        return F.when(rows >= times * F.col("rows"), F.struct(
            F.col(f"{found}.value").alias("suggestion"), rows.alias("suggestion_rows"), F.lit(edits).alias("edits")))

    return (values.join(forms, ["column_name", "form"]).join(near, ["column_name", "form"], "left")
            .withColumn("fix", F.coalesce(usual("same", 0), usual("near", 1))).where("fix is not null")
            .select("column_name", "value", "rows", "fix.*"))


def suggest_spelling_fixes_job(spark: SparkSession, folder: str) -> DataFrame:
    return suggest_spelling_fixes(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))
