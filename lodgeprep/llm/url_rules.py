"""Allow and block rules for URLs, looked up by hashed host suffixes and path prefixes.

A rule names a host and the beginning of a path. It fits a URL whose host is the rule's host or a
subdomain of it, and whose path starts with the rule's path. Of several fitting rules the longest
wins.

Each distinct URL is expanded into the expressions that some rule could equal. Rule lists contain
few combinations of label count and path length, so only those combinations are generated. The
expressions meet the rules in an equality join on a short hash prefix, which keeps the join key
small. The few rules with that prefix lie in one row, and the full digest then finds the right ones
among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.llm.frames import free_name, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower
    case; empty for NULL or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where ``host_of`` finds no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keyed(df: DataFrame) -> DataFrame:
    """Adds the digest of an expression and the short prefix of it that joins compare."""
    return (df.withColumn("digest", F.sha2(F.concat("expr_host", "expr_path"), 256))
            .withColumn("key", F.substring("digest", 1, 8)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict, which replace columns so named.

    ``rules`` has the text columns host, path and verdict; a rule without host fits nothing, one
    without path fits every path. Equal rules with different verdicts block. Where no rule fits,
    rule is NULL and verdict is ``default``; so it is for NULL and malformed URLs. Every input row
    gives one output row, repeated rows included.
    """
    rules = (rules.where(F.col("host").isNotNull())
             .select(F.translate("host", UPPER, LOWER).alias("expr_host"),
                     F.coalesce("path", F.lit("")).alias("expr_path"),
                     F.col("verdict").alias("rule_verdict")))
    shapes = rules.agg(F.collect_set(F.struct(
        F.size(F.split("expr_host", r"\.")).alias("labels"),
        F.length("expr_path").alias("length")))).scalar()
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    fits = free_name(pages, "fits")

    expressions = (
        pages.select("host", "path").distinct()
        .withColumn("shapes", shapes)
        .select("host", "path", F.explode(F.expr(
            "array_distinct(transform(shapes, s -> struct("
            "substring_index(host, '.', -s.labels) AS expr_host,"
            "substring(path, 1, s.length) AS expr_path)))")).alias("e"))
        .select("host", "path", "e.expr_host", "e.expr_path"))
    same_prefix = _keyed(rules.distinct()).groupBy("key").agg(F.collect_list(
        F.struct("digest", "expr_host", "expr_path", "rule_verdict")).alias("rules"))
    found = (
        _keyed(expressions).select("host", "path", "key", "digest")
        .join(same_prefix, "key")
        .select("host", "path", F.inline(F.expr("filter(rules, r -> r.digest = digest)")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(
            (F.length("expr_host") + F.length("expr_path")).alias("length"),
            F.length("expr_host").alias("host_length"),
            F.col("rule_verdict").alias("verdict"),
            F.concat("expr_host", "expr_path").alias("rule"))).alias(fits)))
    return (pages.join(found, ["host", "path"], "left")
            .withColumns({"rule": F.col(fits)["rule"],
                          "verdict": F.coalesce(F.col(fits)["verdict"], F.lit(default))})
            .drop(fits))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the standing rules on the URL of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
