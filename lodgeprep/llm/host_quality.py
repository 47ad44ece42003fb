"""Quality rules on documents, and a verdict on the hosts that break them too often.

Each document is measured with built-in expressions in one pass over its text. The failures are
then summed by host. A host's failure rates are shrunk towards the rates of all hosts with a beta
prior fitted to them, so that a few bad documents don't condemn a small host; a host whose shrunk
rate of any rule is above the limit loses all its documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.llm.frames import free_name, let, table, written

WINDOW = 8
SPACE = r"[\x20\x09-\x0D]"

#: A document fails a rule where its expression over the measures is true.
BASE_RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
#: These count against a host only.
HOST_RULES = BASE_RULES | {
    "symbols": "n_symbols > 0.2 * word_chars",
    "same_lines": "2 * n_dup_lines > n_lines",
}
#: A host is rejected if it must be expected to break a rule in more than this share of documents.
MAX_HOST_RATE = 0.5
#: The most documents that the prior weighs as much as.
MAX_PRIOR = 20.0


def _repeat_words(words: Column) -> Column:
    """Number of words that lie in windows of eight words found twice or more."""
    def covered(windows: Column) -> Column:
        """Sorts the windows with their positions, so equal ones become neighbours."""
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.transform(
            F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get(p, i + 1)["h"]).eqNullSafe(True)),
            lambda x: x["i"]))
        return F.aggregate(
            F.array_sort(twice), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"),
                                  i.alias("last")),
            lambda a: a["n"])

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
            .otherwise(covered(w))))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; all zero for NULL and for text without words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.aggregate(w, F.lit(0), lambda n, x: n + F.length(x)).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return let(F.struct(of_words.alias("w"), of_lines.alias("x")), lambda m: F.struct(
        m["w"]["n_words"].cast("long").alias("n_words"),
        m["w"]["word_chars"].cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        m["x"]["n_dup_lines"].cast("long").alias("n_dup_lines"),
        m["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
        m["x"]["n_lines"].cast("long").alias("n_lines")))


def rejected_hosts(measured: DataFrame, host: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The hosts whose failure rate of some rule is above ``max_rate``, as counted and as shrunk,
    one row each.

    ``measured`` has the columns of ``measures`` and the host. The beta prior of a rule has the
    mean of the hosts' rates, and their variance without the part that chance explains, as rates of
    few documents spread even if the hosts are alike (method of moments). The prior weighs as much as
    one document at least, and MAX_PRIOR at most, so a large host is judged by its own. Documents without host are judged by themselves only.
    """
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"),
        *[F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()])
    hosts = written(hosts, "host-failures")
    prior = hosts.agg(F.struct(*[x for r in HOST_RULES for x in (
        F.avg(F.col(r) / F.col("n")).alias(f"{r}_mean"),
        F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var"))],
        F.avg(1 / F.col("n")).alias("chance"))).scalar()

    def too_high(rule: str) -> Column:
        mean = F.col(f"prior.{rule}_mean")
        var = F.col(f"prior.{rule}_var") - mean * (1 - mean) * F.col("prior.chance")
        weight = F.when(var > 0, F.greatest(mean * (1 - mean) / var - 1, F.lit(1.0)))
        weight = F.least(weight, F.lit(MAX_PRIOR))  # which skips NULL
        shrunk = (F.col(rule) + mean * weight) / (F.col("n") + weight)
        return F.least(shrunk, F.col(rule) / F.col("n")) > max_rate

    return (hosts.withColumn("prior", prior)
            .where(reduce(lambda a, b: a | b, map(too_high, HOST_RULES))).select(host))


def judge_measured(measured: DataFrame, host: str = "source",
                   max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Completes the struct ``quality`` of measured documents with base_failed (the document
    breaks a base rule itself) and kept (neither it nor its host is rejected).

    The measured rows are written once to the shared work folder; the hosts' sums and the result
    both read that table.
    """
    measured = written(measured, "measured-documents")
    key, bad = free_name(measured, "host_key"), free_name(measured, "host_rejected")
    rejected = rejected_hosts(measured.select(F.col(host).alias(key), "quality.*"), key, max_rate)
    rejected = written(rejected, "rejected-hosts").withColumn(bad, F.lit(True))
    base_failed = reduce(lambda a, b: a | b, [
        F.expr(rule.replace("n_", "quality.n_")) for rule in BASE_RULES.values()])
    return (measured.join(rejected, F.col(host) == F.col(key), "left")
            .withColumn("quality", F.col("quality").withField("base_failed", base_failed))
            .withColumn("quality", F.col("quality").withField(
                "kept", ~F.col("quality.base_failed") & F.col(bad).isNull()))
            .drop(key, bad))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` with one more column, the struct ``quality`` of ``judge_measured``.

    An input column named quality is replaced. NULL and empty texts have no words and so fail.
    """
    return judge_measured(docs.withColumn("quality", measures(F.col(text))), host, max_rate)


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that neither break a base rule nor come from a rejected host."""
    return judge_documents(docs, text, host).where("quality.kept").select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, folder, "documents")
    measured = docs.select("doc_id", "source", measures(F.col("text")).alias("quality"))
    return judge_measured(measured).select("doc_id", "quality.*")
