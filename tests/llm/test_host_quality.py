import re
from collections import Counter

from pyspark.sql import functions as F

from lodgeprep.llm import host_quality

TEXTS = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 30,
         "w1 w2 w3 w4 w5 w6 w7 w8 w9 w1 w2 w3 w4 w5 w6 w7 w8 end", "line\nline\n\n \nother\nline",
         "é#ü $%& <|> *", "nbsp joins words\x0band\x0cothers\r\n", " ".join(map(str, range(20000)))]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    n = Counter(windows)
    covered = {j for i, w in enumerate(windows) if n[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    found = rows.select("i", host_quality.measures(F.col("text")).alias("m")).collect()
    for r in found:
        m = r["m"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"],
                m["n_repeat_words"]) == plain(TEXTS[r["i"]]), r["i"]


def test_hosts(spark):
    good, bad = " ".join(map(str, range(40))), "too short"
    rows = ([("good", good)] * 30 + [("good", bad)] * 2 + [("bad", bad)] * 30 + [("bad", good)] * 2
            + [("few", bad), ("few", good), (None, good), (None, bad), ("none", None)])
    docs = spark.createDataFrame(rows, "source string, text string").withColumn("quality", F.lit(1))
    kept = Counter(r["source"] for r in host_quality.keep_good_documents(docs).collect())
    assert kept == {"good": 30, "few": 1, None: 1}
    assert host_quality.keep_good_documents(docs.limit(0)).columns == docs.columns
    assert host_quality.keep_good_documents(docs.limit(0)).count() == 0


def plain_rejected(hosts, mean, chance, var):
    """The hosts {name: (documents, failures)} whose shrunk and own rates are both above a half."""
    var -= mean * (1 - mean) * chance
    weight = min(max(mean * (1 - mean) / var - 1, 1), 20) if var > 0 else 20
    return {h for h, (n, k) in hosts.items() if min((k + mean * weight) / (n + weight), k / n) > 0.5}


def test_small_hosts_are_no_worse_than_chance(spark):
    good, marked = " ".join(map(str, range(40))), " ".join(f"{i}#####" for i in range(40))
    for extra in ({}, {"large": (300, 290)}, {"large": (300, 290), "middle": (6, 4)}):
        hosts = {f"h{i}": (1, int(i < 30)) for i in range(300)} | extra
        rows = [(h, marked if i < k else good) for h, (n, k) in hosts.items() for i in range(n)]
        docs = spark.createDataFrame(rows, "source string, text string")
        kept = {r[0] for r in host_quality.keep_good_documents(docs).select("source").distinct().collect()}
        rates = [k / n for n, k in hosts.values()]
        mean = sum(rates) / len(rates)
        assert set(hosts) - kept == plain_rejected(
            hosts, mean, sum(1 / n for n, _ in hosts.values()) / len(hosts),
            sum((r - mean) ** 2 for r in rates) / len(rates)) == {"large"} & set(extra)
