import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lodgeprep.llm import language_model

TEXTS = ([f"The cat number {i} sat on the mat {i % 3}" for i in range(60)]
         + [None, "", " \n ", "unseen", "the  THE\tthe\n", "x" * 5000, "the cat " * 2000])


def test_baseline_and_model(spark):
    rows = [(i, x, i % 10 != 0) for i, x in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("learn")).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (x or "").lower()) + [None] for i, x, _ in rows}
    counts = Counter(w for i, _, learn in rows if learn for w in tokens[i])
    n = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] < 0
    usual, odd = found[30]["score"] / len(TEXTS[30]), found[63]["score"] / len(TEXTS[63])
    assert usual > odd  # for each character
    # Neither the neighbours of a text nor the spaces in it change its score.
    again = docs.where("doc_id IN (4, 64)").union(docs.where("doc_id <> 4 AND doc_id <> 64"))
    again = {r["doc_id"]: r["score"] for r in language_model.score_texts(again, F.col("learn")).collect()}
    assert all(math.isclose(again[i], r["score"], rel_tol=1e-4) for i, r in found.items())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    r = language_model.score_texts(docs, F.lit(False)).first()
    assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (3, 0, 0)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def windows_of(spark, texts):
    """The distinct windows of some texts, one half of the texts kept and one left out."""
    batch = pa.RecordBatch.from_pydict({
        "text": texts, "kept": [i % 2 == 0 for i in range(len(texts))],
        "left_out": [i % 2 == 1 for i in range(len(texts))]})
    return spark.createDataFrame(pa.Table.from_batches(language_model._count([batch])))


def test_counts_beyond_32_bits(spark):
    windows = windows_of(spark, ["ab", "ab"])
    found = [language_model.learn_weights(language_model.with_shorter(
        windows.withColumn("kept", F.col("kept") * n))) for n in (1, 1 << 40)]
    # Three windows: the space, a and b, and the end make four. The same shares need the same weights.
    assert np.allclose(found[0][:, 3], found[1][:, 43])


def test_counts_are_exact(spark):
    texts = ["".join(chr(97 + (i * k * k + k) % 26) for k in range(400)) + "é漢𠀀訰" for i in range(60)]
    plain = Counter()
    for i, text in enumerate(texts):
        padded = "\0" * 6 + " " + text + "\0"
        for end in range(7, len(padded) + 1):
            for n in range(1, 7):
                plain[padded[end - n: end]] += i % 2 == 0
                plain["context", padded[end - n: end - 1]] += i % 2 == 0
    rows = language_model.with_shorter(windows_of(spark, texts)).collect()

    def characters(r):
        return "".join(chr(x) for half in (r["head"], r["tail"])
                       for x in (half >> 42, half >> 21 & 0x1FFFFF, half & 0x1FFFFF))

    assert len(rows) == len({x for x in plain if isinstance(x, str) and len(x) == 6})
    for r in rows:
        window = characters(r)
        assert r["without"] == [plain[x] for n in range(1, 7) for x in (window[-n:], ("context", window[-n:-1]))]


def test_weights_come_from_all_texts_left_out(spark):
    left_out = ["abc abd"] * 1500 + ["zyx"] * 1500
    texts = [x for text in left_out for x in ("abc abd", text)]
    weights = language_model.learn_weights(language_model.with_shorter(windows_of(spark, texts)))
    assert 0.1 < weights[0].max() < 0.9  # the second half has characters that don't occur in the counts
