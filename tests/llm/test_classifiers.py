"""Language and toxicity: accuracy on held-out documents, and odd texts."""

import os

import pytest

from lodgeprep.llm import language, toxicity

DATA_DIR = os.environ["TEST_DATA_DIR"]
ODD = [None, "", " \n ", "123 !?", "a", "é", "word " * 30000, "x" * 200000]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(x, "old") for x in ODD], "text string, score string")


def test_language_of_held_out_documents(spark):
    folder = os.path.join(DATA_DIR, "sf0.01")
    found = language.predict_documents(spark, folder).where("held_out")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL")
    rows = found.join(docs, "doc_id").selectExpr("lang = lang_pred AS right").collect()
    assert sum(r["right"] for r in rows) >= 0.98 * len(rows)


def test_language_of_odd_texts(spark, odd):
    docs = spark.createDataFrame([(1, "the and of", "en"), (2, "der die das", "de"), (3, None, "fr"),
                                  (4, "no label", None)], "doc_id long, text string, lang string")
    rows = language.predict(odd, language.train(docs)).collect()
    assert [r["lang_pred"] for r in rows[:4]] == ["und"] * 4
    assert all(r["lang_pred"] in ("en", "de") and 0 <= r["score"] <= 1 for r in rows[4:])
    nothing = language.train(docs.limit(0))
    assert {r["lang_pred"] for r in language.predict(odd, nothing).collect()} == {"und"}
    assert language.predict(odd.limit(0), language.train(docs)).count() == 0


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(DATA_DIR, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.score_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r["toxic"] and r["predicted"] for r in rows)
    assert hits >= 0.9 * sum(r["toxic"] for r in rows)
    assert hits >= 0.9 * sum(r["predicted"] for r in rows)


def test_toxicity_of_odd_texts(spark, odd):
    docs = spark.createDataFrame([(i, "nice kind words") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(20)] + [(99, 1), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = [r["score"] for r in toxicity.score(odd, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= x < 0.3 for x in scores)
    assert toxicity.drop_toxic(odd, model).columns == odd.columns
    assert toxicity.drop_toxic(odd.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_misspelt_words_score_like_known_ones(spark):
    # Made-up chat lines; "blorp" stands for an insult.
    rows = [(i, f"you are w{i % 7} and a blorpish one" if i % 4 == 0 else f"you are w{i % 7} and a friend")
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    new = spark.createDataFrame([("you are w1 and a blorpisch one",), ("you are w1 and a friendly one",)], "text string")
    bad, good = (r["score"] for r in toxicity.score(new, toxicity.train(docs, labels)).collect())
    assert bad > 0.3 > good
