from pyspark.sql import functions as F

from lodgeprep.llm import decontaminate

QUESTION = "Which river flows through the old town of Marbeck and turns the mill there?"
ANSWER = "The quiet Olm turns the mill of Marbeck."
NOISE = " ".join(f"noise{i} the of and" for i in range(500))


def found(spark, items, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    rows = docs.withColumn("leaks", decontaminate.leaks(items, F.col("text"))).collect()
    return {r["i"]: [x["item_id"] for x in r["leaks"]] for r in rows}


def test_finds_whole_items_only(spark):
    items = [(7, QUESTION, ANSWER), (8, "How many sides has a common garden hexagon?", None), (9, None, None),
             (10, "", "")] + [(100 + i, f"other question {i} about the number {i * i} of things", "") for i in range(40)]
    texts = [None, "", NOISE, f"{NOISE} {QUESTION} {ANSWER} {NOISE}", QUESTION, ANSWER,
             f"{NOISE} {QUESTION.upper().replace(' ', ' ** ')} {ANSWER} {NOISE}",
             "how many sides has a common garden hexagon", f"{QUESTION} {ANSWER} " * 3]
    assert found(spark, items, texts) == {
        0: [], 1: [], 2: [], 3: [7], 4: [], 5: [], 6: [7], 7: [8], 8: [7]}


def test_finds_long_items(spark):
    story = [f"story{i}" for i in range(300)]
    items = [(1, " ".join(story), None), (2, " ".join(story[:290]), "It ends with the old mill of Marbeck."),
             (3, QUESTION, ANSWER)]
    texts = [f"{NOISE} {' '.join(story)} {NOISE}", f"{NOISE} {' '.join(story[:100])} {NOISE}"]
    assert found(spark, items, texts) == {0: [1], 1: []}


def test_short_repeated_and_nameless_items(spark):
    items = [(1, "The", None), (2, "the mill", ""), (3, QUESTION, ANSWER), (3, QUESTION, ANSWER), (None, QUESTION, ANSWER)]
    texts = ["The quick mill", "the", "The mill!", "the mill the mill", f"{NOISE} {QUESTION} {ANSWER}"]
    assert found(spark, items, texts) == {0: [], 1: [1], 2: [2], 3: [], 4: [3, 3, None]}


def test_without_items_or_texts(spark):
    docs = spark.createDataFrame([("a b c", 1)], "text string, leaks int")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontaminate.drop_contaminated(docs, decontaminate.with_answers(items.limit(0))).columns == docs.columns
    assert decontaminate.drop_contaminated(docs, decontaminate.with_answers(items.limit(0))).count() == 1
    assert decontaminate.drop_contaminated(docs, decontaminate.with_answers(items)).count() == 0
    assert decontaminate.drop_contaminated(docs.limit(0), decontaminate.with_answers(items)).count() == 0
