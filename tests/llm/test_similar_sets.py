import random
import re

import pytest

from lodgeprep.llm import similar_sets
from lodgeprep.llm.components import components


def plain(rows):
    """Every pair compared."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            same = len(sets[a] & sets[b])
            if same and 100 * same >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def made_up_texts():
    """Copies with growing changes, of short and long texts, some around a passage all share."""
    draw = random.Random(1)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "One", "a b c d", "a b c d", "a b c e", "x " * 500, "x " * 700]
    for size in (5, 7, 8, 9, 12, 16, 24, 30, 45, 90, 200, 700):
        for group in range(3):
            base = [f"g{group}w{draw.randrange(5000)}" for _ in range(size)]
            if group == 2:
                base = passage + base
            for copy in range(8):
                words = list(base)
                for _ in range(copy * max(1, size // 60) if copy < 7 else 0):
                    words[draw.randrange(len(words))] = f"new{draw.random()}"
                texts.append(" ".join(words + ["more"] * (copy == 7)))
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("part_sets", [similar_sets.PART_SETS, 3])
def test_equals_comparing_all_pairs(spark, part_sets):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_sets.similar_texts(docs.repartition(4), part_sets=part_sets).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain(rows)


def test_large_group_in_parts(spark):
    """Many copies of one text with small changes, and texts that share most of it but are too different."""
    draw = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for key in range(400):
        words = list(base)
        for _ in range(draw.choice([0, 1, 1, 2, 5, 6])):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**9)}"
        rows.append((key, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_sets.similar_texts(docs, part_sets=25).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain(rows)


def test_keeps_one_of_each(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(3, text, 1), (2, text + " 51", 2), (5, None, 3), (6, None, 4)],
                                 "doc_id long, text string, copy_id int")
    kept = similar_sets.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 6]
    assert similar_sets.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
