"""Spelling groups against comparing all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeprep.llm import spelling


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


WORD = st.text(st.sampled_from("abé"), min_size=1, max_size=7)


@settings(max_examples=400, deadline=None)
@given(st.sets(WORD, min_size=1, max_size=40), st.lists(WORD, max_size=10))
def test_index_finds_all_near_words(words, queries):
    words = sorted(words)
    exact = np.array([len(q) // 2 for q in queries], np.int64)
    query, word = spelling.Index(words).near(queries, exact)
    expected = [(i, k) for i, q in enumerate(queries) for k, w in enumerate(words)
                if w.endswith(q[len(q) - exact[i]:]) and near(q, w)]
    assert list(zip(query.tolist(), word.tolist(), strict=True)) == expected


def test_long_words():
    words = sorted({"x" * n for n in (20_000, 20_001, 20_003)} | {"y" + "x" * 20_000, "x" * 70 + "y" + "x" * 70, "x" * 140})
    query, word = spelling.Index(words).near(words, np.array([len(w) // 2 for w in words]))
    assert {(words[q], words[w]) for q, w in zip(query, word, strict=True)} == {
        (a, b) for a in words for b in words if b.endswith(a[len(a) - len(a) // 2:]) and near(a, b)}


def plain_groups(counts):
    rows = {}
    for w, n in counts.items():
        others = sorted((-m, x) for x, m in counts.items() if near(w, x))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        rows[w] = (form, n, len(others), counts[form] if form else None)
    result = set()
    for w, (form, *rest) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        result.add((w, form, root, *rest))
    return result


@pytest.mark.parametrize("block", [40, spelling.BLOCK])
def test_groups_equal_all_pairs(spark, block):
    draw = random.Random(3)  # made-up words with made-up counts
    words = {"".join(draw.choices("anéÿ", k=draw.randint(7, 9))) for _ in range(700)}
    counts = {w: 2 * 10 ** draw.randint(0, 5) + draw.randint(0, 2) for w in sorted(words)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = spelling.spelling_groups(df, block=block).collect()
    assert {tuple(r) for r in found} == plain_groups(counts) and len(found) == len(counts)


def test_counted_words(spark):
    texts = [None, "", "Ünusual ÀLPHABET", "alphabet Alphabet,short alphabet1", "x" * 50_000, "x" * 50_000, "ünusual"]
    df = spark.createDataFrame([(x,) for x in texts], "text string")
    assert Counter(dict(map(tuple, spelling.count_words(df).collect()))) == {"alphabet": 3, "x" * 50_000: 2}
    assert spelling.spelling_groups(spelling.count_words(df.limit(0))).count() == 0
    assert {tuple(r) for r in spelling.spelling_groups(spelling.count_words(df)).collect()} == {
        ("alphabet", None, "alphabet", 3, 0, None), ("x" * 50_000, None, "x" * 50_000, 2, 0, None)}
