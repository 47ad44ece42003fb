"""The manifest against trees built in plain Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lodgeprep.llm import manifest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the digests beside its path."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            run = level[i - i % 3: i - i % 3 + 3]
            path.append(("".join(run[: i % 3]), "".join(run[i % 3 + 1:])))
        level = [H(*level[i: i + 3]) for i in range(0, len(level), 3)]
        at = [i // 3 for i in at]
    return level[0], paths


def plain_proofs(rows):
    """{row: (subroot, root, path)} for rows (group, key, digest)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1], r[2]))
    trees = [list(g) for _, g in groupby(rows, key=lambda r: r[0])]
    below = [plain_tree([r[2] for r in t]) for t in trees]
    root, above = plain_tree([r for r, _ in below])
    return [(*row, subroot, root, path + up) for t, (subroot, paths), up in zip(trees, below, above, strict=True)
            for row, path in zip(t, paths, strict=True)]


def as_rows(proven):
    return sorted((r["source"] or "", r["key"] or 0, r["leaf"], r["subroot"], r["root"],
                   [tuple(s) for s in r["path"]]) for r in proven.collect())


SIZES = {"one tree": {"a": 30}, "one row": {None: 1}, "many": {None: 4, "a": 1, "b": 2, "é": 3, "Z": 100, "c": 9}}


@pytest.mark.parametrize("steps", [1, 7])
@pytest.mark.parametrize("name", SIZES)
def test_proofs_equal_plain_trees(spark, name, steps):
    rows = [(s, k * 7 % 101 if k else None, H(str(s), str(k))) for s, n in SIZES[name].items() for k in range(n)]
    rows += rows[:1]  # a repeated row is a leaf of its own
    df = spark.createDataFrame(rows, "source string, key long, leaf string").repartition(3)
    built = manifest.build(df, "source", "key", "leaf", steps)
    expected = sorted((s or "", k or 0, *rest) for s, k, *rest in plain_proofs(rows))
    assert as_rows(manifest.prove(built)) == expected
    some = manifest.prove(built, built.leaves.where("number % 5 = 0"))
    found = as_rows(some)
    assert found and all(row in expected for row in found)
    assert some.where(manifest.folded("leaf", "path") != F.col("root")).count() == 0
    assert some.where(manifest.folded(F.sha2("leaf", 256), "path") == F.col("root")).count() == 0


def test_no_rows(spark):
    df = spark.createDataFrame([], "source string, key long, leaf string")
    assert manifest.prove(manifest.build(df, "source", "key", "leaf")).count() == 0


def test_row_digest(spark):
    df = spark.createDataFrame([(12, None, "é\n"), (None, "", "x")], "a int, b string, c string")
    found = [r[0] for r in df.select(manifest.row_digest("a", "b", "c")).collect()]
    assert found == [H("2:12", "-", "3:é\n"), H("-", "0:", "1:x")]
