"""Spelling suggestions against comparing all values."""

import random

from lodgeprep.plans.spellings import suggest_spelling_fixes


def edits(a, b):
    a, b = a.strip().lower(), b.strip().lower()
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:]) else 2


def test_suggestions_equal_all_pairs(spark):
    draw = random.Random(5)  # made-up spellings with made-up counts
    names = {"", " ", "Rio", "rio", "RIO ", "São", "Sao", "saõ"} | {
        "".join(draw.choices("abAé ", k=draw.randint(1, 5))) for _ in range(120)}
    counts = {n: draw.choice([1, 2, 3, 10, 30, 100]) for n in sorted(names)}
    rows = [(n, None if k % 2 else "Rio") for n, c in counts.items() for k in range(c)]
    df = spark.createDataFrame(rows, "neighbourhood string, city string").repartition(4)
    found = {tuple(r) for r in suggest_spelling_fixes(df, df.limit(0)).collect()}
    expected = set()
    for a, n in counts.items():
        best = min(((edits(a, b), -m, b) for b, m in counts.items() if m >= 10 * n and edits(a, b) < 2), default=None)
        if best:
            expected.add(("neighbourhood", a, n, best[2], -best[1], best[0]))
    assert found == expected and len(found) > 20
