"""Packing against best fit of single documents in plain Python."""

import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgeprep.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_best_fit(lengths, capacity):
    """How many sequences best fit needs, longest documents first."""
    rooms, n = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        n += at == len(rooms)
        room = capacity if at == len(rooms) else rooms.pop(at)
        insort(rooms, room - length)
    return n


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=200))
def test_plan_equals_best_fit(lengths):
    plan = packing.best_fit(Counter(lengths), 30)
    used, longest_first = defaultdict(int), sorted(lengths, reverse=True)
    till = [*plan[1:, 0].tolist(), len(lengths)]
    for (first, sequence, each, start), last in zip(plan.tolist(), till, strict=True):
        for rank in range(first, last):
            k, place = divmod(rank - first, each)
            assert used[sequence + k] == start + place * longest_first[rank]
            used[sequence + k] += longest_first[rank]
    assert len(used) == plain_best_fit(lengths, 30) and all(x <= 30 for x in used.values())


def test_packed_documents_keep_their_ids(spark):
    texts = [None, "", "a", "a", "Hello, world. " * 9, "x" * 300, "a\n b", "12 ☃ it's", "word " * 100]
    docs = spark.createDataFrame([(i % 7, x, 1) for i, x in enumerate(texts * 3)], "doc_id long, text string, rank int")
    packed = packing.pack(packing.cut(docs, TOKENIZER, capacity=40), 40)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for i, x in enumerate(texts * 3):
        ids = tokenizer.encode(x or "", add_special_tokens=False).ids + [1]
        expected.update((i % 7, k // 40, k, tuple(ids[k: k + 40])) for k in range(0, len(ids), 40))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(r["ids"])) for r in rows) == expected
    assert len({r["sequence_id"] for r in rows}) == plain_best_fit([r["length"] for r in rows], 40)
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for r in rows:
        assert whole[r["sequence_id"]][r["offset"]: r["offset"] + r["length"]] == r["ids"]
    assert sum(map(len, whole.values())) == sum(r["length"] for r in rows)


def test_lengths_that_have_no_place(spark):
    rows = [(1, None), (2, 0), (3, 11), (4, 10), (5, 4), (6, 6), (7, -1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id int, length int, offset string")
    found = {r["id"]: (r["sequence_id"], r["offset"]) for r in packing.pack(df, 10).collect()}
    assert [k for k in sorted(found) if found[k] == (None, None)] == [1, 2, 3, 7]
    assert found[4][1] == 0 and found[5][0] == found[6][0] and {found[5][1], found[6][1]} == {0, 6}
    assert packing.pack(df.limit(0), 10).count() == 0
