"""Token files and SentencePiece segmentation against the tokenizers themselves."""

import gc
import os
import time
import tracemalloc
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgeprep.llm import segment, token_files
from lodgeprep.llm.encoder import MAX_CHARACTERS, Encoder, encoder_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a  b", " a ", "a \n b", "a\n\nb", "it's 12 o'clock!", "ünï çødé ☃ 漢字", "a  b c",
       "tab\tand  \r\n more", "word " * 3000, "x" * 3000]
SOME_TEXT = st.text(st.sampled_from("ab'1 .\n\t é"), max_size=30)


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(TOKENIZER)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=1000, deadline=None)
@given(texts=st.lists(SOME_TEXT, min_size=1, max_size=5))
def test_parts_encode_like_whole_texts(name, texts):
    encoder = encoder_of(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids, n = encoder.encode(texts, 2)
    plain = [x.ids + [2] for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert n.tolist() == [len(x) for x in plain]
    assert ids.tolist() == [i for x in plain for i in x]


def test_texts_without_spaces_are_forgotten():
    encoder = Encoder(TOKENIZER)
    for k in range(8):  # made-up digits, 16 MB together
        encoder.encode([str(i + 1000 * k) * 500 for i in range(1000)], 2)
        assert encoder.characters <= MAX_CHARACTERS + 2_500_000


def test_token_files_round_trip(spark, whole, tmp_path):
    rows = [(i * 7 % 100 - 5, x) for i, x in enumerate([*ODD, None, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = f"{tmp_path}/tokens"
    token_files.write_token_files(docs, folder, TOKENIZER)
    read = token_files.read_token_files(spark, folder)
    found = read.withColumn("crc", token_files.ids_crc32("ids")).orderBy("doc_id").collect()
    start = 0
    for r, (key, text) in zip(found, sorted(rows, key=lambda x: x[0]), strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids"]) == (key, start, len(ids), ids)
        assert r["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def all_paths(lattice, word):
    found = []

    def go(i, score, ids):
        if i == len(word):
            found.append(score)
        for j in range(i + 1, len(word) + 1):
            if word[i:j] in lattice.pieces:
                go(j, score + lattice.pieces[word[i:j]][1], ids)
            elif j == i + 1:
                go(j, score + lattice.unknown_score * len(word[i:j].encode()), ids)

    go(0, 0.0, ())
    return sorted(found, reverse=True)


@pytest.mark.parametrize("n", [1, 6, 40])
@pytest.mark.parametrize("text", ["of to a is", "hello, world", "a  b", "x\ny ☃", "Marbeck"])
def test_best_segmentations(text, n):
    segmenter = segment.Segmenter(segment.default_model(), n)
    found = segmenter.n_best(text)
    assert [s for s, _ in found] == pytest.approx(all_paths(segmenter.lattice, "▁" + text.replace(" ", "▁"))[:n])
    assert len({ids for _, ids in found}) == len(found)
    assert all(segmenter.decode(ids) == text for _, ids in found)


def test_new_words_are_searched_together(monkeypatch):
    segmenter = segment.Segmenter(segment.default_model(), 2)
    # Made-up words, some with characters that no piece has.
    words = [f"{a}{b}{c}" for a in ("the", "Ré", "x", "☃") for b in ("tion", "ßa", "\0", "qqq") for c in ("ing", "", "漢e")]
    texts = [" ".join(words[k:] + words[:k]) for k in range(3)] + ["", "a"]
    alone, n_best = [], segment.Lattice.n_best
    monkeypatch.setattr(segment.Lattice, "n_best", lambda self, word, n: alone.append(word) or n_best(self, word, n))
    found = list(segmenter.n_best_of_all(texts))
    usual = {w for w in alone if not set(w) & set("☃漢\0")}
    assert len(usual) <= len(texts)  # only where a text's second segmentation differs from its best one
    for word, (score, loss, ids) in segmenter.known.items():
        first, *other = n_best(segmenter.lattice, word, 2)
        assert (score, ids) == first and loss == (score - other[0][0] if other else float("inf"))
    assert all(segmenter.decode(ids) == text for text, paths in zip(texts, found, strict=True) for _, ids in paths)


def test_segmenter_forgets_long_words():
    segmenter = segment.Segmenter(segment.default_model(), 2)
    segmenter.n_best("short words and " + "x" * 1000)
    assert segmenter.known and max(map(len, segmenter.known)) <= segment.MAX_LENGTH


def test_idle_worker_forgets_all_words(monkeypatch):
    monkeypatch.setattr(segment, "IDLE_SECONDS", 1.0)
    seen = []
    for _ in range(2):
        with segment.shared_segmenter(segment.default_model(), 2) as segmenter:
            segmenter.n_best("some words")
            seen.append(weakref.ref(segmenter))
    assert seen[0]() is seen[1]() is segmenter  # the next task still knows them
    del segmenter
    until = time.monotonic() + 30
    while seen[0]() and time.monotonic() < until:
        time.sleep(0.1)
    assert seen[0]() is None


def test_segmentation_of_odd_texts(spark):
    docs = spark.createDataFrame([(x, 1) for x in [None, *ODD]], "text string, encoded int")
    rows = segment.encode(docs, segment.default_model()).collect()
    assert len(rows) == len(ODD) + 1 and all(r["encoded"]["restored"] for r in rows)
    assert rows[0]["encoded"]["ids"] == []
    assert segment.encode(docs.limit(0), segment.default_model()).count() == 0


def test_ids_of_all_segmentations(spark):
    docs = spark.createDataFrame([(x,) for x in ODD[:10]], "text string")
    segmenter = segment.Segmenter(segment.default_model(), 3)
    for r in segment.encode(docs, segment.default_model(), n=3).collect():
        found = r["encoded"]
        assert list(zip(found["scores"], map(tuple, [found["ids"], *found["others"]]), strict=True)) == (
            segmenter.n_best(r["text"]))


def test_many_texts_are_handed_on_in_small_parts(spark):
    docs = spark.range(2 * segment.BATCH_TEXTS + 7, numPartitions=1).selectExpr("id", "concat('text ', id) AS text")
    segmenter = segment.Segmenter(segment.default_model(), 2)
    encoded = segment.encode(docs, segment.default_model()).orderBy("id").collect()
    assert [tuple(r["encoded"]["ids"]) for r in encoded] == [
        segmenter.n_best(f"text {i}")[0][1] for i in range(2 * segment.BATCH_TEXTS + 7)]
    # Spark hands over all texts in one batch.
    parts = segment.encoded_parts(iter([pa.array([r["text"] for r in encoded])]), segment.default_model(), 2)
    assert [len(x) for x in parts] == [segment.BATCH_TEXTS, segment.BATCH_TEXTS, 7]


def test_remembered_words_take_little_memory():
    words = [f"word{chr(97 + i % 26)}{i}" for i in range(50_000)]  # made up
    segmenter = segment.Segmenter(segment.default_model(), 2)
    tracemalloc.start()
    segmenter.n_best(" ".join(words))
    gc.collect()
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(segmenter.known) == len(words) and taken < 250 * len(words)


def test_documents_show_both_segmentations(spark, tmp_path):
    spark.createDataFrame(enumerate([None, *ODD]), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    segmenter = segment.Segmenter(segment.default_model(), 2)
    wanted = spark.createDataFrame([(i, *[list(ids) for _, ids in segmenter.n_best(x or "")], None)[:3]
                                    for i, x in enumerate([None, *ODD])], "doc_id long, ids array<int>, next array<int>")
    hashes = {r[0]: tuple(r)[1:] for r in wanted.selectExpr(
        "doc_id", "xxhash64(ids)", "if(next is null, null, xxhash64(next))").collect()}
    found = segment.segment_documents(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: (r["ids_hash"], r["next_ids_hash"]) for r in found} == hashes
    assert all(r["restored"] for r in found)
