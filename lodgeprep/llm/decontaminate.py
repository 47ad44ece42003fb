"""Finds benchmark items in training texts: BM25 with block-max WAND, then an exact comparison.

The items are the indexed collection, and every passage of every text is a query. An item's score is
its share of the score it would reach on its own text. An item longer than a passage is indexed in
overlapping parts of a passage's length, and has the score of its best part, so one threshold fits
short and long items.
Retrieval returns every item above the threshold. It never looks at most of them: words whose
largest possible shares don't add up to the threshold can't retrieve an item alone, so only the
posting blocks of the other words are visited, and items only in blocks whose largest shares reach
the threshold.

A retrieved item counts as a leak if runs of words of its question, and of its answer if it has one,
stand in the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.llm import texts
from lodgeprep.llm.frames import free_name, table

#: Passages begin every STEP words and have 2 * STEP words.
STEP = 32
THRESHOLD = 0.5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
#: Words whose largest impacts add up to less than this are looked up only where others match.
SKIPPED = 0.15
#: Texts are compared by runs of three words; a question or answer needs five words for that.
RUN, MIN_WORDS = 3, 5
#: The least share of the runs of an item's question, and of its answer, that a text must contain.
MIN_OVERLAP = 0.6
#: Items in one broadcast index, about 2 kB each. A larger benchmark gets several.
MAX_ITEMS = 50_000

LEAK = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


class Lists(NamedTuple):
    """For each term, in ``place[start[t]: start[t + 1]]`` items or blocks, with their impact."""

    start: np.ndarray
    place: np.ndarray
    impact: np.ndarray

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All entries of the lists of ``terms``: position in ``terms``, place and impact."""
        n = self.start[terms + 1] - self.start[terms]
        owner = np.repeat(np.arange(len(terms)), n)
        at = np.arange(len(owner)) - (np.cumsum(n) - n)[owner] + self.start[terms][owner]
        return owner, self.place[at], self.impact[at]


class Index(NamedTuple):
    words: np.ndarray  #: hashes in ascending order
    term: np.ndarray  #: their terms, numbered by ascending largest impact
    largest: np.ndarray  #: the largest impact of each term
    items: Lists
    blocks: Lists
    item: np.ndarray  #: the item of each indexed part; the lists number the parts
    ids: list[int | None]
    short: dict[int, np.ndarray]  #: the words of items that have too few for a run
    runs: list[tuple[np.ndarray, np.ndarray]]  #: hashed runs of each item's question and answer


def _runs(hashes: np.ndarray) -> np.ndarray:
    return texts.runs(hashes, RUN)


def _words_by_text(column: pa.Array) -> list[np.ndarray]:
    found = []
    for block in texts.blocks(column):
        words = texts.words(block, texts.PUNCTUATION)
        found += np.split(words.hash, np.searchsorted(words.text, np.arange(1, block.n)))
    return found


def build_index(ids: list[int | None], questions: pa.Array, answers: pa.Array) -> Index:
    asked, answered = _words_by_text(questions), _words_by_text(answers)
    whole = [np.concatenate(x) for x in zip(asked, answered, strict=True)]
    split = [[w[at: at + 2 * STEP] for at in range(0, max(1, len(w) - STEP), STEP)] for w in whole]
    of_part = np.repeat(np.arange(len(whole)), np.fromiter(map(len, split), np.int64, len(whole)))
    parts = [x for own in split for x in own]
    length = np.fromiter(map(len, parts), np.int64, len(parts))
    part = np.repeat(np.arange(len(parts)), length)
    words, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_inverse=True)
    pairs, count = np.unique(place * len(parts) + part, return_counts=True)
    place, part = np.divmod(pairs, max(1, len(parts)))
    n_parts = np.bincount(place, minlength=len(words))[place]
    weight = np.log(1 + (len(parts) - n_parts + 0.5) / (n_parts + 0.5))
    weight *= count * (K1 + 1) / (count + K1 * (1 - B + B * length[part] / max(1, length.sum() / max(1, len(parts)))))
    impact = weight / np.bincount(part, weight, len(parts))[part]

    largest = np.zeros(len(words))
    np.maximum.at(largest, place, impact)
    order = np.argsort(largest, kind="stable")
    term = np.empty(len(words), np.int64)
    term[order] = np.arange(len(words))

    by_term = np.lexsort((part, term[place]))
    terms, part, impact = term[place][by_term], part[by_term], impact[by_term]
    first = np.flatnonzero(np.diff(terms * (len(parts) + 1) + part // BLOCK_ITEMS, prepend=-1))
    block_max = np.maximum.reduceat(impact, first) if len(first) else impact
    edges = np.arange(len(words) + 1)
    return Index(
        words, term, largest[order], Lists(np.searchsorted(terms, edges), part, impact),
        Lists(np.searchsorted(terms[first], edges), part[first] // BLOCK_ITEMS, block_max), of_part, ids,
        {i: w for i, w in enumerate(whole) if len(w) < RUN},
        [(_runs(q if len(a) >= MIN_WORDS <= len(q) else w), _runs(a if len(a) >= MIN_WORDS else a[:0]))
         for q, a, w in zip(asked, answered, whole, strict=True)])


def retrieve(block: texts.Block, words: texts.Words, index: Index,
             threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and score of every item that some passage finds with ``threshold`` or more."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    n_terms, n_blocks = len(index.words), len(index.item) // BLOCK_ITEMS + 1
    if not n_terms or not len(words.hash):
        return none
    at = np.minimum(np.searchsorted(index.words, words.hash), n_terms - 1)
    known = np.flatnonzero(index.words[at] == words.hash)
    first = np.searchsorted(words.text, np.arange(block.n + 1))
    n_passages = (np.diff(first) + STEP - 1) // STEP
    base = np.concatenate([[0], np.cumsum(n_passages)])
    text = words.text[known]
    half = (known - first[text]) // STEP
    # A word lies in the passage that begins with its half and in the one before, if there is one.
    passage, term = base[text] + half, index.term[at[known]]
    before = half > 0
    keys = np.sort(np.concatenate([passage * n_terms + term, (passage[before] - 1) * n_terms + term[before]]))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    passage, term = keys // n_terms, keys % n_terms

    # Within a passage the terms now ascend by their largest impact.
    total = np.cumsum(index.largest[term])
    start = np.searchsorted(passage, np.arange(base[-1] + 1))
    total -= np.concatenate([[0.0], total])[start[passage]]
    needed = total >= min(SKIPPED, threshold)
    rest = np.bincount(passage[~needed], index.largest[term[~needed]], base[-1])
    owner, place, impact = index.blocks.of(term[needed])
    keys = passage[needed][owner] * n_blocks + place
    order = np.argsort(keys, kind="stable")
    keys, impact = keys[order], impact[order]
    first_key = np.flatnonzero(np.diff(keys, prepend=-1))
    if not len(first_key):
        return none
    bound = np.add.reduceat(impact, first_key) + rest[keys[first_key] // n_blocks]
    reached = keys[first_key][bound >= threshold]

    best: dict[tuple[int, int], float] = {}
    for p in np.unique(reached // n_blocks):
        _, item, impact = index.items.of(term[start[p]: start[p + 1]])
        inside = np.isin(item // BLOCK_ITEMS, reached[reached // n_blocks == p] % n_blocks)
        scores = np.bincount(item[inside], impact[inside])
        of_text = int(np.searchsorted(base, p, "right")) - 1
        for i in np.flatnonzero(scores >= threshold):
            key = of_text, int(index.item[i])
            best[key] = max(best.get(key, 0.0), float(scores[i]))
    if not best:
        return none
    found = np.array(sorted(best))
    return found[:, 0], found[:, 1], np.array([best[tuple(x)] for x in found.tolist()])


def _leaks(column: pa.Array, index: Index, threshold: float, min_overlap: float) -> pa.Array:
    found: list[list[dict]] = [[] for _ in range(len(column))]
    for block in texts.blocks(column):
        words = texts.words(block, texts.PUNCTUATION)
        last, own, runs = -1, words.hash[:0], words.hash[:0]
        for text, item, score in zip(*retrieve(block, words, index, threshold), strict=True):
            if text != last:
                last, own = text, words.hash[slice(*np.searchsorted(words.text, [text, text + 1]))]
                runs = _runs(own)
            if item in index.short and not np.array_equal(index.short[item], own):
                continue
            question, answer = (float(np.isin(x, runs).mean()) if len(x) else None for x in index.runs[item])
            if min(1.0 if x is None else x for x in (question, answer)) >= min_overlap:
                found[block.first + text].append(
                    {"item_id": index.ids[item], "score": float(score),
                     "question_overlap": question, "answer_overlap": answer})
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                               ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
    return pa.array(found, kind)


def _search(index: Broadcast, threshold: float, min_overlap: float):
    @F.arrow_udf(LEAK)
    def search(column: pa.Array) -> pa.Array:
        return _leaks(column, index.value, threshold, min_overlap)
    return search


def leaks(items: DataFrame, text: Column, threshold: float = THRESHOLD,
          min_overlap: float = MIN_OVERLAP) -> Column:
    """The items found in a text: an array of item_id, score and the two overlaps, maybe empty.

    ``items`` has the columns item_id (an integer), question and answer. Words are compared without
    punctuation and case. If the question or the answer has fewer than five words, both are compared
    as one text; an item with fewer than three words in all is found only where it is the whole text.
    NULL texts contain nothing, and items without words are never found. Each row of ``items`` is an
    item of its own, even if it repeats another one or has no item_id.
    """
    n_indexes = items.count() // MAX_ITEMS + 1
    found = []
    for k in range(n_indexes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_indexes)) == k)
        rows = part.select("item_id", "question", "answer").toArrow().combine_chunks()
        columns = [pa.concat_arrays(rows[c].chunks) if rows[c].num_chunks else pa.array([], pa.string())
                   for c in ("question", "answer")]
        index = items.sparkSession.sparkContext.broadcast(build_index(rows["item_id"].to_pylist(), *columns))
        found.append(_search(index, threshold, min_overlap)(text))
    return F.concat(*found)


def with_answers(items: DataFrame, text: str = "text") -> DataFrame:
    """Items given as one text: the last sentence is the answer, what stands before the question."""
    answer = F.regexp_extract(text, r"(?s)[.!?]\s+([^.!?]+[.!?]?\s*)$", 1)
    question = F.left(F.col(text), F.length(text) - F.length(answer))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no item."""
    to = free_name(docs, "leaks")
    return docs.withColumn(to, leaks(items, F.col(text))).where(F.size(to) == 0).drop(to)


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that its text contains."""
    items = with_answers(table(spark, folder, "benchmark"))
    docs = table(spark, folder, "documents")
    return (docs.select("doc_id", F.explode(leaks(items, F.col("text"))).alias("leak"))
            .select("doc_id", "leak.*"))
