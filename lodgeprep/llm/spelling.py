"""Groups spelling variants: rare words one edit away from much more frequent ones.

If two words differ by one inserted, deleted or replaced character, either the first or the second half
of each stands unchanged at its end of the other. So a search matches one half exactly, from its end of
the word inwards, and goes on through the other half with one error allowed.

The searches run on an index of the words joined by delimiters, read in both directions: a table of all
their suffixes in order (an FM-index). What has been matched so far is an interval of ranks in that
order, and one more character narrows it. An interval that reaches the delimiter is a whole word.

The vocabulary grows with the texts, so it has many indexes. Words that can match share three characters
at the end where the search begins. Those with the same three characters are indexed together, or in
several blocks if they are many, and each word is looked up in each of its blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeprep.llm.frames import written

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent the usual spelling of a word is, at least.
TIMES = 10
#: The characters that words share if one half of them is the same.
SHARED = MIN_LENGTH // 2
#: With so many words left to choose from and more characters to go than that, words are compared directly.
FEW, FAR = 4, 40
#: Words in one index.
BLOCK = 40_000
#: Different words that a task counts before it hands them on.
COUNTED = 100_000

RUN = re.compile(rf"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}")
FOUND = "word string, n_near long, near_n long, near string"


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows (word, n): the words of at least seven letters, with A-Z in lower case, that occur twice or
    more in all texts. NULL has no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for x in batch.column(0):
                # Lower case for bytes concerns A-Z only.
                found.update(RUN.findall((x.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if len(found) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])

    return (docs.select(text).mapInArrow(count, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).where(f"n >= {MIN_COUNT}"))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words with a delimiter (0) after each, and where the delimiters are."""
    text = np.frombuffer("".join([x + "\0" for x in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
    return text, np.flatnonzero(text == 0)


def _one_error(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    same, till = 0, min(len(a), len(b))
    while same < till:  # doubles in on the length of the common beginning
        half = (same + till + 1) // 2
        same, till = (half, till) if a[same:half] == b[same:half] else (same, half - 1)
    if len(a) == len(b):
        return same < len(a) and a[same + 1:] == b[same + 1:]
    a, b = sorted((a, b), key=len)
    return a[same:] == b[same + 1:]


class Index:
    """Words with a delimiter after each, and the ranks of all suffixes of that text.

    Suffixes end at their delimiter, and delimiters rank by their place.
    """

    def __init__(self, words: list[str]):
        self.words = words
        text, ends = _codes(words)
        self.n, self.n_words = len(text), len(ends)
        self.letters, letter = np.unique(text, return_inverse=True)
        self.begins = np.concatenate([[0], ends + 1])[:-1]
        rank = letter + self.n_words
        rank[ends] = np.arange(self.n_words)
        size = 1
        while True:  # ranks by the first character, by the first two, four and so on
            after = np.append(rank[size:], np.zeros(min(size, self.n), np.int64))
            key = rank * (2 * self.n + 1) + np.where(rank < self.n_words, 0, after)
            order = np.argsort(key)
            new = np.diff(key[order], prepend=-1) > 0
            rank[order] = np.cumsum(new) - 1
            if new.all():
                break
            size *= 2
        self.order = order
        self.before = letter[order - 1]  # the character before each suffix, by rank
        self.places = np.sort(self.before * (self.n + 1) + np.arange(self.n))

    def _extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes with one more character in front."""
        return (np.searchsorted(self.places, letter * (self.n + 1) + low),
                np.searchsorted(self.places, letter * (self.n + 1) + high))

    def _letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different characters in front of the suffixes of each interval, and whose they are."""
        n_letters = len(self.letters)
        wide = high - low > n_letters
        size = np.where(wide, 0, high - low)
        of = np.repeat(np.arange(len(low)), size)
        rows = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + low[of]
        of, letter = np.divmod(np.concatenate([
            np.unique(of * n_letters + self.before[rows]),
            (np.flatnonzero(wide)[:, None] * n_letters + np.arange(n_letters)).ravel()]), n_letters)
        return of[letter > 0], letter[letter > 0]

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word of the index, by place, with one error between them that leaves
        the last ``exact`` characters of the query alone. Each pair comes once."""
        text, ends = _codes(queries)
        begins = np.concatenate([[0], ends + 1])[:-1]
        own = np.searchsorted(self.letters, text)
        own[self.letters[np.minimum(own, len(self.letters) - 1)] != text] = len(self.letters)  # not indexed

        def finish(query: np.ndarray, till: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            """Matches what is left of each query exactly, up to the delimiter in front."""
            while len(query):
                left = till > begins[query]
                low, high = self._extend(np.where(left, own[till - 1], 0), low, high)
                whole = (high > low) & ~left
                start = self.order[self.places[low[whole]]]
                found.append(query[whole] * self.n_words + np.searchsorted(self.begins, start))
                on = (high > low) & left
                query, till, low, high = query[on], till[on] - 1, low[on], high[on]

        found = [np.zeros(0, np.int64)]
        query, till = np.arange(len(queries)), ends.copy()  # what lies before ``till`` isn't matched yet
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.n_words)
        for k in range(int(exact.max(initial=0))):
            on = np.flatnonzero(k < exact)
            low[on], high[on] = self._extend(own[ends[on] - 1 - k], low[on], high[on])
        till -= exact
        on = high > low
        while on.any():
            query, till, low, high = query[on], till[on], low[on], high[on]
            short = (high - low > FEW) | (till - begins[query] <= FAR)
            for k in np.flatnonzero(~short).tolist():
                q = int(query[k])
                words = np.searchsorted(self.begins, self.order[low[k]: high[k]], "right") - 1
                found.append(np.array([q * self.n_words + w for w in words.tolist()
                                       if _one_error(queries[q], self.words[w])], np.int64))
            query, till, low, high = query[short], till[short], low[short], high[short]
            left = till > begins[query]
            # One error here: skip a character of the query, put one in, or replace one.
            finish(query[left], till[left] - 1, low[left], high[left])
            of, letter = self._letters_before(low, high)
            a, b = self._extend(letter, low[of], high[of])
            finish(query[of], till[of], a, b)
            other = left[of] & (letter != own[till[of] - 1])
            finish(query[of][other], till[of][other] - 1, a[other], b[other])
            query, till = query[left], till[left] - 1
            low, high = self._extend(own[till], low[left], high[left])
            on = high > low
        return np.divmod(np.unique(np.concatenate(found)), max(self.n_words, 1))


def _search(rows: pa.Table) -> pa.Table:
    """For each query of a block, how many words are near it, and the most frequent of them."""
    backwards, is_query = rows["backwards"][0].as_py(), rows["is_query"].to_numpy()
    queries = rows["word"].filter(pa.array(is_query)).to_pylist()
    words = sorted(zip(rows["word"].filter(pa.array(~is_query)).to_pylist(),
                       rows["n"].to_numpy()[~is_query].tolist(), strict=True))
    words, n = [w for w, _ in words], np.array([n for _, n in words], np.int64)
    half = [len(x) // 2 for x in queries]
    if backwards:
        query, word = Index([x[::-1] for x in words]).near([x[::-1] for x in queries], np.array(half, np.int64))
        # The other direction finds those that also have the second half in common.
        new = np.array([not words[w].endswith(queries[q][half[q]:])
                        for q, w in zip(query.tolist(), word.tolist(), strict=True)], bool)
        query, word = query[new], word[new]
    else:
        query, word = Index(words).near(queries, np.array([len(x) - h for x, h in zip(queries, half, strict=True)],
                                                          np.int64))
    order = np.lexsort((word, -n[word], query))
    query, first, n_near = np.unique(query[order], return_index=True, return_counts=True)
    best = word[order][first]
    return pa.table([pa.array([queries[q] for q in query.tolist()], pa.string()), pa.array(n_near),
                     pa.array(n[best]), pa.array([words[w] for w in best.tolist()], pa.string())],
                    ["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows (word, n_near, near_n, near) for the words that have others one error away: their number,
    and the most frequent of them (of equals, the smallest).

    ``words`` has distinct words of at least MIN_LENGTH characters with their counts n. No task holds
    more than about ``block`` words and as many queries.
    """
    n_buckets = max(1, -(-2 * words.count() // block))
    both = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    end = F.when(F.col("backwards"), F.left("word", F.lit(SHARED))).otherwise(F.right("word", F.lit(SHARED)))
    both = both.withColumn("bucket", F.pmod(F.xxhash64(end), F.lit(n_buckets)))
    sizes = (both.groupBy("backwards", "bucket").count()
             .select("backwards", "bucket", F.ceil(F.col("count") / block).alias("blocks")))
    dealt = (both.join(sizes, ["backwards", "bucket"])
             .withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("is_query", F.explode(F.array(F.lit(False), F.lit(True)))))
    query = F.when(F.col("is_query"), F.col("own")).otherwise(F.col("other")).alias("query_block")
    index = F.when(F.col("is_query"), F.col("other")).otherwise(F.col("own")).alias("index_block")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return (dealt.groupBy("backwards", "bucket", query, index).applyInArrow(_search, FOUND)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("near_n"), "best.near"))


def spelling_groups(words: DataFrame, times: int = TIMES, block: int = BLOCK) -> DataFrame:
    """``words`` (word, n) with their usual spelling.

    ``form`` is the most frequent word one error away (of equals, the smallest), if it is at least
    ``times`` as frequent; ``form_n`` is its count and ``n_near`` the number of all words one error away.
    ``root`` is the word that following the forms leads to; a word without form is its own root.
    """
    words = written(words, "words")
    near = near_words(words, block)
    usual = F.col("near_n") >= times * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"),
        F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``times`` as frequent, which bounds the number of steps; every join doubles them.
    steps = math.log(found.agg(F.max("n")).first()[0] or 1, times)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.toDF("root", "next")
        roots = written(roots.join(further, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
