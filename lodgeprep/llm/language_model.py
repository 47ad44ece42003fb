"""A language model by deleted interpolation, and the word-frequency baseline to judge it by.

The model predicts a text character by character, each word after one space, then the end of the
text. It mixes maximum-likelihood estimates of n-grams, from the longest to the shortest. How much
an estimate counts depends on how often its context occurred: contexts are put into buckets by
frequency, and each bucket's weight is learned by expectation-maximisation on texts that were left
out of the counts.

A character's chance depends only on the window that ends with it, the longest n-gram. So the model
is a table of all distinct windows of the texts, with exact counts, and so is the baseline one of all
words. The most frequent windows and words are broadcast; rarer ones, however many there are, are
looked up in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lodgeprep.llm import texts
from lodgeprep.llm.frames import table, written

ORDER = 6
#: Two numbers hold a window: three characters each, in so many bits a character.
CHARACTER = 21
#: One in so many training texts is left out of the counts; the weights are learned on all of those.
LEFT_OUT = 20
#: One for each binary length of a 64-bit count.
BUCKETS = 65
#: The chance of a character of which nothing is known.
ANY_CHARACTER = 1 / 65536
#: Words broadcast with their counts.
FREQUENT_WORDS = 200_000
#: Windows are broadcast in 2**SLOTS slots by their hash, in each slot the WAYS most frequent ones.
SLOTS, WAYS = 20, 4
#: Learning ends when expectation-maximisation would move no weight by more than this. Each step goes
#: further than that by a factor, which takes about half as many steps to the same weights.
TOLERANCE, FURTHER = 0.02, 1.8


def _symbols(block: texts.Block) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts with single spaces, each text after ORDER zeros, and where each
    text's first character stands. The zero after a text is its end."""
    chars, starts = texts.characters(block)
    space = chars == 32
    keep = ~space
    keep[:-1] |= ~space[1:]
    place = np.concatenate([[0], np.cumsum(keep)])[starts]
    place[-1] = keep[:-1].sum()
    chars = chars[:-1][keep[:-1]]
    n = np.arange(len(place))
    return np.insert(chars, np.repeat(place, ORDER), 0), place + (n + 1) * ORDER


def _windows(block: texts.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and the second half of the window of every character and end, and where each text's
    windows start."""
    chars, first = _symbols(block)
    code = chars.astype(np.int64)
    many = np.flatnonzero(code > 127)
    x = code[many]  # the bytes of the character, of which the code point takes six bits each
    code[many] = (x & 63 | x >> 2 & 63 << 6 | x >> 4 & np.where(x >> 24, 63, 15) << 12 | x >> 6 & 7 << 18)
    half = code.copy()
    half[1:] |= code[:-1] << CHARACTER
    half[2:] |= code[:-2] << 2 * CHARACTER
    own = np.ones(len(code), bool)
    own[(first[:, None] - np.arange(1, ORDER)).ravel()] = False
    own[0] = False
    at = np.flatnonzero(own)
    return half[at - 3], half[at], np.concatenate([[0], np.cumsum(np.diff(first) - ORDER + 1)])


def _hash(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    return texts.mix(head.view(np.uint64) * np.uint64(texts.BASE) + tail.view(np.uint64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each block, with how often they occur in training texts."""
    for batch in batches:
        flags = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("kept", "left_out")]
        for block in texts.blocks(batch.column("text"), 1 << 21):
            head, tail, start = _windows(block)
            window = _hash(head, tail)
            order = np.argsort(window)
            window = window[order]
            first = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
            counts = [np.add.reduceat(np.repeat(x[block.first: block.first + block.n], np.diff(start))[order],
                                      first, dtype=np.int64) for x in flags]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (head[order[first]], tail[order[first]], *counts)],
                ["head", "tail", "kept", "left_out"])


def _last(n: int) -> list[Column]:
    """The last n characters of a window."""
    return [F.col(half).bitwiseAND(F.lit((1 << CHARACTER * min(max(k, 0), 3)) - 1).cast("long")).alias(half)
            for half, k in (("head", n - 3), ("tail", n))]


def with_shorter(windows: DataFrame) -> DataFrame:
    """``windows`` (head, tail, kept, left_out) with two arrays: for the n-gram of each length that
    ends a window, its count and that of its context. ``without`` leaves out the texts left out;
    ``counts`` includes them."""
    before = F.shiftright("tail", CHARACTER).bitwiseOR(
        F.shiftleft(F.col("head").bitwiseAND((1 << CHARACTER) - 1), 2 * CHARACTER))
    context = Window.partitionBy(F.shiftright("head", CHARACTER), before)
    found = None
    for n in range(1, ORDER + 1):
        own = windows.groupBy(*_last(n)).agg(F.sum("kept").alias("kept"), F.sum("left_out").alias("left_out"))
        own = own.withColumn("all", F.col("kept") + F.col("left_out")).select(
            "head", "tail", "kept", "left_out", F.array("kept", F.sum("kept").over(context)).alias("without"),
            F.array("all", F.sum("all").over(context)).alias("counts"))
        if found is not None:
            shorter = found.select(F.col("head").alias("h"), F.col("tail").alias("t"),
                                   F.col("without").alias("w"), F.col("counts").alias("c"))
            head, tail = _last(n - 1)
            own = (own.withColumns({"own_h": head, "own_t": tail})
                   .join(shorter, (F.col("own_h") == F.col("h")) & (F.col("own_t") == F.col("t")))
                   .select("head", "tail", "kept", "left_out", F.concat("w", "without").alias("without"),
                           F.concat("c", "counts").alias("counts")))
        found = own
    return found


def _mix(column: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The chance of each window's last character; by n-gram length, the share of it that is due to
    this length and not to shorter ones, and the bucket of the context's frequency."""
    counts = column.flatten().to_numpy().reshape(-1, ORDER, 2)
    chance, shares, buckets = np.full(len(counts), ANY_CHARACTER), [], []
    for n in range(ORDER):
        context = counts[:, n, 1]
        buckets.append(np.frexp(context.astype(float))[1])
        weight = weights[n, buckets[n]]
        own = weight * counts[:, n, 0] / np.maximum(context, 1)
        chance = own + (1 - weight) * chance
        shares.append(own / chance)
    return chance, shares, buckets


def _expect(weights: np.ndarray):
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each n-gram length is reached, and how often it is used, by bucket."""
        total = np.zeros((2, ORDER, BUCKETS))
        for batch in batches:
            _, shares, buckets = _mix(batch.column("without"), weights)
            reached = batch.column("left_out").to_numpy().astype(float)
            for n in reversed(range(ORDER)):
                used = reached * shares[n]
                total[0, n] += np.bincount(buckets[n], reached, BUCKETS)
                total[1, n] += np.bincount(buckets[n], used, BUCKETS)
                reached = reached - used
        length, bucket = np.nonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(length), pa.array(bucket), *(pa.array(x[length, bucket]) for x in total)],
            ["length", "bucket", "reached", "used"])
    return expect


def learn_weights(counted: DataFrame) -> np.ndarray:
    """The weight of each n-gram length by bucket, against all shorter ones, from all texts left out.

    A bucket that they never reach has the weight of the next lower one that they do, or else 0.
    """
    left_out = written(counted.where("left_out > 0").select("left_out", "without"), "left-out")
    weights = np.full((ORDER, BUCKETS), 0.5)
    weights[:, 0] = 0
    moved = 1.0
    while moved > TOLERANCE:
        rows = (left_out.mapInArrow(_expect(weights), "length long, bucket long, reached double, used double")
                .groupBy("length", "bucket").agg(F.sum("reached").alias("reached"), F.sum("used").alias("used"))
                .toArrow())
        at = rows["length"].to_numpy(), rows["bucket"].to_numpy()
        better = np.minimum(rows["used"].to_numpy() / np.maximum(rows["reached"].to_numpy(), 1e-300), 0.9999)
        moved = np.abs(better - weights[at]).max(initial=0)
        weights[at] = np.clip(weights[at] + FURTHER * (better - weights[at]), np.minimum(better, 1e-6), 0.9999)
    reached = np.zeros(weights.shape, np.int64)
    reached[at] = at[1]
    return np.take_along_axis(weights, np.maximum.accumulate(reached, axis=1), 1)


def _chances(weights: np.ndarray):
    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            window = _hash(*(batch.column(c).to_numpy() for c in ("head", "tail")))
            chance = np.log10(_mix(batch.column("counts"), weights)[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(window.view(np.int64)), pa.array(chance), batch.column("n")], ["window", "chance", "n"])
    return chances


def train(docs: DataFrame) -> DataFrame:
    """Rows (window, chance, n) for every distinct window of ``docs`` (doc_id, text, learn): its hash,
    the log10 chance of its last character, and its count in the texts to learn from."""
    left_out = F.pmod(F.xxhash64("doc_id"), F.lit(LEFT_OUT)) == 0
    learn = F.coalesce("learn", F.lit(False))
    windows = written(docs.select("text", (learn & ~left_out).alias("kept"), (learn & left_out).alias("left_out"))
                      .mapInArrow(_count, "head long, tail long, kept long, left_out long")
                      .groupBy("head", "tail").agg(F.sum("kept").alias("kept"), F.sum("left_out").alias("left_out")),
                      "windows")
    counted = written(with_shorter(windows), "counted")
    rows = counted.select("head", "tail", "counts", (F.col("kept") + F.col("left_out")).alias("n"))
    return written(rows.mapInArrow(_chances(learn_weights(counted)), "window long, chance double, n long"), "chances")


def _frequent(chances: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent windows and their chances, by way and slot."""
    slot = F.shiftrightunsigned("window", 64 - SLOTS)
    way = F.row_number().over(Window.partitionBy(slot).orderBy(F.desc("n"), "window")) - 1
    rows = chances.select("window", F.col("chance").cast("float").alias("chance"), way.alias("way")).where(
        F.col("way") < WAYS).toArrow()
    window = rows["window"].to_numpy().view(np.uint64)
    at = rows["way"].to_numpy(), window >> np.uint64(64 - SLOTS)
    known, chance = np.zeros((WAYS, 1 << SLOTS), np.uint64), np.zeros((WAYS, 1 << SLOTS), np.float32)
    known[at], chance[at] = window, rows["chance"].to_numpy()
    return known, chance


def _look_up(block: texts.Block, known: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For each text, the sum of its known windows' chances, and its other windows."""
    head, tail, start = _windows(block)
    window = _hash(head, tail)
    slot = (window >> np.uint64(64 - SLOTS)).astype(np.int64)
    found, rest = np.zeros(len(window)), np.arange(len(window))
    for way in range(WAYS):
        hit = known[way, slot[rest]] == window[rest]
        found[rest[hit]] = chance[way, slot[rest[hit]]]
        rest = rest[~hit]
    first = pa.array(np.searchsorted(rest, start).astype(np.int32))
    return np.add.reduceat(found, start[:-1]), pa.ListArray.from_arrays(first, pa.array(window[rest].view(np.int64)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in texts.blocks(batch.column("text"), 1 << 22):
            word, n = np.unique(texts.words(block).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _score(model: Broadcast, frequent: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            for block in texts.blocks(batch.column("text")):
                words = texts.words(block)
                if len(known):
                    at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                    found = known[at] == words.hash
                else:
                    at, found = np.zeros(len(words.hash), int), np.zeros(len(words.hash), bool)
                logs = np.bincount(words.text[found], np.log10(counts[at[found]] + 0.1), block.n).astype(float)
                rare = np.flatnonzero(~found)
                score, windows = _look_up(block, *model.value)
                first = np.searchsorted(words.text[rare], np.arange(block.n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.n),
                     pa.array(np.bincount(words.text, minlength=block.n)),
                     pa.array(np.bincount(words.text[found], minlength=block.n)), pa.array(logs, pa.float64()),
                     pa.array(score), windows,
                     pa.ListArray.from_arrays(pa.array(first), pa.array(words.hash[rare].view(np.int64)))],
                    ["doc_id", "n_words", "n_known", "logs", "score", "windows", "rare"])
    return score


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score) for all rows of ``docs``;
    both models learn from those where ``learn`` is true.

    ``key`` is a unique integer. Tokens are words, A-Z in lower case, and one end for each text; a
    NULL text has only its end. n_known counts the tokens that training texts contain. base_score is
    the sum of log10((c + 0.1) / (N + 0.1 (V + 1))), with a token's count c among the N training
    tokens, V of them distinct. score is the log10 probability that the model gives the text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), learn.alias("learn"))
    training = rows.where("learn")
    vocabulary = written(training.select("text").mapInArrow(_count_words, "word long, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    n_words, n_distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_texts = training.count()
    n_all, n_kinds = n_words + n_texts, n_distinct + (n_texts > 0)

    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    known, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(known)
    chances = train(rows)
    sc = spark.sparkContext
    scorer = _score(sc.broadcast(_frequent(chances)), sc.broadcast((known[order], counts[order])))
    scored = written(rows.select("doc_id", "text").mapInArrow(
        scorer, "doc_id long, n_words long, n_known long, logs double, score double, windows array<long>, "
                "rare array<long>"), "scores")

    words = (scored.select("doc_id", F.explode("rare").alias("word")).join(vocabulary, "word")
             .select("doc_id", F.lit(1).alias("more"), F.log10(F.col("n") + 0.1).alias("more_logs"),
                     F.lit(0.0).alias("more_score")))
    windows = (scored.select("doc_id", F.explode("windows").alias("window")).join(chances, "window")
               .select("doc_id", F.lit(0), F.lit(0.0), "chance"))
    found = words.union(windows).groupBy("doc_id").agg(
        *(F.sum(c).alias(c) for c in ("more", "more_logs", "more_score")))
    more = F.coalesce("more", F.lit(0))
    unknown = F.col("n_words") - F.col("n_known") - more
    end = float(np.log10(n_texts + 0.1))
    whole = float(np.log10(n_all + 0.1 * (n_kinds + 1)))
    return (scored.drop("rare", "windows").join(found, "doc_id", "left").select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + more + int(n_texts > 0)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - unknown + end
         - (F.col("n_words") + 1) * whole).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of every document, by models that never see a tenth of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(table(spark, folder, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
