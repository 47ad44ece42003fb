"""Toxicity: bags of subword embeddings, averaged into a linear softmax.

A text is the average of the embeddings of its words and of the character n-grams inside them, so a
misspelling that training never saw still shares most of its vectors with the known word. Embeddings
and softmax are trained jointly in numpy, on a bounded sample of labelled texts. Subwords that tell
nothing about the label keep the embedding zero, or else the many rare ones would learn the sample
by heart. Since everything after the lookup is linear, scoring needs only what each bucket adds to
the log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.llm import texts
from lodgeprep.llm.frames import free_name, table

SIZES = range(3, 7)
BITS = 18
DIMENSIONS = 4
#: The model is fitted on at most so many labelled texts of class 0 and of class 1.
SAMPLE = (5000, 2500)
#: A bucket has an embedding if its share of a text correlates with the label by this much, in at
#: least so many texts.
MIN_CORRELATION, MIN_TEXTS = 0.1, 5
STEPS, RATE, DECAY = 200, 0.05, 0.001
#: A text is rejected from this score on.
THRESHOLD = 0.3


class Model(NamedTuple):
    weights: np.ndarray  #: what a bucket adds to the log-odds of class 1, times its share of a text
    bias: float


def _subwords(block: texts.Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts and hashed buckets of the words, and of the n-grams that don't reach beyond a word and
    the spaces around it."""
    chars, starts = texts.characters(block)
    owner = np.repeat(np.arange(block.n + 1, dtype=np.int32), np.diff(starts, append=len(chars)))
    spaces = np.cumsum(chars == 32, dtype=np.int32)
    for n, bucket in texts.buckets(chars, SIZES, BITS):
        begin = np.flatnonzero(spaces[n - 2: len(bucket) + n - 2] == spaces[: len(bucket)])
        yield owner[begin], bucket[begin]
    found = texts.words(block)
    yield found.text, (found.hash >> np.uint64(64 - BITS)).astype(np.uint32)


def _shares(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, bucket and the bucket's share of the text's subwords, for the pairs that occur."""
    for block in texts.blocks(column, 1 << 17):  # small, as it runs beside the driver
        keys = np.sort(np.concatenate([(t.astype(np.int64) << BITS) + b for t, b in _subwords(block)]))
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        text, count = keys[first] >> BITS, np.diff(first, append=len(keys))
        total = np.bincount(text, count, block.n)
        yield text + block.first, keys[first] & ((1 << BITS) - 1), count / total[text]


def fit(column: pa.Array, labels: np.ndarray, weights: np.ndarray) -> Model:
    """Trains the model on texts with labels 0 and 1; a text counts ``weights`` times."""
    weights = weights / weights.sum()
    mean_label = float(weights @ labels)
    sums, n_texts = np.zeros((3, 1 << BITS)), np.zeros(1 << BITS)
    for text, bucket, share in _shares(column):
        n_texts += np.bincount(bucket, minlength=1 << BITS)
        for k, x in enumerate((share, share ** 2, share * labels[text])):
            sums[k] += np.bincount(bucket, x * weights[text], 1 << BITS)
    spread = np.sqrt(np.maximum(sums[1] - sums[0] ** 2, 1e-20))
    both = (sums[2] - sums[0] * mean_label) / (spread * np.sqrt(mean_label * (1 - mean_label)) + 1e-20)
    told = np.flatnonzero((n_texts >= MIN_TEXTS)
                          & (np.abs(both) > max(MIN_CORRELATION, 4 / np.sqrt(len(labels)))))
    scale = 1 / (spread[told] * np.sqrt(max(1, len(told))))

    place = np.full(1 << BITS, -1)
    place[told] = np.arange(len(told))
    inputs = np.zeros((len(labels), len(told)), np.float32)
    for text, bucket, share in _shares(column):
        known = place[bucket] >= 0
        inputs[text[known], place[bucket[known]]] = share[known]
    inputs *= scale

    draw = np.random.default_rng(0)
    params = [draw.normal(0, 0.01, (len(told), DIMENSIONS)), draw.normal(0, 1, (DIMENSIONS, 2)),
              np.log([1 - mean_label + 1e-6, mean_label + 1e-6])]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    wanted = np.stack([1 - labels, labels], 1)
    for step in range(1, STEPS + 1):  # Adam
        embedding, output, bias = params
        average = inputs @ embedding
        logits = average @ output + bias
        found = np.exp(logits - logits.max(1, keepdims=True))
        error = (found / found.sum(1, keepdims=True) - wanted) * weights[:, None]
        gradients = [inputs.T @ (error @ output.T) + 10 * DECAY / max(1, len(told)) * embedding,
                     average.T @ error + DECAY * output, error.sum(0)]
        for p, g, m, v in zip(params, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g ** 2 - v)
            p -= RATE * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    embedding, output, bias = params
    log_odds = np.zeros(1 << BITS, np.float32)
    log_odds[told] = scale * (embedding @ (output[:, 1] - output[:, 0]))
    return Model(log_odds, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", sample: tuple[int, int] = SAMPLE) -> Model:
    """Fits the model on the texts of ``docs`` that ``labels`` marks with 0 or 1.

    Of each class at most ``sample`` texts are used, chosen by a hash of the key; they are weighted
    so that the classes keep their shares. Without texts of both classes the score is the same for
    every text.
    """
    labels = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label")))
    n = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = [labels.where(F.col("label") == k).orderBy(F.xxhash64("key"), "key").limit(sample[k])
              for k in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # at most sum(sample) short rows
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
            .join(chosen, "key").select("text", "label").toArrow().combine_chunks())
    marked = rows["label"].to_numpy().astype(float)
    if not 0 < marked.sum() < len(marked):
        return Model(np.zeros(1 << BITS, np.float32), -20.0 if not marked.any() else 20.0)
    weight = [n[k] / (marked == k).sum() for k in (0, 1)]
    text = rows["text"].combine_chunks()
    return fit(text, marked, np.where(marked == 1, weight[1], weight[0]))


def _score(column: pa.Array, model: Model) -> pa.Array:
    score = np.zeros(len(column))
    for block in texts.blocks(column):
        odds, total = np.zeros(block.n), np.zeros(block.n)
        for text, bucket in _subwords(block):
            total += np.bincount(text, minlength=block.n)[: block.n]
            known = np.flatnonzero(model.weights[bucket])
            odds += np.bincount(text[known], model.weights[bucket[known]], block.n)[: block.n]
        logit = odds / np.maximum(total, 1) + model.bias
        score[block.first: block.first + block.n] = 1 / (1 + np.exp(-np.clip(logit, -40, 40)))
    return pa.array(score)


def score(docs: DataFrame, model: Model, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the probability of class 1 in the column ``to``, which is replaced if there.

    NULL and empty texts have the score of a text without any known subword.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return _score(column, shared.value)

    return docs.withColumn(to, scored(F.col(text)))


def drop_toxic(docs: DataFrame, model: Model, text: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``."""
    to = free_name(docs, "toxicity")
    return score(docs, model, text, to).where(F.col(to) < threshold).drop(to)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never sees a quarter of the labels."""
    def held_out(key: str):
        return F.crc32(F.col(key).cast("string")) % 4 == 2

    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, table(spark, folder, "labels").where(~held_out("doc_id")))
    return (score(docs, model).withColumn("held_out", held_out("doc_id"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
            .select("doc_id", "held_out", "score", "predicted"))
