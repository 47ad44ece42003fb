"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams by language in Spark; what reaches the driver is one table of languages by
buckets. Prediction broadcasts that table's logarithms and scores batches of texts in numpy from
the sparse counts of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.llm import texts
from lodgeprep.llm.frames import table

SIZES = range(1, 4)
BITS = 15
#: The model is fitted on about so many labelled texts of each language, or all if there are fewer.
TEXTS_PER_LANGUAGE = 8000
#: Texts scored together at most: a text's number and a bucket make up one 32-bit key.
BLOCK_TEXTS = 1 << (31 - BITS)
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray  #: by language
    log_prob: np.ndarray  #: by bucket and language


def _counts(block: texts.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and count of the n-grams in a block, for the pairs that occur."""
    chars, starts = texts.characters(block)
    owner = np.repeat(np.arange(block.n, dtype=np.int32) << BITS, np.diff(starts))
    keys = []
    for n, bucket in texts.buckets(chars[: len(owner)], SIZES, BITS):
        own = owner[: len(bucket)]
        keys.append((own + bucket.astype(np.int32))[own == owner[n - 1:]])
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    found = keys[first]
    return found >> BITS, found & ((1 << BITS) - 1), np.diff(first, append=len(keys))


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for block in texts.blocks(batch.column("text"), max_texts=BLOCK_TEXTS):
            text, bucket, count = _counts(block)
            for language in set(labels[block.first: block.first + block.n]):
                own = np.array([x == language for x in labels[block.first: block.first + block.n]])[text]
                sums.setdefault(language, np.zeros(1 << BITS, np.int64))
                sums[language] += np.bincount(bucket[own], count[own], 1 << BITS).astype(np.int64)
    for language, n in sums.items():
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(at)), pa.array(at.astype(np.int32)), pa.array(n[at])],
            ["label", "bucket", "n"])


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fits the model on the rows that have a text and a label.

    Of a frequent language about ``texts_per_language`` rows are used, chosen by a hash of ``key``.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    docs = docs.where("text IS NOT NULL AND label IS NOT NULL")
    shares = {r["label"]: r["count"] for r in docs.groupBy("label").count().collect()}
    if not shares:
        return Model([], np.zeros(0), np.zeros((1 << BITS, 0)))
    languages = sorted(shares)
    part = F.create_map(*[F.lit(x) for k in languages for x in (k, texts_per_language / shares[k])])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    counted = (docs.where(draw < part[F.col("label")]).select("text", "label")
               .mapInArrow(_count_languages, "label string, bucket int, n long")
               .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
    n = np.zeros((1 << BITS, len(languages)))
    place = {k: i for i, k in enumerate(languages)}
    n[counted["bucket"].to_numpy(), [place[x] for x in counted["label"].to_pylist()]] = counted["n"].to_numpy()
    prior = np.array([shares[k] for k in languages], float)
    return Model(languages, np.log(prior / prior.sum()),
                 np.log((n + 0.5) / (n.sum(0) + 0.5 * (1 << BITS))).astype(np.float32))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _predict(column: pa.Array, model: Model) -> pa.Array:
    best, score = np.zeros(len(column), int), np.zeros(len(column))
    for block in texts.blocks(column, max_texts=BLOCK_TEXTS):
        text, bucket, count = _counts(block)
        # Each text has at least the space before it, so no text is missing in ``text``.
        first = np.searchsorted(text, np.arange(block.n))
        logits = np.add.reduceat(model.log_prob[bucket] * count[:, None], first, dtype=float)
        logits += model.log_prior
        logits -= logits.max(1, keepdims=True)
        rows = slice(block.first, block.first + block.n)
        best[rows], score[rows] = logits.argmax(1), 1 / np.exp(logits).sum(1)
    known = np.fromiter((_has_letter(x.as_py()) for x in column), bool, len(column))
    names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], ["lang_pred", "score"])


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score, which replace columns so named.

    score is the language's posterior probability. A text that is NULL or has no letter is ``und``
    with score 0, and so is every text if the model has seen no labelled text.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def scored(column: pa.Array) -> pa.Array:
        return _predict(column, shared.value)

    found = scored(F.col(text))
    return docs.withColumn("lang_pred", found).withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def predict_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never sees a third of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = train(docs.where("NOT held_out"))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")
