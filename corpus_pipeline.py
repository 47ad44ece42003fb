"""Prepares a corpus for training: from raw documents to token ids.

Each stage gets the documents that the one before it kept, and all but the last return documents
with the same columns. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeprep.llm import decontaminate, host_quality, segment, similar_sets, toxicity
from lodgeprep.llm.frames import table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that a model of the labelled ones takes for toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, folder, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that break a quality rule, and all those of hosts that mostly do."""
    return host_quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return similar_sets.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that contain an item of the benchmark."""
    items = decontaminate.with_answers(table(spark, folder, "benchmark"))
    return decontaminate.drop_contaminated(docs, items)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and scores of the best segmentations of each document."""
    return (segment.encode(docs.select("doc_id", "text"), segment.default_model())
            .select("doc_id", "encoded.ids", "encoded.scores", "encoded.restored", "encoded.others"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages on the table documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
