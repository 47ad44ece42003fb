"""Token ids in ORC files, ordered by document id.

Each file holds one range of document ids in ascending order. Its stripes have run-length encoded
ids, row indexes and a Bloom filter on the document id, so a reader splits files by stripe and
skips the parts that cannot hold the documents it looks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lodgeprep.llm import texts
from lodgeprep.llm.encoder import encoder_of
from lodgeprep.llm.frames import table
from lodgeprep.sources.workspace import new_folder

END = 2
#: Bytes of text that are encoded at once.
BATCH_BYTES = 4 << 20


def _encode_rows(path: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = encoder_of(path), 0
        for batch in batches:
            for at, many in texts.slices(batch.column("text"), BATCH_BYTES):
                part = batch.slice(at, many)
                ids, n = encoder.encode(part.column("text").to_pylist(), end)
                till = np.concatenate([[0], np.cumsum(n)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(start + till[:-1]), pa.array(n),
                     pa.ListArray.from_arrays(pa.array(till.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "start", "n_tokens", "ids"])
                start += int(till[-1])
    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end: int = END) -> None:
    """Encodes every text (NULL as an empty one), appends ``end`` and writes ORC files.

    ``key`` holds integers. The files have the columns doc_id, start (ids before the document in
    its own file), n_tokens and ids. Rows with equal keys all stay, in any order among themselves.
    """
    (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode_rows(tokenizer, end), "doc_id long, start long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.row.index.stride", "1000").orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the files with start counted from the first document of the first file."""
    rows = spark.read.schema("doc_id long, start long, n_tokens long, ids array<int>").orc(folder)
    rows = rows.withColumn("file", F.col("_metadata.file_path"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(
        Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    # The files are a few short rows.
    return (rows.join(F.broadcast(files), "file").withColumn("start", F.col("start") + F.col("base"))
            .select("doc_id", "start", "n_tokens", "ids"))


@F.arrow_udf(LongType())
def ids_crc32(column: pa.Array) -> pa.Array:
    """The CRC-32 of each list of ids as little-endian 32-bit integers."""
    till = column.offsets.to_numpy()
    data = memoryview(column.values.to_numpy().astype("<u4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a: 4 * b]) for a, b in zip(till[:-1], till[1:], strict=True)],
                    pa.int64())


def tokenize_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token ids of every document and returns what the files hold, by digest.

    ``tokenizer`` is a tokenizer file; by default byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    to = new_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), to, tokenizer)
    return (read_token_files(spark, to)
            .select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")))
