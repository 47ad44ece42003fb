"""Packs tokenized documents into as few sequences of a fixed length as best fit finds.

Documents are sorted by length, longest first, and so are the gaps that sequences still have. In each
round the longest documents left look for their successor among the gaps, the smallest that holds them;
with no such gap they begin new sequences. Many documents then want the same gaps. Their rank decides:
the first ones fill the first gap, the next ones the next. The gaps shrink, and the next round begins.

Equally long documents are interchangeable, and so are equally large gaps. So a round moves whole ranges
of ranks, and there are no more rounds than lengths, whatever the number of documents. What each round
decided goes to all tasks, and each finds the places of its own range of the sorted documents.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeprep.llm import texts
from lodgeprep.llm.encoder import encoder_of
from lodgeprep.llm.frames import free_name, numbered, table, written
from lodgeprep.llm.token_files import BATCH_BYTES, ids_crc32

CAPACITY = 4096
END = 1


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where documents go, given how many there are of each length.

    One row for each range of ranks: its first rank, the sequence that this document is put in, how many
    documents each sequence gets, and where the first of them begins there. Every range at least halves
    its gaps, so for each length there are few.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence and number
    rooms: list[int] = []
    plan, rank, n_sequences = [], 0, 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not gaps[room]:
                insort(rooms, room)
            gaps[room].append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                leave(capacity, n_sequences, n)
                n_sequences += n
                continue
            room = rooms[at]
            first, n = gaps[room].pop()
            if not gaps[room]:
                del rooms[at]
            each = min(room // length, left)
            filled = min(n, left // each)
            plan.append((rank, first, each, capacity - room))
            rank, left = rank + filled * each, left - filled * each
            leave(room - each * length, first, filled)
            leave(room, first + filled, n - filled)
    return np.array(plan, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with the columns sequence_id and offset, which are replaced if there.

    ``length`` holds integers. Pieces in one sequence follow each other without gaps. A piece without
    length, or longer than ``capacity``, has no place: both columns are NULL.
    """
    rank = free_name(pieces, "rank")
    size = F.when(F.col(length).between(1, capacity), F.col(length).cast("long"))
    # The hash lets several tasks share the documents of one length.
    ranked = numbered(pieces, size.desc_nulls_last(), F.xxhash64(*pieces.columns), to=rank)
    counts = {r[0]: r[1] for r in ranked.groupBy(size).count().collect() if r[0]}  # one for each length
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    @F.arrow_udf("struct<sequence: long, at: long>")
    def place(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        found = plan.value
        none = np.array(lengths.is_null())
        ranks, lengths = ranks.to_numpy(), lengths.fill_null(0).to_numpy()
        if not len(found):
            found = np.ones((1, 4), np.int64)
        first, sequence, each, start = found[np.searchsorted(found[:, 0], ranks, "right") - 1].T
        return pa.StructArray.from_arrays(
            [pa.array(sequence + (ranks - first) // each, mask=none),
             pa.array(start + (ranks - first) % each * lengths, mask=none)], ["sequence", "at"])

    to = free_name(ranked, "place")
    return (ranked.withColumn(to, place(rank, size)).withColumn("sequence_id", F.col(to)["sequence"])
            .withColumn("offset", F.col(to)["at"]).drop(to, rank))


def cut(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = END,
        capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every text (NULL as an empty one), each with ``end`` after it, in pieces of at
    most ``capacity`` ids.

    Columns: doc_id (the values of ``key``, which may repeat), piece (from 0), start (ids of the text
    before the piece), length and ids.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            for at, many in texts.slices(batch.column("text"), BATCH_BYTES):
                part = batch.slice(at, many)
                ids, n = encoder.encode(part.column("text").to_pylist(), end)
                n_pieces = -(-n // capacity)
                of = np.repeat(np.arange(many), n_pieces)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                length = np.minimum(n[of] - piece * capacity, capacity)
                till = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of)), pa.array(piece.astype(np.int32)),
                     pa.array(piece * capacity), pa.array(length),
                     pa.ListArray.from_arrays(pa.array(till), pa.array(ids))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(pieces, StructType([rows.schema["doc_id"], *StructType.fromDDL(
        "piece int, start long, length long, ids array<int>")]))


def sequences(packed: DataFrame) -> DataFrame:
    """Rows (sequence_id, ids): the ids of each sequence, from packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.where("sequence_id is not null").groupBy("sequence_id")
            .agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids")))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut(table(spark, folder, "documents"), tokenizer)
    # Sorting reads its rows twice, so they are kept.
    return pack(written(pieces.withColumn("ids_crc32", ids_crc32("ids")).drop("ids"), "pieces"))
