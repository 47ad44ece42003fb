"""Near-duplicate texts: an exact join of word n-gram sets by Jaccard similarity.

Two sets whose similarity reaches the threshold differ in few elements. The universe of elements is
hashed into more segments than that, so some segment must hold the same elements of both (the
pigeonhole principle); its hash is a signature that both sets share. The number of segments follows
from the size of the sets, so sets are handled in bands of similar size, and a set close to the next
band has signatures for that band too.

What each set indexes depends on its cost:

* Small sets have half as many segments, and index each segment whole and with any one element left
  out. So their segments stay large enough to tell texts apart.
* Larger sets have some segments to spare. They leave out as many of their most frequent signatures,
  which mostly come from passages that many texts share.

Sets with a common signature are compared by bitmaps that never overstate their difference. What
passes is compared exactly. A group of sets reports only enough pairs to connect it, not all of them.

A large group is split into parts of bounded size, which different tasks compare. First each part is
linked in itself and to a few representatives of the whole group. That joins most near copies. Then only
the sets outside the group's largest component still have to meet all parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lodgeprep.llm import texts
from lodgeprep.llm.components import components
from lodgeprep.llm.frames import free_name, table, written

SHINGLE = 5
U64 = np.uint64
#: The first size of each band. Sets of up to three shingles resemble only equal ones.
BANDS = [4, 6, 9, 14, 24]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 3 // 2)
BANDS = np.array(BANDS)
#: From this band on sets have segments to spare instead of leaving out elements.
SPARING = 5
#: Groups of more sets are compared in parts of about this many; fewer if their bitmaps are large.
PART_SETS, PART_BYTES = 4000, 16 << 20
#: About so many sets of a large group are compared with all of its parts first.
REPRESENTATIVES = 8
#: Guests that a task holds at a time, and pairs that it collects before it hands them on.
GUESTS, MAX_PAIRS = 1000, 100_000


class Sets(NamedTuple):
    """The shingle sets of some texts, one after another."""

    owner: np.ndarray  #: text of each shingle
    shingle: np.ndarray
    size: np.ndarray  #: by text
    digest: np.ndarray  #: hash of each set; 0 for an empty one


def shingle_sets(block: texts.Block) -> Sets:
    """Distinct runs of five words, A-Z in lower case. A shorter text is one run."""
    words = texts.words(block)
    n_words = np.bincount(words.text, minlength=block.n)
    run = texts.runs(words.hash, SHINGLE)
    inside = words.text[: len(run)] == words.text[SHINGLE - 1:]
    owner, shingle = words.text[: len(run)][inside], run[inside]
    first = np.cumsum(n_words) - n_words
    for n in range(1, SHINGLE):
        short = np.flatnonzero(n_words == n)
        if len(short):
            own = words.hash[first[short][:, None] + np.arange(n)]
            total = own[:, 0] + U64(n)
            for k in range(1, n):
                total = total * U64(texts.BASE) + own[:, k]
            owner, shingle = np.append(owner, short), np.append(shingle, texts.mix(total))
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    owner, shingle = owner[new], shingle[new]
    digest, size = np.zeros(block.n, U64), np.bincount(owner, minlength=block.n)
    np.add.at(digest, owner, texts.mix(shingle))
    return Sets(owner, shingle, size, np.where(size > 0, texts.mix(digest + size.astype(U64)), U64(0)))


def _bitmaps(sets: Sets) -> list[bytes]:
    """For each set, which of some bits an odd number of shingles hash to.

    Two sets differ in at least as many shingles as their bitmaps in bits. There are four to eight
    bits for each shingle.
    """
    bits = 64 << np.ceil(np.log2(np.maximum(sets.size, 16) / 16)).astype(np.int64)
    start = np.cumsum(bits) - bits
    at = (texts.mix(sets.shingle ^ U64(1)) & (bits - 1).astype(U64)[sets.owner]).astype(np.int64)
    odd = np.bincount(start[sets.owner] + at, minlength=int(bits.sum())) & 1
    packed = np.packbits(odd.astype(bool)).tobytes()
    return [packed[a // 8: (a + b) // 8] for a, b in zip(start, bits, strict=True)]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in texts.blocks(batch.column("text")):
            sets = shingle_sets(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.n), pa.array(sets.size),
                 pa.array(sets.digest.view(np.int64)), pa.array(_bitmaps(sets), pa.binary())],
                ["doc_id", "size", "set", "bits"])


def _signatures(sets: Sets, up: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set, signature, and the band with the number of signatures to spare, for each set's own band
    (``up`` = 0) or for the next one."""
    band = np.searchsorted(BANDS, sets.size, "right") - 1 + up
    largest = BANDS[np.clip(band, 0, len(BANDS) - 2) + 1] - 1
    use = (sets.size >= BANDS[0]) & ((up == 0) | (4 * BANDS[np.clip(band, 0, None)] <= 5 * sets.size))
    apart = 2 * largest // 9  # the most elements in which similar sets of this band differ
    small = band < SPARING
    n_segments = np.where(small, (apart + 2) // 2, apart + 2 + (apart + 1) // 7) * use
    start = np.cumsum(n_segments) - n_segments

    chosen = use[sets.owner]
    owner, shingle = sets.owner[chosen], sets.shingle[chosen]
    segment = start[owner] + (texts.mix(shingle ^ U64(2)) % n_segments[owner].astype(U64)).astype(np.int64)
    content, count = np.zeros(n_segments.sum(), U64), np.bincount(segment, minlength=n_segments.sum())
    element = texts.mix(shingle)
    np.add.at(content, segment, element)

    of = np.repeat(np.arange(len(use)), n_segments)
    name = texts.mix(((np.arange(len(of)) - start[of]) * 1000 + band[of]).astype(U64))
    filled = np.bincount(of, count > 0, len(use)).astype(np.int64)
    own_apart = (sets.size + np.minimum(largest, sets.size * 5 // 4)) // 9
    # Segments that are empty in both sets count as equal. A set with enough others can do without.
    spare = np.where(small, 0, np.maximum(filled - own_apart - 1, 0))
    kept = (count > 0) | (small | (filled <= own_apart))[of]
    whole = texts.mix(content[kept] + name[kept])
    left_out = small[owner]
    part = texts.mix(content[segment[left_out]] - element[left_out] + name[segment[left_out]])
    of = np.concatenate([of[kept], owner[left_out]])
    return of, np.concatenate([whole, part]), (band << 32) + spare


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in texts.blocks(batch.column("text")):
            sets = shingle_sets(block)
            _, first = np.unique(sets.digest, return_index=True)
            once = np.zeros(block.n, bool)  # equal sets in a block need one index entry
            once[first] = True
            keep = once[sets.owner]
            sets = sets._replace(owner=sets.owner[keep], shingle=sets.shingle[keep], size=sets.size * once)
            for up in (0, 1):
                of, signature, spare = _signatures(sets, up)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.view(np.int64)), pa.array(sets.digest.view(np.int64)[of]),
                     pa.array(spare[of])], ["signature", "set", "spare"])


class Members(NamedTuple):
    """Some sets of a group."""

    ids: np.ndarray
    size: np.ndarray
    label: np.ndarray  #: component, as far as known
    travels: np.ndarray  #: whether the set visits all parts of its group
    packed: np.ndarray  #: bitmaps

    def where(self, chosen: np.ndarray) -> Members:
        return Members(*[x[chosen] for x in self])


def _members(rows: list[tuple]) -> Members:
    ids, size, label, travels, packed = zip(*[r[3:] for r in rows], strict=True)
    own = np.empty(len(packed), object)
    own[:] = packed
    return Members(np.array(ids), np.array(size), np.array(label), np.array(travels), own)


def _folded(packed: np.ndarray, width: int) -> np.ndarray:
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8), 0)
                     for x in packed])


def _pairs(home: Members, guests: Members, stays: np.ndarray, every: bool) -> Iterator[tuple[int, int]]:
    """Pairs of a guest and a set at home that may be similar and aren't in one component yet: all of
    them, or else just enough to connect the sets.

    Sets at home that don't stay are guests as well, so they are met by guests with smaller ids only.
    """
    if not len(guests.ids):
        return
    width = min(map(len, chain(home.packed, guests.packed)))
    bits, visiting = _folded(home.packed, width), _folded(guests.packed, width)
    for i, own in enumerate(guests.ids):
        size = guests.size[i]
        other = np.flatnonzero((home.label != guests.label[i]) & (stays | (home.ids > own)))
        other = other[5 * np.minimum(home.size[other], size) >= 4 * np.maximum(home.size[other], size)]
        apart = np.bitwise_count(bits[other] ^ visiting[i]).sum(1, dtype=np.int64)
        near = 9 * apart <= home.size[other] + size
        other, apart = other[near], apart[near]
        if not every and len(other):
            other = other[np.argsort(apart, kind="stable")]
            joined, first = np.unique(home.label[other], return_index=True)
            other = other[first]
            for label in (home.label, guests.label):
                label[np.isin(label, joined)] = guests.label[i]
        for j in other:
            yield min(int(own), int(home.ids[j])), max(int(own), int(home.ids[j]))


def _compare(every: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Candidate pairs of each part of a group: those of the sets at home there, which come first, and
    those with guests from other parts, which pass through in small numbers."""
    def batch_of(found: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        rows = chain.from_iterable(
            zip(*[batch.column(c).to_pylist() for c in ("signature", "part", "guest", "set", "size", "root",
                                                        "travels", "bits")], strict=True)
            for batch in batches)
        for _, part in groupby(rows, itemgetter(0, 1)):
            home = None
            for guest, some in groupby(part, itemgetter(2)):
                while chunk := list(islice(some, GUESTS if guest else None)):
                    if not guest:
                        home = _members(chunk)
                        labels, count = np.unique(home.label, return_counts=True)
                        stays = home.label == labels[count.argmax()]  # these are linked already
                        pairs = _pairs(home, home.where(~stays), stays, every)
                    elif home is not None:
                        pairs = _pairs(home, _members(chunk), ~home.travels, every)
                    else:
                        continue
                    for pair in pairs:
                        found.add(pair)
                        if len(found) >= MAX_PAIRS:
                            yield batch_of(found)
                            found.clear()
        yield batch_of(found)
    return compare


def _in_parts(rows: DataFrame, travels: Column) -> DataFrame:
    """Each set in its part of the group. Those that travel are guests in all others."""
    rows = rows.withColumn("travels", F.coalesce((F.col("parts") > 1) & travels, F.lit(False)))
    return (rows.withColumn("part", F.explode(
                F.when(F.col("travels"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))))
            .withColumn("guest", F.col("part") != F.col("own"))
            .select("signature", "part", "guest", "set", "size", "root", "travels", "bits"))


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Adds the component of each set; a set without links is its own."""
    return (rows.join(roots.withColumnRenamed("node", "set"), "set", "left")
            .withColumn("root", F.coalesce("root", "set")))


def _unlinked(rows: DataFrame, doubtful: DataFrame) -> DataFrame:
    """The groups with sets left to compare, with their largest component: a row for each part (column
    own), so that a join with the sets of a large group is spread over tasks.

    A group of one part was compared as a whole. Nothing is left there unless two of its sets, those of
    ``doubtful`` among them, were taken for similar and aren't.
    """
    rows = rows.join(doubtful.withColumn("doubt", F.lit(1)), "set", "left")
    return (rows.groupBy("signature", "parts", "root").agg(F.count("*").alias("of_root"), F.max("doubt").alias("doubt"))
            .groupBy("signature", "parts").agg(F.max_by("root", F.struct("of_root", "root")).alias("largest"),
                                               F.count("*").alias("roots"), F.max("doubt").alias("doubt"))
            .where("roots > 1 AND (parts > 1 OR doubt = 1)")
            .select("signature", "largest", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("own")))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in texts.blocks(batch.column("text")):
            sets = shingle_sets(block)
            till = np.concatenate([[0], np.cumsum(sets.size)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.digest.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(till), pa.array(sets.shingle.view(np.int64)))],
                ["set", "shingles"])


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  part_sets: int = PART_SETS) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): for each row of ``docs``, the size of its shingle set
    and the least key that it reaches by links between texts of similarity 0.8 or more.

    ``key`` is a unique integer. NULL and wordless texts have no shingles and no links. Groups of more
    than ``part_sets`` sets are compared in parts; the result is the same for any number.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sets = written(docs.mapInArrow(_describe, "doc_id long, size long, set long, bits binary"), "sets")

    index = docs.select("text").mapInArrow(_index, "signature long, set long, spare long")
    index = index.withColumn("n", F.count("*").over(Window.partitionBy("signature"))).where("n > 1")
    frequent = Window.partitionBy("set", "spare").orderBy(F.desc("n"), F.desc("signature"))
    index = written(index.distinct().withColumn("rank", F.row_number().over(frequent))
                    .where("rank > (spare & 4294967295)")
                    .select("signature", "set", F.shiftright("spare", 32).alias("band")), "signatures")
    # Many signatures have the same sets; one of them is enough.
    groups = (index.groupBy("signature").agg(F.bit_xor(F.xxhash64("set")).alias("sets"),
                                             F.count("*").alias("n"), F.max("band").alias("band"))
              .where("n > 1").groupBy("sets", "n").agg(F.min(F.struct("signature", "band")).alias("g")))
    # A bitmap has at most a byte for each shingle, and a band's sizes end where the next one begins.
    most_bytes = F.greatest(F.lit(32.0), int(BANDS[SPARING]) * F.pow(F.lit(1.5), F.col("g.band") + 1 - SPARING))
    groups = groups.select("g.signature", "n", F.ceil(F.col("n") * F.least(F.lit(1.0), F.greatest(
        F.lit(1 / part_sets), most_bytes / PART_BYTES))).cast("int").alias("parts"))
    one = sets.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
                                  F.first("bits").alias("bits"))
    members = written(index.drop("band").join(groups, "signature").join(one, "set")
                      .withColumn("own", F.pmod(F.hash("set"), "parts")), "groups")
    needed = written(members.select("doc_id").distinct(), "compared")
    shingles = written(docs.join(needed, "doc_id", "left_semi").select("text")
                       .mapInArrow(_shingles, "set long, shingles array<long>"), "shingles")

    pairs, links, roots = None, None, None
    for every in (False, True):
        if roots is None:
            rows = _in_parts(members.withColumn("root", F.col("set")),
                             F.pmod(F.xxhash64("set"), "n") < REPRESENTATIVES)
        else:
            doubtful = pairs.join(links, ["a", "b"], "left_anti").select(F.col("a").alias("set")).distinct()
            unlinked = _unlinked(_rooted(members.select("signature", "set", "parts"), roots), doubtful)
            rows = _in_parts(_rooted(members.join(written(unlinked, "unlinked"), ["signature", "own"]), roots),
                             F.col("root") != F.col("largest"))
        pairs = written(rows.repartition("signature", "part")
                        .sortWithinPartitions("signature", "part", "guest", "set")
                        .mapInArrow(_compare(every), "a long, b long").distinct(), "pairs")
        paired = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        needed = shingles.join(paired, "set", "left_semi")
        common = F.size(F.array_intersect("x", "y"))
        found = (pairs.join(needed.toDF("a", "x"), "a").join(needed.toDF("b", "y"), "b")
                 .where(100 * common >= 80 * (F.size("x") + F.size("y") - common)).select("a", "b"))
        links = written(found if links is None else found.union(links), "similar")
        roots = written(components(links), "components")

    labelled = (sets.select("doc_id", "size", "set").join(roots, F.col("set") == F.col("node"), "left")
                .withColumn("root", F.when(F.col("size") > 0, F.coalesce("root", "set"))))
    least = labelled.where("size > 0").groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    return (labelled.join(least, "root", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that have a similar text with a smaller key."""
    own = free_name(docs, "copy_id")
    copies = similar_texts(docs, key, text).where("doc_id <> component_id")
    copies = written(copies.select(F.col("doc_id").alias(own)), "copies")
    return docs.join(copies, F.col(key) == F.col(own), "left_anti")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return similar_texts(table(spark, folder, "documents"))
