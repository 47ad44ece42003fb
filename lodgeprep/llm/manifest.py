"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of a last tree,
whose root stands for the whole dataset. Three successive nodes make one of the next level. Whoever
knows the root can check a single row by its proof, without the others.

Proofs are made for a block of neighbouring rows at a time. Their paths to the root share most nodes,
so a block first works out which nodes it can't derive from its own rows, fetches each of those once,
derives all others, and then writes down the proof of every row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeprep.llm.frames import numbered, written

WIDTH = 3
#: Levels built at once; a block has up to WIDTH**STEPS neighbouring leaves.
STEPS = 7
#: The number of the last tree. The others are numbered from 0 in the order of their groups.
LAST = -1

NODE = "tree long, level int, position long, n long, digest string"
PROOF = "subroot string, root string, path array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    leaves: DataFrame  #: the rows with number, tree, position in it and n, the size of the tree
    nodes: DataFrame  #: all nodes by tree, level and position; n is the number of nodes in the level
    n_trees: int
    digest: str  #: the column of ``leaves`` with their digests
    steps: int


def row_digest(*columns: str | Column) -> Column:
    """The hex SHA-256 of a row: each value with its length in bytes before it, ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts]), 256)


def _combine(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _grow(leaves: pa.Table, steps: int) -> pa.Table:
    """The next levels above the nodes of one block, fewer if the tree ends before."""
    leaves = leaves.sort_by("position")
    tree, level, n = (leaves[c][0].as_py() for c in ("tree", "level", "n"))
    first, digests = leaves["position"][0].as_py(), leaves["digest"].to_pylist()
    rows = []
    for _ in range(steps):
        if n == 1:
            break
        digests = [_combine(digests[i: i + WIDTH]) for i in range(0, len(digests), WIDTH)]
        first, level, n = first // WIDTH, level + 1, -(-n // WIDTH)
        rows += [(tree, level, first + i, n, x) for i, x in enumerate(digests)]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["tree", "level", "position", "n", "digest"])


def _all_nodes(leaves: DataFrame, largest: int, steps: int) -> DataFrame:
    """The nodes of trees with up to ``largest`` leaves, which have the columns of NODE."""
    levels = [leaves]
    while largest > 1:
        below = levels[-1].where(f"n > 1 and level = {steps * (len(levels) - 1)}")
        levels.append(written(below.groupBy("tree", F.expr(f"position div {WIDTH**steps}")).applyInArrow(
            lambda block: _grow(block, steps), NODE), "nodes"))
        largest = -(-largest // WIDTH**steps)
    nodes = levels[0]
    for more in levels[1:]:
        nodes = nodes.union(more)
    return nodes


def build(rows: DataFrame, group: str, order: str, digest: str = "digest", steps: int = STEPS) -> Manifest:
    """The trees over ``rows``: one for each value of ``group``, its rows ordered by ``order``.

    Groups follow one another in ascending order, NULL first. Rows with equal ``order`` are ordered by
    their digests, so the result doesn't depend on the order in which rows are read. A group may hold
    any share of the rows. ``rows`` should be narrow: they are sorted once. Each task builds ``steps``
    levels above a block of neighbouring leaves.
    """
    leaves = numbered(rows, F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first(), digest)
    groups = leaves.groupBy(F.col(group).alias("of")).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    groups = written(numbered(groups, "first", to="tree"), "groups")
    n_trees, largest = groups.agg(F.count("*"), F.max("n")).first()
    leaves = written(leaves.join(groups, F.col(group).eqNullSafe(F.col("of"))).drop("of")
                     .withColumn("position", F.col("number") - F.col("first")).drop("first"), "leaves")
    nodes = _all_nodes(leaves.select("tree", F.lit(0).alias("level"), "position", "n",
                                     F.col(digest).alias("digest")), largest or 0, steps)
    subroots = nodes.where("n = 1").select(
        F.lit(LAST).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("position"),
        F.lit(n_trees).cast("long").alias("n"), "digest")
    return Manifest(leaves, nodes.union(_all_nodes(written(subroots, "subroots"), n_trees, steps)),
                    n_trees, digest, steps)


def _levels(at: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each level of a tree of ``n`` leaves: its number, the nodes above the leaves ``at``, and the
    nodes that these are combined with but that don't follow from ``at``."""
    level = 0
    while n > 1:
        above = np.unique(at // WIDTH)
        run = (above[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        yield level, at, np.setdiff1d(run[run < n], at, assume_unique=True)
        at, n, level = above, -(-n // WIDTH), level + 1


def _both_trees(leaves: pa.Table, n_trees: int) -> list[tuple[int, np.ndarray, int]]:
    tree, n = leaves["tree"][0].as_py(), leaves["n"][0].as_py()
    return [(tree, np.unique(leaves["position"].to_numpy()), n), (LAST, np.array([tree]), n_trees)]


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """The rows of ``manifest.leaves``, or those of them in ``wanted``, with their proofs.

    ``path`` has a step for each level up to the root: what stands to the left and to the right of
    the node in its run, as one text each. ``subroot`` is the root of the row's own tree.
    """
    n_trees = manifest.n_trees
    wanted = manifest.leaves if wanted is None else wanted
    rows = wanted.select("tree", F.expr(f"position div {WIDTH**manifest.steps}").alias("block"), "position", "n",
                         F.col(manifest.digest).alias("digest"), F.struct(wanted.columns).alias("row"))

    def missing(leaves: pa.Table) -> pa.Table:
        tree, block = leaves["tree"][0].as_py(), leaves["block"][0].as_py()
        found = [(of, level, x) for of, at, n in _both_trees(leaves, n_trees)
                 for level, _, absent in _levels(at, n) for x in absent.tolist()]
        of, level, position = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array([tree] * len(found), pa.int64()), pa.array([block] * len(found), pa.int64()),
                         pa.array(of, pa.int64()), pa.array(level, pa.int32()), pa.array(position, pa.int64())],
                        ["to_tree", "block", "tree", "level", "position"])

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        of, level, position, digest = (fetched[c].to_pylist() for c in ("of", "level", "position", "digest"))
        known = dict(zip(zip(of, level, position, strict=True), digest, strict=True))
        own = leaves["position"].to_numpy()
        digests = dict(zip(own.tolist(), leaves["digest"].to_pylist(), strict=True))
        left, right, steps, tops = [], [], [], []
        for of, at, n in _both_trees(leaves, n_trees):
            if of == LAST:
                own, digests = np.full(len(own), at[0]), {int(at[0]): tops[0]}
            for level, nodes, absent in _levels(at, n):
                digests |= {x: known[of, level, x] for x in absent.tolist()}
                steps.append(len(left) + np.searchsorted(nodes, own))
                for x in nodes.tolist():
                    start = x - x % WIDTH
                    left.append("".join([digests[k] for k in range(start, x)]))
                    right.append("".join([digests[k] for k in range(x + 1, min(start + WIDTH, n))]))
                above = {x: _combine([digests[k] for k in range(WIDTH * x, min(WIDTH * x + WIDTH, n))])
                         for x in np.unique(nodes // WIDTH).tolist()}
                own, digests, n = own // WIDTH, above, -(-n // WIDTH)
            tops.append(next(iter(digests.values())))
        flat = pa.array(np.stack(steps, 1).ravel() if steps else np.zeros(0, np.int64))
        step = pa.StructArray.from_arrays([pa.array(left, pa.string()).take(flat),
                                           pa.array(right, pa.string()).take(flat)], ["left", "right"])
        till = pa.array(np.arange(len(own) + 1, dtype=np.int32) * len(steps))
        return pa.table([leaves["row"], *[pa.array([x] * len(own)) for x in tops],
                         pa.ListArray.from_arrays(till, step)], ["row", "subroot", "root", "path"])

    schema = StructType([rows.schema["row"], *StructType.fromDDL(PROOF)])
    absent = rows.groupBy("tree", "block").applyInArrow(
        missing, "to_tree long, block long, tree long, level int, position long")
    fetched = (absent.join(manifest.nodes.drop("n"), ["tree", "level", "position"])
               .select(F.col("to_tree").alias("tree"), "block", F.col("tree").alias("of"), "level", "position",
                       "digest"))
    return (rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(expand, schema).select("row.*", "subroot", "root", "path"))


def folded(digest: str | Column, path: str | Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest,
                       lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))
