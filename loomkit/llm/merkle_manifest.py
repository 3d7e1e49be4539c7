"""Merkle manifest of a dataset, stored in van Emde Boas order.

Rows are hashed to leaves, the leaves of each group form a binary tree, and the
groups' roots form one more.  While a level has several nodes, every two become
their common hash; a node left over is hashed alone.

A tree is cut into aligned subtrees of ``HEIGHT`` levels.  Each is one stored
block, laid out by halving its height again and again: first the upper half, then
every lower subtree, each in the same way.  ``address`` finds a node by arithmetic,
for building as for reading siblings, and a path from leaf to root touches few
cache lines without knowing their size.  The roots of the blocks are the leaves
of the next blocks, so any number of rows takes a few rounds, and a group that
holds most rows is spread over many blocks."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.workers import stored
from loomkit.session import bound_batches
from loomkit.operators.ids import sequential_ids

HEIGHT = 12
#: One step of a path: where the sibling stands, and its digest.
STEP = 33
ALONE, LEFT, RIGHT = range(3)


def record_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of a row's values: ``-`` for null, otherwise the length in
    bytes, a colon and the value."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def joined_hash(*digests: bytes) -> bytes:
    """Hash of nodes: SHA-256 over their digests written as hex."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes ``index`` of one depth in a complete binary tree of
    so many levels in van Emde Boas order."""
    place = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        place = place + (1 << upper) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return place


class Subtree:
    """An aligned subtree: ``height`` levels above ``size`` leaves."""

    def __init__(self, size: int, height: int, nodes: bytes | None = None):
        self.size, self.height = size, height
        shape = ((2 << height) - 1, 32)
        self.nodes = np.zeros(shape, np.uint8) if nodes is None else np.frombuffer(nodes, np.uint8).reshape(shape)

    def level(self, up: int) -> np.ndarray:
        """Places of the nodes ``up`` levels above the leaves."""
        return address(self.height - up, np.arange(-(-self.size >> up)), self.height + 1)

    def build(self, leaves: list[bytes]) -> Subtree:
        for up in range(self.height + 1):
            if up:
                leaves = [joined_hash(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
            self.nodes[self.level(up)] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, 32)
        return self

    def paths(self, above: bytes) -> list[bytes]:
        """Steps from each leaf to this subtree's root, followed by those above."""
        steps, leaf = np.zeros((self.size, self.height, STEP), np.uint8), np.arange(self.size)
        for up in range(self.height):
            own, places = leaf >> up, self.level(up)
            sibling = own ^ 1
            found = sibling < len(places)
            steps[:, up, 0] = np.where(found, np.where(own & 1, LEFT, RIGHT), ALONE)
            steps[found, up, 1:] = self.nodes[places[sibling[found]]]
        return [s.tobytes() + above for s in steps]


def subtree_height(block: int, size: int) -> int:
    """All blocks of a tree are full but the last.  Only a first block that is
    alone can be lower, as its tree ends there."""
    return HEIGHT if block else (size - 1).bit_length()


def _blocks(leaves: DataFrame) -> DataFrame:
    """Subtrees over ``tree``, ``at`` (from 0 in each tree), ``digest`` (hex) and
    ``row``: tree, block, rows (in order), nodes and root (hex)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = [], []
            for block, digests in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                tree = Subtree(len(digests), subtree_height(block, len(digests))).build(
                    [bytes.fromhex(d) for d in digests])
                nodes.append(tree.nodes.tobytes())
                roots.append(nodes[-1][:32].hex())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(nodes, pa.binary()), pa.array(roots, pa.string())],
                ["tree", "block", "rows", "nodes", "root"])

    grouped = (leaves.groupBy("tree", F.shiftright("at", HEIGHT).alias("block"))
               .agg(F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("all"))
               .select("tree", "block", F.col("all.row").alias("rows"), F.col("all.digest").alias("digests")))
    kinds = {f.name: f.dataType.simpleString() for f in grouped.schema}
    return stored(grouped.mapInArrow(build, f"tree {kinds['tree']}, block bigint, rows {kinds['rows']}, nodes binary, "
                                            "root string"), "merkle-blocks")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of all levels, from the leaves up to one block in each tree."""
    levels = [_blocks(leaves)]
    while levels[-1].filter("block > 0").take(1):
        levels.append(_blocks(levels[-1].select("tree", F.col("block").alias("at"), F.col("root").alias("digest"),
                                                F.lit(None).cast("int").alias("row"))))
    return levels


def _walked(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Paths of all leaves of the blocks, given those of the blocks' roots
    (``tree``, ``at``, ``path`` and any other columns): the other columns, tree,
    at, row and path."""

    @F.pandas_udf("array<binary>")
    def paths(block: pd.Series, size: pd.Series, nodes: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([Subtree(n, subtree_height(b, n), data).paths(p)
                          for b, n, data, p in zip(block, size, nodes, path)], dtype=object)

    up = above.withColumnRenamed("tree", "_tree").withColumnRenamed("path", "_above")
    others = [c for c in above.columns if c not in ("tree", "at", "path")]
    joined = (blocks.drop("root").join(up, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("at")))
              .select("tree", "block", "rows", *others, paths("block", F.size("rows"), "nodes", "_above").alias("_paths")))
    return joined.select("tree", "block", *others, F.posexplode(F.arrays_zip("rows", "_paths")).alias("_i", "_one")).select(
        "tree", (F.shiftleft("block", HEIGHT) + F.col("_i")).alias("at"), *others, F.col("_one.rows").alias("row"),
        F.col("_one._paths").alias("path"))


def proven(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """All rows and columns of ``rows`` as ``row``, with ``subroot`` (the root of
    its group's tree), ``root`` (of the whole manifest) and ``path``.

    Leaves (``digest``, hex) follow ``order`` within their ``group``, then their
    digest; groups follow by name, the null one first.  ``path`` holds the
    siblings from leaf to root for ``folded`` and ``path_digest``.  Rows travel
    with their leaves, so drop long columns first."""
    bound_batches(rows.sparkSession)
    leaves = rows.select(F.col(group).alias("tree"), F.struct(*order).alias("_order"), F.col(digest).alias("digest"),
                         F.struct("*").alias("row"))
    levels = _grown(sequential_ids(leaves, [F.col("_order"), F.col("digest")], "at", 0, group_by=["tree"]))
    subroots = levels[-1].select(F.col("tree").alias("row"), F.col("root").alias("digest"), F.lit(0).alias("tree"))
    top = _grown(sequential_ids(subroots, [F.col("row")], "at", 0))
    found = top[-1].select("tree", F.col("block").alias("at"), "root", F.lit(b"").alias("path"))
    for blocks in reversed(top):
        found = _walked(blocks, found).select("tree", "at", "root", "row", "path")
        names, found = found, found.drop("row")
    roots = levels[-1].select(F.col("tree").alias("_name"), F.col("root").alias("subroot"))
    found = (names.join(roots, F.col("row").eqNullSafe(F.col("_name")))
             .select(F.col("row").alias("tree"), F.lit(0).cast("bigint").alias("at"), "subroot", "root", "path"))
    for blocks in reversed(levels):
        rows_found = _walked(blocks, found)
        found = rows_found.drop("row")
    return rows_found.select("row", "subroot", "root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root (hex) that a leaf leads to along a path.  It equals the
    manifest's root only if the leaf is the one that the path was made for."""

    @F.pandas_udf("string")
    def fold(leaves: pd.Series, paths: pd.Series) -> pd.Series:
        out = []
        for leaf, path in zip(leaves, paths):
            node = bytes.fromhex(leaf)
            for at in range(0, len(path), STEP):
                side, sibling = path[at], path[at + 1:at + STEP]
                node = joined_hash(*((node,), (sibling, node), (node, sibling))[side])
            out.append(node.hex())
        return pd.Series(out, dtype=object)

    return fold(digest, path)


def path_digest(path: Column) -> Column:
    """Hash of all siblings of a path, from the leaf up."""

    @F.pandas_udf("string")
    def digest(paths: pd.Series) -> pd.Series:
        return pd.Series([joined_hash(*(p[at + 1:at + STEP] for at in range(0, len(p), STEP) if p[at] != ALONE)).hex()
                          for p in paths], dtype=object)

    return digest(path)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
