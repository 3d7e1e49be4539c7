"""Exact duplicates by compressed radix tries.

Texts are equal when they are the same bytes after lower-casing A-Z.  Each Arrow
batch first folds its own copies into local groups, so a text that fills a third
of the corpus is sent on once per batch.  Local groups are then partitioned by
text length and content hash, and every partition inserts the full byte strings
into a Patricia trie whose terminal nodes hold the owner of all equal texts.
Rows arrive in key order, so a subtree whose keys have passed is complete: once
the trie holds ``SPILL_BYTES`` it is written out and its memory freed."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.workers import stored
from loomkit.session import bound_batches

SPILL_BYTES = 64 * 1024 * 1024


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving slices."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Node:
    """A node below the edge ``label``; ``owner`` is set where a key ends."""

    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner = label, {}, None


class PatriciaTrie:
    """Compressed radix trie of byte strings."""

    def __init__(self):
        self.root, self.held = Node(b""), 0

    def terminal(self, key: bytes) -> Node:
        """The node at which ``key`` ends, inserted where it is new."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            rest = key[at:]
            if child is None:
                child = node.children[key[at]] = Node(rest)
                self.held += len(rest)
                return child
            common = shared_prefix(child.label, rest)
            if common < len(child.label):  # split the edge
                upper = node.children[key[at]] = Node(child.label[:common])
                child.label = child.label[common:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + common
        return node

    def owners(self) -> Iterator[object]:
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if node.owner is not None:
                yield node.owner
            waiting.extend(node.children.values())


class Owner:
    """All local groups of one text and the row that stays."""

    __slots__ = ("best", "size", "groups")

    def __init__(self):
        self.best, self.size, self.groups = None, 0, []

    def add(self, group: int, doc: int | None, size: int) -> None:
        rank = (doc is not None, doc or 0, -group)  # the largest id; a null id only if there is no other
        self.best = rank if self.best is None else max(self.best, rank)
        self.size += size
        self.groups.append(group)


def local_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Equal texts of each Arrow batch as one row: ``row`` (the row with the
    largest id, all its columns), ``group_id``, ``best`` (that row's place in
    ``members``), ``members`` (ids), ``length``, ``text_hash`` (SHA-256)."""
    bound_batches(docs.sparkSession)
    names = docs.columns
    id_at, text_at = names.index(doc_id), names.index(text)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 40
        for batch in batches:
            whole = batch.column(0)
            ids = whole.field(id_at).to_pylist()
            groups: dict[bytes, list[int]] = {}
            for i, t in enumerate(whole.field(text_at).cast(pa.binary())):
                groups.setdefault((t.as_py() or b"").lower(), []).append(i)
            members = [[ids[i] for i in rows] for rows in groups.values()]
            best = [max(range(len(m)), key=lambda k: (m[k] is not None, m[k] or 0, -k)) for m in members]
            yield pa.RecordBatch.from_arrays([
                whole.take(pa.array([rows[b] for rows, b in zip(groups.values(), best)], pa.int64())),
                pa.array(range(made, made + len(groups)), pa.int64()), pa.array(best, pa.int32()),
                pa.array(members, pa.list_(pa.int64())), pa.array([len(t) for t in groups], pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in groups], pa.string()),
            ], ["row", "group_id", "best", "members", "length", "text_hash"])
            made += len(groups)

    kind = docs.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    return docs.select(F.struct("*").alias("row")).mapInArrow(
        fold, f"row {kind}, group_id bigint, best int, members array<bigint>, length bigint, text_hash string")


def find_owners(groups: DataFrame, text: str = "text", spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """For each local group: ``keep_group`` (the local group whose best row
    stays), ``keep_id`` and ``group_size`` over all equal texts."""

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = PatriciaTrie(), None

        def written(tree: PatriciaTrie) -> Iterator[pa.RecordBatch]:
            rows = [(g, -o.best[2], o.best[1] if o.best[0] else None, o.size)
                    for o in tree.owners() for g in o.groups]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["group_id", "keep_group", "keep_id", "group_size"])

        for batch in batches:
            group, key_text, doc, size, length, digest = (c for c in batch.columns)
            for g, t, d, n, k in zip(group.to_pylist(), key_text, doc.to_pylist(), size.to_pylist(),
                                     zip(length.to_pylist(), digest.to_pylist())):
                if trie.held >= spill_bytes and k != last:
                    yield from written(trie)
                    trie = PatriciaTrie()
                node = trie.terminal((t.as_py() or b"").lower())
                node.owner = node.owner or Owner()
                node.owner.add(g, d, n)
                last = k
        yield from written(trie)

    return (groups.select("group_id", F.col("row")[text].cast("binary").alias("text"),
                          F.get("members", "best").alias("doc"), F.size("members").cast("bigint").alias("size"),
                          "length", "text_hash")
            .repartition("length", "text_hash").sortWithinPartitions("length", "text_hash")
            .mapInArrow(insert, "group_id bigint, keep_group bigint, keep_id bigint, group_size bigint"))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (the largest id among the
    equal texts), group_size, kept (true for exactly one row of a group, also
    where ids repeat or are null) and text_sha256.  Null texts count as empty."""
    groups = stored(local_groups(docs.select(doc_id, text), doc_id, text), "equal-texts")
    return (groups.select("group_id", "best", "members", "text_hash")
            .join(find_owners(groups, text), "group_id")
            .select("*", F.posexplode("members").alias("_at", "doc_id"))
            .select("doc_id", "keep_id", "group_size",
                    ((F.col("group_id") == F.col("keep_group")) & (F.col("_at") == F.col("best"))).alias("kept"),
                    F.col("text_hash").alias("text_sha256")))


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    groups = stored(local_groups(docs, doc_id, text), "equal-texts")
    # Few rows go, so they are stored first: if their table is small, the documents aren't shuffled again.
    gone = stored(find_owners(groups, text).filter("group_id != keep_group").select("group_id"), "copies")
    return groups.join(gone, "group_id", "left_anti").select("row.*")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
