"""Documents linked by the Jaccard similarity of their word shingles.

If two sets are similar enough, they share a shingle among the first few of
each under any common order of all shingles.  Two such orders are used; both put
frequent shingles last, so a passage that many documents quote is rarely among
the first, and they shuffle the rest differently.  Candidates must share a first
shingle under both orders before their whole sets are compared.  The places of
shared shingles also bound how many more can follow; since rare shingles come
first, near copies with too many own passages fail that bound at once.

No step makes all pairs of a large group.  Under each shared shingle every
document is first compared with two pivots; the links found join most of a family
of near copies.  What still lies in different components is compared after that:
as pairs where few documents share the shingle, and otherwise in blocks, within
tasks that pass on only links which join two components.  So every link that
could join two components is tested, and the rows written grow with the
documents."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loomkit.llm.components import connected_components
from loomkit.llm.shingles import mixed, shingle_set, word_hashes
from loomkit.llm.workers import noted_tables, remove_noted, stored, text_or_empty
from loomkit.session import bound_batches

PERCENT = 80
#: Size of the table of frequent shingles, which only steers the orders.
FREQUENT = 1 << 20
BITMAP_WORDS = 1 << 20
#: Shingles with this frequency class (a binary logarithm) or a higher one are dealt out in parts.
HOT_CLASS, HOT_PARTS = 12, 64
#: Under a shingle of more documents, those still apart are compared in blocks of so many.
FEW, BLOCK = 32, 1024
#: Odd factors; each makes another order of the shingles of one frequency class.
ORDERS = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


def _sets(batch: pa.RecordBatch, column: int) -> Iterator[np.ndarray]:
    for text in batch.column(column):
        yield shingle_set(word_hashes(text.as_py().lower()))


def set_key(tokens: np.ndarray) -> int:
    """A 63-bit key of a whole set: equal sets have equal keys."""
    n = np.uint64(len(tokens))
    return int(mixed(np.array([np.bitwise_xor.reduce(mixed(tokens + n)) ^ n]))[0] >> np.uint64(1))


def repeated(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than once, and how often.  ``tokens`` is sorted in
    place, and only repeats are copied, as most values occur once."""
    tokens.sort()
    found, more = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
    return found, more + 1


def frequent_shingles(texts: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that recur most and their frequency classes, sorted by
    shingle.  A shingle is counted where it recurs within an Arrow batch, which
    frequent ones do; the choice affects speed, never results."""

    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_key(s): s for s in _sets(batch, 0) if len(s)}
            tokens = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
            del sets  # they take as much memory again
            found, count = repeated(tokens)
            del tokens
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], ["token", "count"])

    table = (texts.select("text").mapInArrow(recurring, "token bigint, count bigint")
             .groupBy("token").agg(F.sum("count").alias("count")).filter("count > 3")
             .orderBy(F.desc("count"), "token").limit(most).toPandas().sort_values("token"))
    tokens = table["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(np.maximum(table["count"].to_numpy(np.float64), 1)).astype(np.uint64)[order]


def first_shingles(tokens: np.ndarray, frequent: tuple[np.ndarray, np.ndarray],
                   percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a set that a similar one must share one of, for each
    order (a frequency class followed by a salted hash).  Those of the first
    order are given in that order, those of the second as their ranks, cut to 31
    bits."""
    known, classes = frequent
    count = min(len(tokens) + (-percent * len(tokens) // 100) + 1, len(tokens))
    late = np.zeros(len(tokens), dtype=np.uint64)
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        late = np.where(known[at] == tokens, classes[at], 0).astype(np.uint64) << np.uint64(58)
    one, two = (late | (tokens * np.uint64(salt) >> np.uint64(6)) for salt in ORDERS)
    head = np.argpartition(one, count - 1)[:count]
    return tokens[head[np.argsort(one[head])]], np.partition(two, count - 1)[:count] >> np.uint64(33)


def described(texts: DataFrame, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, node (the key of its
    set, null if empty).  ``first`` and ``second`` hold what ``first_shingles``
    gives, once per set and Arrow batch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, first, second, seen = [], [], [], [], set()
            for tokens in _sets(batch, 2):
                node = set_key(tokens) if len(tokens) else None
                new = node is not None and node not in seen
                seen.add(node)
                nodes.append(node)
                sizes.append(len(tokens))
                one, two = first_shingles(tokens, frequent, percent) if new else (None, None)
                first.append(one.view(np.int64) if new else None)
                second.append(two.astype(np.int32) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(first, pa.list_(pa.int64())), pa.array(second, pa.list_(pa.int32()))],
                ["doc_id", "text_key", "n_shingles", "node", "first", "second"])

    return texts.select("doc_id", "text_key", "text").mapInArrow(
        describe, "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, first array<bigint>, "
                  "second array<int>")


def whole_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``tokens`` of at least the given nodes.  A bitmap of fixed
    size tells the tasks which documents to leave out."""
    slot = F.col("node").bitwiseAND(BITMAP_WORDS * 64 - 1)
    words = (nodes.groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                           slot.bitwiseAND(63).cast("int"))).alias("bits")).toPandas())
    bitmap = np.zeros(BITMAP_WORDS, dtype=np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for tokens in _sets(batch, 0):
                node = set_key(tokens)
                at = node % (BITMAP_WORDS * 64)
                if len(tokens) and int(bitmap[at >> 6]) >> (at & 63) & 1:
                    found[node] = tokens.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()),
                                              pa.array(list(found.values()), pa.list_(pa.int64()))],
                                             ["node", "tokens"])

    return texts.select("text").mapInArrow(sets, "node bigint, tokens array<bigint>").dropDuplicates(["node"])


def _both(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Add ``a`` and ``b``: the columns of each end of a pair."""
    return (pairs.join(nodes.select(F.col("node").alias("left"), F.struct(*columns).alias("a")), "left")
            .join(nodes.select(F.col("node").alias("right"), F.struct(*columns).alias("b")), "right"))


def _enough(common: Column, a_size: Column, b_size: Column, percent: int) -> Column:
    """Whether sets with ``common`` shingles in common are similar."""
    return common * (100 + percent) >= (a_size + b_size) * percent


def _places_fit(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets can be similar if the first shingle that they share is at
    these places (``pos``) of them."""
    most = F.least(a["n_shingles"] - a["pos"], b["n_shingles"] - b["pos"])
    return _enough(most, a["n_shingles"], b["n_shingles"], percent)


def _ranks_fit(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets can be similar, given their first ranks under the second
    order.  Up to the smaller of both last ranks all common shingles are known;
    cut ranks that coincide only raise the bound."""
    def beyond(side: Column) -> Column:
        return side["n_shingles"] - F.size(F.filter(side["second"], lambda rank: rank < F.least(a["last"], b["last"])))

    common = F.size(a["second"]) + F.size(b["second"]) - F.size(F.array_union(a["second"], b["second"]))
    return (common > 0) & _enough(common + F.least(beyond(a), beyond(b)), a["n_shingles"], b["n_shingles"], percent)


def candidates(pairs: DataFrame, seconds: DataFrame, percent: int) -> DataFrame:
    """The pairs (``left``, ``right``) that the second order lets pass too."""
    return stored(_both(pairs, seconds, "second", "last", "n_shingles")
                  .filter(_ranks_fit(F.col("a"), F.col("b"), percent)).select("left", "right"), "candidate-pairs")


def ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""
    common = F.size(F.array_intersect("a.tokens", "b.tokens"))
    return (_both(pairs, sets, "tokens")
            .filter(_enough(common, F.size("a.tokens"), F.size("b.tokens"), percent)).select("left", "right"))


def joining_links(nodes: np.ndarray, roots: np.ndarray, sets: list[np.ndarray], askers: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Compare each of the ``askers`` (places) with all other sets, and return
    only links that join two components, given the roots known so far."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    part, own, links = np.unique(roots, return_inverse=True)[1], np.zeros(codes.max() + 1, bool), []
    for i in askers:
        if (part == part[i]).all():
            continue
        tokens = codes[starts[i]:starts[i] + sizes[i]]
        own[tokens] = True
        common = np.add.reduceat(own[codes], starts, dtype=np.int64)
        own[tokens] = False
        near = (common * (100 + percent) >= (sizes + sizes[i]) * percent) & (part != part[i])
        for other in np.unique(part[near]):
            links.append((int(nodes[i]), int(nodes[np.flatnonzero(near & (part == other))[0]])))
            part[part == other] = part[i]
    return links


def block_links(members: DataFrame, sets: DataFrame, percent: int, across: bool) -> DataFrame:
    """Links between the members (``node``, ``root``) of large families that join
    components.  Families are cut into blocks of ``BLOCK`` members; each task
    compares those outside the family's main component with one block, their
    own or, if ``across``, every one.  Pairs that bring nothing new are never
    written."""
    families = (members.groupBy("family", "root").count().groupBy("family")
                .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"),
                     F.sum("count").alias("size"), F.max("count").alias("most")).filter("roots > 1"))
    placed = (members.join(families, "family").withColumn("asks", F.col("root") != F.col("main"))
              .withColumn("blocks", F.ceil(F.col("size") / BLOCK)).withColumn("hash", F.xxhash64("node")))
    own = F.pmod("hash", "blocks")
    if across:
        groups = F.ceil((F.col("size") - F.col("most")) / BLOCK)
        far = placed.filter("blocks > 1")
        kept = ["family", "node", "root"]
        cells = far.select(*kept, F.lit(False).alias("asks"), own.alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), groups - 1)).alias("group")).union(
            far.filter("asks").select(*kept, "asks", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)),
                                      F.pmod("hash", groups)))
    else:
        cells = placed.select("family", "node", "root", "asks", own.alias("block"), F.lit(0).alias("group"))

    def compare(cell: pa.Table) -> pa.Table:
        columns = [cell.column(c).to_numpy() for c in ("node", "root", "asks")]
        sets = [t.values.to_numpy() for t in cell.column("tokens")]
        links = joining_links(*columns[:2], sets, np.flatnonzero(columns[2]), percent)
        return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["left", "right"])

    return (cells.join(sets, "node").groupBy("family", "block", "group")
            .applyInArrow(compare, "left bigint, right bigint"))


def shared_shingles(rows: DataFrame, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """First shingles (``token``) with the sets that they may show to be similar:
    ``member``, and two pivots, ``low`` and ``high``.

    If a shingle is the first that two similar sets share, it is among the first
    few of the smaller one, so larger sets only matter beside such a smaller one.
    Very frequent shingles are dealt out in parts with pivots of their own."""
    hot = frequent[0][frequent[1] >= HOT_CLASS].view(np.int64)
    parts = rows.sparkSession.createDataFrame(pd.DataFrame({"token": hot, "hot": True}), "token bigint, hot boolean")
    each = (rows.filter("first is not null").select("node", "n_shingles", F.posexplode("first").alias("pos", "token"))
            .join(F.broadcast(parts), "token", "left").withColumn("hot", F.col("hot").isNotNull()))
    under = Window.partitionBy("token", F.when(F.col("hot"), F.pmod("node", F.lit(HOT_PARTS))))
    member, size = F.struct("node", "n_shingles", "pos"), F.col("n_shingles")
    early = F.col("pos") * (100 + percent) <= size * (100 - percent)
    found = each.select("token", "hot", member.alias("member"), F.min(member).over(under).alias("low"),
                        F.max(member).over(under).alias("high"), early.alias("early"),
                        F.min(F.when(early, size)).over(under).alias("least"))
    useful = (F.col("low.node") != F.col("high.node")) & (F.col("early") | (F.col("member.n_shingles") >= F.col("least")))
    return found.filter(F.col("hot") | useful).select("token", "member", "low", "high")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key (a hash of the text),
    n_shingles, component_id.

    Two documents are linked if their distinct shingles have at least ``percent``
    per cent of their union in common; ``component_id`` is the smallest id that
    links reach.  Texts without words (null ones too) are linked with nothing
    and keep their own id."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        text_or_empty(text).cast("binary").alias("text"))
    frequent = frequent_shingles(texts)
    rows = stored(described(texts, frequent, percent), "shingle-rows")
    members = stored(shared_shingles(rows, frequent, percent), "shared-shingles")
    nodes = members.select("member.node").union(members.select("low.node")).union(members.select("high.node")).distinct()
    seconds = stored(rows.filter("second is not null")
                     .select("node", "n_shingles", "second", F.array_max("second").alias("last"))
                     .join(nodes, "node", "left_semi").dropDuplicates(["node"]), "second-shingles")

    def pairs(a: Column, b: Column) -> list[Column]:
        return [F.least(a["node"], b["node"]).alias("left"), F.greatest(a["node"], b["node"]).alias("right")]

    star = stored(members.select("member", F.explode(F.array("low", "high")).alias("pivot"))
                  .filter((F.col("member.node") != F.col("pivot.node"))
                          & _places_fit(F.col("member"), F.col("pivot"), percent))
                  .select(*pairs(F.col("member"), F.col("pivot"))).distinct(), "pivot-pairs")
    near = candidates(star, seconds, percent)
    roots = connected_components(similar_pairs(near, stored(whole_sets(texts, ends(near)), "shingle-sets"), percent))

    placed = (members.select("token", "member", F.col("member.node").alias("node")).distinct()
              .join(roots, "node", "left").select("token", "member", F.coalesce("root", "node").alias("root")))
    main = (placed.groupBy("token", "root").agg(F.count("*").alias("count"), F.min("member.node").alias("least"))
            .groupBy("token").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"),
                                  F.sum("count").alias("size"), F.min("least").alias("family")).filter("roots > 1"))
    split = stored(placed.join(main, "token").drop("roots"), "split-groups")
    few = split.filter(F.col("size") <= FEW)
    a, b = few.filter("root != main").alias("a"), few.alias("b")
    rest = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.root") != F.col("b.root"))
                   & _places_fit(F.col("a.member"), F.col("b.member"), percent))
            .select(*pairs(F.col("a.member"), F.col("b.member")))
            .distinct().join(star, ["left", "right"], "left_anti"))
    near = candidates(rest, seconds, percent)
    many = stored(split.filter(F.col("size") > FEW).select("family", "member.node", "root").distinct(), "large-families")
    sets = stored(whole_sets(texts, ends(near).union(many.select("node")).distinct()), "shingle-sets")
    found = similar_pairs(near, sets, percent).union(block_links(many, sets, percent, across=False))
    roots = connected_components(roots.toDF("left", "right").union(found))
    moved = (many.drop("root").join(roots, "node", "left")
             .select("family", "node", F.coalesce("root", "node").alias("root")))
    last = stored(block_links(moved, sets, percent, across=True), "links-across-blocks")
    if last.take(1):
        roots = connected_components(roots.toDF("left", "right").union(last))

    least = (rows.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    groups = least.groupBy("root").agg(F.min("least").alias("component"))
    found = least.join(groups, "root").select("node", "component")
    return (rows.select("doc_id", "text_key", "n_shingles", "node").join(found, "node", "left")
            .select("doc_id", "text_key", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component")).alias("component_id")))


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their component, with all
    their columns.  Rows that share that id all stay, and so do rows of a
    component without ids.

    Only the list of dropped rows is stored beyond this call.  Its true size is
    known to the join, which need not shuffle the documents if the list is short."""
    tables: list[str] = []
    try:
        with noted_tables(tables):
            groups = similar_groups(docs, doc_id, text, percent)
        gone = stored(groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
                      .select(F.col("doc_id").alias("gone_id"), "text_key").distinct(), "similar-copies")
    finally:
        remove_noted(docs.sparkSession, tables)
    row = docs.select(F.struct("*").alias("row"))
    same = F.col(f"row.{doc_id}").eqNullSafe(F.col("gone_id")) & (F.xxhash64(f"row.{text}") == F.col("text_key"))
    return row.join(gone, same, "left_anti").select("row.*")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
