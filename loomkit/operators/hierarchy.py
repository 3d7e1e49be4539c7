"""Operators over path-keyed trees.

A tree is a frame with ``node_path`` (text), ``levels`` (the parsed path,
see ``loomkit.functions.paths``) and payload columns.  Containment between
paths is answered with equi-joins on ``levels`` prefixes instead of text
``LIKE`` tests, which would plan as nested-loop joins and would also make
``/1/`` contain ``/10/``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions import paths
from loomkit.operators.ids import sequential_ids


def tree_nodes(df: DataFrame, path_col: str = "node_path") -> tuple[DataFrame, DataFrame]:
    """Distinct nodes with parsed ``levels``, and the rows whose path does
    not parse (with a reason), as ``(nodes, quarantine)``.

    Rows with equal paths are copies of one node, so a plain ``distinct``
    (a hash aggregate on all columns) removes the repeats."""
    distinct = df.distinct()
    parsed = distinct.withColumn("levels", paths.parse_path(F.col(path_col)))
    good = parsed.filter(F.col("levels").isNotNull())
    bad = parsed.filter(F.col("levels").isNull()).drop("levels").withColumn("reason", F.lit("unparseable_path"))
    return good, bad


def path_list(spark: SparkSession, values: Sequence[str], name: str) -> DataFrame:
    """A distinct one-column frame of listed paths with their parsed levels."""
    df = spark.createDataFrame([(v,) for v in dict.fromkeys(values)], f"{name} string")
    return (df.withColumn("levels", paths.parse_path(F.col(name)))
            .filter(F.col("levels").isNotNull()))


def existing(listed: DataFrame, nodes: DataFrame, col: str) -> DataFrame:
    """The listed paths that are nodes of the tree.

    No broadcast is forced: a short list is broadcast by the planner, and a
    long one (for example targets derived from the data) is joined by a
    shuffle, the choice being made from its measured size at run time."""
    found = nodes.select("levels").join(listed, "levels")
    return found.dropDuplicates([col])


def subtree(nodes: DataFrame, roots: DataFrame, root_col: str = "root_path") -> DataFrame:
    """Each existing root with every node whose levels start with the
    root's levels, whole label by whole label, and ``depth_below``.

    Each node emits its prefixes at the listed roots' depths and meets the
    roots in an equi-join, broadcast when the list is small (see
    ``existing``)."""
    found = existing(roots, nodes, root_col)
    # Only prefixes as deep as some listed root can match; their depths form
    # a scalar set bounded by the tree's depth, so each node emits one row
    # per distinct root depth instead of one per level.
    depths = found.agg(F.collect_set(F.size("levels"))).scalar()
    levels = F.col("levels")
    cut = F.filter(F.col("_depths"), lambda d: d <= F.size(levels))
    expanded = (nodes.withColumn("_depths", depths)
                .select("node_path", "node_name", F.explode(F.transform(cut, lambda d: F.struct(
                    F.slice(levels, 1, d).alias("prefix"), (F.size(levels) - d).alias("distance")))).alias("p")))
    keyed = expanded.select("node_path", "node_name", F.col("p.prefix").alias("levels"),
                            F.col("p.distance").cast("int").alias("depth_below"))
    return keyed.join(found, "levels").select(root_col, "node_path", "node_name", "depth_below")


def ancestors(nodes: DataFrame, targets: DataFrame, target_col: str = "target_path") -> DataFrame:
    """Each existing target with every existing node on its path (root and
    target included; missing intermediate nodes are skipped) and the
    distance up from the target.  Only the targets' prefixes are exploded;
    they meet the tree in an equi-join."""
    found = existing(targets, nodes, target_col)
    wanted = found.select(target_col, F.explode(paths.prefixes(F.col("levels"))).alias("p")).select(
        target_col, F.col("p.prefix").alias("levels"), F.col("p.distance").cast("int").alias("distance"))
    return (nodes.join(wanted, "levels")
            .select(target_col, "node_path", "node_name", "distance"))


def ancestors_recursive(nodes: DataFrame, targets: DataFrame, target_col: str = "target_path") -> DataFrame:
    """The chain of parent links upward from each existing target, ending at
    the root or below the first missing parent.

    An ancestor belongs to the chain if there is one at every smaller distance
    too.  So one join finds the chains of any number of targets, where following
    the links would take a join per level."""
    upward = Window.partitionBy(target_col).orderBy("distance")
    return (ancestors(nodes, targets, target_col)
            .withColumn("_step", F.dense_rank().over(upward) - 1)
            .filter(F.col("_step") == F.col("distance")).drop("_step"))


def top_branch(nodes: DataFrame, listed: DataFrame, listed_col: str = "listed_path") -> DataFrame:
    """For each existing listed node below the root, every node sharing its
    first label (as a whole label), plus the root when it exists."""
    found = (existing(listed, nodes, listed_col)
             .filter(F.size("levels") >= 1)
             .select(listed_col, F.col("levels")[0].alias("top")))
    branch = (nodes.filter(F.size("levels") >= 1).withColumn("top", F.col("levels")[0])
              .join(found, "top").select(listed_col, "node_path", "node_name"))
    # Distinct paths leave at most one root row; it is attached to every
    # listed path as a scalar, so no join is planned for it.
    root = nodes.filter(F.size("levels") == 0).select(F.struct("node_path", "node_name")).scalar()
    with_root = (found.select(listed_col, root.alias("r")).filter(F.col("r").isNotNull())
                 .select(listed_col, "r.node_path", "r.node_name"))
    return branch.unionByName(with_root)


def delete_subtrees(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """The tree without the listed nodes and all their descendants."""
    removed = subtree(nodes, roots).select("node_path").distinct()
    return nodes.join(removed, "node_path", "left_anti")


def insert_children(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Labels for new children, many per parent at once, without relabelling
    existing nodes.

    ``requests`` has ``request_id``, ``parent_path``, ``side`` ('first' or
    'last') and ``node_name``.  Requests whose parent is not a node are
    dropped.  Under a childless parent all requests get 1, 2, ... in request
    order.  Otherwise, with ``lo`` and ``hi`` the integer parts of the first
    numbers of the smallest and largest child labels, 'last' requests get
    hi + 1, hi + 2, ... and 'first' requests get ..., lo - 2, lo - 1, so that
    labels ascend with request ids on both sides."""
    parents = nodes.select(F.col("levels").alias("parent_levels"))
    child_stats = (nodes.filter(F.size("levels") >= 1)
                   .select(F.slice("levels", 1, F.size("levels") - 1).alias("parent_levels"),
                           F.element_at("levels", -1).alias("label"))
                   .groupBy("parent_levels")
                   .agg(F.min("label")[0].alias("lo"), F.max("label")[0].alias("hi")))
    req = (requests.withColumn("parent_levels", paths.parse_path(F.col("parent_path")))
           .join(parents, "parent_levels", "left_semi")
           .join(child_stats, "parent_levels", "left"))
    childless = F.col("lo").isNull()
    group = F.when(childless, F.lit("any")).otherwise(F.col("side"))
    req = req.withColumn("_group", group)
    # Requests are numbered per (parent, side) in parallel, so a parent that
    # receives a large share of all requests is spread over many tasks.
    sizes = req.groupBy("parent_levels", "_group").agg(F.count(F.lit(1)).alias("_m"))
    ranked = (sequential_ids(req, [F.col("request_id")], "_k", start=1, group_by=["parent_levels", "_group"])
              .join(sizes, ["parent_levels", "_group"]))
    label = (F.when(childless, F.col("_k"))
             .when(F.col("side") == "last", F.col("hi") + F.col("_k"))
             .otherwise(F.col("lo") - (F.col("_m") - F.col("_k") + 1)))
    return ranked.select("request_id", F.concat(F.col("parent_path"), label.cast("string"), F.lit("/")).alias("node_path"),
                         "node_name")


def branch_sizes(nodes: DataFrame) -> DataFrame:
    """Each node with ``n_children``, ``n_below`` (all nodes below it) and
    ``levels_below``.

    Every node counts once for each path above it.  The counts are added up
    within each task before they are shuffled, as the root lies above all."""
    size = F.size("levels")
    above = nodes.filter(size > 0).select(size.alias("level"), F.explode(F.transform(
        F.sequence(F.lit(0), size - 1), lambda k: F.slice("levels", 1, k))).alias("levels"))
    counts = above.groupBy("levels").agg(F.count_if(F.col("level") == F.size("levels") + 1).alias("n_children"),
                                         F.count("*").alias("n_below"), F.max("level").alias("deepest"))
    zero = F.lit(0).cast("bigint")
    return nodes.join(counts, "levels", "left").select(
        "node_path", "node_name", F.coalesce("n_children", zero).alias("n_children"),
        F.coalesce("n_below", zero).alias("n_below"), F.coalesce(F.col("deepest") - size, F.lit(0)).alias("levels_below"))
