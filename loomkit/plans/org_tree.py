"""Jobs over ``org_tree``: organisation units keyed by text hierarchy paths
such as ``/3/1/`` (child 1 of top-level unit 3)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import paths
from loomkit.operators import hierarchy, tree_moves
from loomkit.operators.ids import sequential_ids
from loomkit.session import checkpointed
from loomkit.sources.published import publish
from loomkit.sources.sinks import write_version
from loomkit.sources.tables import read_table

# Default listed paths: two interior units, a dotted label, a leaf-level
# unit and a path that no tree holds.
DEFAULT_PATHS = ["/1/1/1/", "/1/1/3/3/2.1/", "/1/1/1/1/6/1/4.1/2/1/", "/1/2/", "/999/"]


def tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed nodes of the stored tree."""
    nodes, _ = hierarchy.tree_nodes(read_table(spark, data_dir, "org_tree", ["node_path", "node_name"]))
    return nodes


def whole_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed nodes with every stored column, for jobs that write the
    tree again."""
    nodes, _ = hierarchy.tree_nodes(read_table(spark, data_dir, "org_tree"))
    return nodes


def org_tree_load_listing(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Parse text paths into a tree table, quarantine paths that do not
    parse, and list every node in depth-first order with its position,
    level and parent path.

    The position is a consecutive number over the whole table assigned in
    parallel from a range-partitioned sort (see ``sequential_ids``)."""
    raw = read_table(spark, data_dir, "org_tree", ["node_path", "node_name", "created_at"])
    nodes, quarantine = hierarchy.tree_nodes(raw)
    if write:
        write_version(quarantine, "org_tree_quarantine")
        stored = write_version(nodes.repartitionByRange("levels").sortWithinPartitions("levels"), "org_tree")
        nodes = spark.read.parquet(stored)
    listed = sequential_ids(nodes, [F.col("levels"), F.col("node_path")], "seq")
    return listed.select("seq", "node_path", paths.level(F.col("levels")).cast("int").alias("level"),
                         paths.parent_text(F.col("node_path")).alias("parent_path"), "node_name")


def org_tree_level_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and parent and grandparent paths (text form) of every node."""
    nodes = tree(spark, data_dir)
    parent = paths.parent_text(F.col("node_path"))
    grand = F.when(F.size("levels") >= 2, paths.parent_text(parent))
    return nodes.select("node_path", F.size("levels").cast("int").alias("level"),
                        parent.alias("parent_path"), grand.alias("grandparent_path"))


ORG_TREE_LEVEL_PARENT_SQL = """
SELECT DISTINCT node_path,
       CAST(length(node_path) - length(replace(node_path, '/', '')) - 1 AS INTEGER) AS level,
       CASE WHEN node_path <> '/' THEN regexp_replace(node_path, '[^/]+/$', '') END AS parent_path,
       CASE WHEN length(node_path) - length(replace(node_path, '/', '')) - 1 >= 2
            THEN regexp_replace(regexp_replace(node_path, '[^/]+/$', ''), '[^/]+/$', '') END AS grandparent_path
FROM org_tree
"""


def org_tree_subtree(spark: SparkSession, data_dir: str, roots: Sequence[str] = tuple(DEFAULT_PATHS)) -> DataFrame:
    """Each listed node with all its descendants and their depth below it."""
    return hierarchy.subtree(tree(spark, data_dir), hierarchy.path_list(spark, roots, "root_path"))


def org_tree_ancestors(spark: SparkSession, data_dir: str, targets: Sequence[str] = tuple(DEFAULT_PATHS)) -> DataFrame:
    """Each listed node with every existing ancestor found from its path."""
    return hierarchy.ancestors(tree(spark, data_dir), hierarchy.path_list(spark, targets, "target_path"))


def org_tree_ancestors_recursive(spark: SparkSession, data_dir: str,
                                 targets: Sequence[str] = tuple(DEFAULT_PATHS)) -> DataFrame:
    """Parent links followed upward step by step from each listed node,
    stopping at the first missing parent."""
    return hierarchy.ancestors_recursive(tree(spark, data_dir), hierarchy.path_list(spark, targets, "target_path"))


def org_tree_top_branch(spark: SparkSession, data_dir: str, listed: Sequence[str] = tuple(DEFAULT_PATHS)) -> DataFrame:
    """The whole top-level branch holding each listed node, plus the root."""
    return hierarchy.top_branch(tree(spark, data_dir), hierarchy.path_list(spark, listed, "listed_path"))


def org_tree_delete_subtree(spark: SparkSession, data_dir: str, roots: Sequence[str] = tuple(DEFAULT_PATHS),
                            write: bool = True) -> DataFrame:
    """The tree without the listed nodes and their descendants, written as a
    new table version."""
    remaining = hierarchy.delete_subtrees(whole_tree(spark, data_dir),
                                          hierarchy.path_list(spark, roots, "root_path")).drop("levels")
    if write:
        remaining = spark.read.parquet(write_version(remaining, "org_tree"))
    return remaining.select("node_path", "node_name")


def insert_children_into(nodes: DataFrame, requests: DataFrame, write: bool = True) -> DataFrame:
    """Label requested new children and, when ``write``, append them to a new
    version of the tree table.  Existing rows are unchanged; new ones are
    created now."""
    added = hierarchy.insert_children(nodes, requests)
    if write:
        added = checkpointed(added)
        target = write_version(nodes.drop("levels"), "org_tree")
        (added.select("node_path", "node_name", F.current_timestamp().alias("created_at"))
         .write.mode("append").parquet(target))
    return added


_DUCK_NODES = """
WITH nodes AS (SELECT node_path, any_value(node_name) AS node_name FROM org_tree GROUP BY node_path),
n AS (SELECT node_path, node_name, length(node_path) - length(replace(node_path, '/', '')) - 1 AS lvl FROM nodes),
listed(p) AS (VALUES ('/1/1/1/'), ('/1/1/3/3/2.1/'), ('/1/1/1/1/6/1/4.1/2/1/'), ('/1/2/'), ('/999/')),
l AS (SELECT p, length(p) - length(replace(p, '/', '')) - 1 AS lvl FROM listed WHERE p IN (SELECT node_path FROM n))
"""

ORG_TREE_LOAD_LISTING_SQL = """
WITH nodes AS (SELECT node_path, any_value(node_name) AS node_name FROM org_tree GROUP BY node_path),
p AS (SELECT *, CASE WHEN node_path = '/' THEN []::BIGINT[][]
                     ELSE list_transform(string_split(trim(node_path, '/'), '/'),
                                         lambda x: list_transform(string_split(x, '.'), lambda y: CAST(y AS BIGINT))) END AS levels
      FROM nodes)
SELECT row_number() OVER (ORDER BY levels, node_path) AS seq, node_path,
       CAST(len(levels) AS INTEGER) AS level,
       CASE WHEN node_path <> '/' THEN regexp_replace(node_path, '[^/]+/$', '') END AS parent_path,
       node_name
FROM p
"""

ORG_TREE_SUBTREE_SQL = _DUCK_NODES + """
SELECT l.p AS root_path, n.node_path, n.node_name, CAST(n.lvl - l.lvl AS INTEGER) AS depth_below
FROM l JOIN n ON starts_with(n.node_path, l.p)
"""

ORG_TREE_ANCESTORS_SQL = _DUCK_NODES + """
SELECT l.p AS target_path, n.node_path, n.node_name, CAST(l.lvl - n.lvl AS INTEGER) AS distance
FROM l JOIN n ON starts_with(l.p, n.node_path)
"""

ORG_TREE_ANCESTORS_RECURSIVE_SQL = _DUCK_NODES.replace("WITH nodes", "WITH RECURSIVE nodes", 1) + """
, walk AS (
  SELECT l.p AS target_path, n.node_path, n.node_name, 0 AS distance FROM l JOIN n ON n.node_path = l.p
  UNION ALL
  SELECT w.target_path, n.node_path, n.node_name, w.distance + 1
  FROM walk w JOIN n ON w.node_path <> '/' AND n.node_path = regexp_replace(w.node_path, '[^/]+/$', ''))
SELECT target_path, node_path, node_name, CAST(distance AS INTEGER) AS distance FROM walk
"""

ORG_TREE_TOP_BRANCH_SQL = _DUCK_NODES + """
SELECT l.p AS listed_path, n.node_path, n.node_name
FROM l JOIN n ON l.lvl >= 1 AND (n.node_path = '/' OR
                                 regexp_extract(n.node_path, '^/[^/]+/') = regexp_extract(l.p, '^/[^/]+/'))
"""

ORG_TREE_DELETE_SUBTREE_SQL = _DUCK_NODES + """
SELECT node_path, node_name FROM n
WHERE NOT EXISTS (SELECT 1 FROM l WHERE starts_with(n.node_path, l.p))
"""


def org_tree_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose parent path has no node (the tree lost an interior unit),
    with the nearest existing ancestor they could be re-attached to.

    Parents are checked with one anti equi-join on parsed levels; the
    nearest existing ancestor comes from exploding only the orphans'
    prefixes and joining them to the tree."""
    nodes = tree(spark, data_dir)
    parents = nodes.select(F.col("levels").alias("parent_levels"))
    with_parent = nodes.filter(F.size("levels") >= 1).withColumn(
        "parent_levels", F.slice("levels", 1, F.size("levels") - 1))
    orphans = with_parent.join(parents, "parent_levels", "left_anti")
    found = hierarchy.ancestors(nodes, orphans.select(F.col("node_path").alias("target_path"), "levels"))
    nearest = (found.filter(F.col("distance") > 0).groupBy("target_path")
               .agg(F.min(F.struct("distance", "node_path"))["node_path"].alias("nearest_ancestor")))
    return (orphans.select("node_path", "node_name",
                           paths.parent_text(F.col("node_path")).alias("missing_parent"))
            .join(nearest.withColumnRenamed("target_path", "node_path"), "node_path", "left"))


ORG_TREE_ORPHANS_SQL = """
WITH nodes AS (SELECT node_path, any_value(node_name) AS node_name FROM org_tree GROUP BY node_path),
o AS (SELECT node_path, node_name, regexp_replace(node_path, '[^/]+/$', '') AS missing_parent FROM nodes
      WHERE node_path <> '/' AND regexp_replace(node_path, '[^/]+/$', '') NOT IN (SELECT node_path FROM nodes))
SELECT o.node_path, o.node_name, o.missing_parent,
       (SELECT n.node_path FROM nodes n WHERE starts_with(o.node_path, n.node_path) AND n.node_path <> o.node_path
        ORDER BY length(n.node_path) DESC LIMIT 1) AS nearest_ancestor
FROM o
"""


def org_tree_branch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct children, units below and levels below of every unit."""
    return hierarchy.branch_sizes(tree(spark, data_dir))


ORG_TREE_BRANCH_SIZES_SQL = """
WITH n AS (SELECT node_path, any_value(node_name) AS node_name,
                  CAST(length(node_path) - length(replace(node_path, '/', '')) - 1 AS INTEGER) AS lvl
           FROM org_tree GROUP BY node_path)
SELECT a.node_path, a.node_name, count(*) FILTER (WHERE b.lvl = a.lvl + 1) AS n_children,
       count(*) - 1 AS n_below, max(b.lvl) - a.lvl AS levels_below
FROM n a JOIN n b ON starts_with(b.node_path, a.node_path) GROUP BY a.node_path, a.node_name, a.lvl
"""


def org_tree_move_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put units with all below them under the new parents that ``org_tree_moves``
    asks for, one request after another.

    The tree with the new paths is published as ``org_tree_moved``, the requests
    that could not be met, with the reason, as ``org_tree_rejected_moves``."""
    nodes = checkpointed(whole_tree(spark, data_dir))
    moves = read_table(spark, data_dir, "org_tree_moves")
    accepted, rejected = tree_moves.judged_moves(nodes, moves)
    publish(moves.join(rejected, "move_id"), data_dir, "org_tree_rejected_moves")
    moved = publish(tree_moves.moved_tree(nodes, accepted).drop("levels"), data_dir, "org_tree_moved")
    return moved.select("node_path", "new_path", "node_name")
