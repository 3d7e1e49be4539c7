import random

from pyspark.sql import functions as F

from loomkit.functions import paths
from loomkit.operators import hierarchy, tree_moves
from loomkit.plans import org_tree
from tests.oracle import assert_same


def one_at_a_time(nodes, moves):
    """Plain version: new paths, and the reasons of rejected requests."""
    def split(path):
        return tuple(path.strip("/").split("/")) if path != "/" else ()

    place = {split(p): split(p) for n in nodes for p in ["/" + "".join(f"{x}/" for x in split(n)[:k]) for k in range(len(split(n)) + 1)]}
    stored, rejected, given = {split(n) for n in nodes}, {}, {}
    for move_id, unit, parent in sorted(moves):
        u, p = split(unit), split(parent)
        if u not in stored or p not in stored:
            rejected[move_id] = tree_moves.UNKNOWN
        elif not u:
            rejected[move_id] = tree_moves.ROOT
        elif place[p][:len(place[u])] == place[u]:
            rejected[move_id] = tree_moves.BELOW_ITSELF
        else:
            highest = max((int(x[len(p)].split(".")[0]) for x in place if len(x) > len(p) and x[:len(p)] == p), default=0)
            given[p] = given.get(p, 0) + 1
            old, new = place[u], place[p] + (str(highest + given[p]),)
            place = {k: new + v[len(old):] if v[:len(old)] == old else v for k, v in place.items()}
    return {n: "/" + "".join(f"{x}/" for x in place[split(n)]) for n in nodes}, rejected


def check(spark, nodes, moves):
    tree = spark.createDataFrame([(n, f"unit {n}") for n in nodes], "node_path string, node_name string").withColumn(
        "levels", paths.parse_path(F.col("node_path")))
    asked = spark.createDataFrame(moves, "move_id bigint, node_path string, new_parent_path string")
    accepted, rejected = tree_moves.judged_moves(tree, asked)
    want, reasons = one_at_a_time(nodes, moves)
    assert {r.move_id: r.reason for r in rejected.collect()} == reasons
    assert {r.node_path: r.new_path for r in tree_moves.moved_tree(tree, accepted).collect()} == want
    assert len(set(want.values())) == len(want)
    return reasons


def test_random_requests_equal_one_at_a_time(spark):
    reasons = set()
    for seed in range(3):
        draw = random.Random(seed)
        nodes = ["/"]
        for i in range(40):
            nodes.append(f"{draw.choice(nodes)}{draw.choice([i, -i, f'{i}.1'])}/")
        kept = [n for n in nodes if n == "/" or draw.random() < 0.9]  # the others leave orphans
        moves = [(k, draw.choice(nodes), draw.choice(nodes)) for k in range(30)]
        reasons |= set(check(spark, kept, moves).values())
    assert reasons == {tree_moves.UNKNOWN, tree_moves.ROOT, tree_moves.BELOW_ITSELF}


def test_units_moved_into_each_other_and_again(spark):
    nodes = ["/", "/1/", "/1/5/", "/2/", "/2/7/", "/3/", "/3/9/8/"]
    moves = [(1, "/1/", "/2/7/"), (2, "/2/", "/1/5/"), (3, "/1/", "/3/"), (4, "/2/", "/1/5/"), (5, "/3/9/8/", "/3/9/8/"),
             (6, "/", "/1/"), (7, "/3/", "/3/9/8/"), (8, "/1/", "/3/"), (9, "/8/", "/1/")]
    assert set(check(spark, nodes, moves)) == {2, 5, 6, 7, 9}


def test_no_requests(spark):
    assert check(spark, ["/", "/1/"], []) == {}


def test_stored_requests(spark, sf_small):
    nodes = {r.node_path for r in spark.read.parquet(f"{sf_small}/org_tree.parquet").collect()}
    moves = [tuple(r) for r in spark.read.parquet(f"{sf_small}/org_tree_moves.parquet").select(
        "move_id", "node_path", "new_parent_path").collect()]
    found = org_tree.org_tree_move_subtree(spark, sf_small).collect()
    assert {r.node_path: r.new_path for r in found} == one_at_a_time(nodes, moves)[0] and len(found) == len(nodes)


def test_branch_sizes(spark, sf_tiny):
    sizes = org_tree.org_tree_branch_sizes(spark, sf_tiny)
    assert_same(sizes, org_tree.ORG_TREE_BRANCH_SIZES_SQL, sf_tiny)
    one = hierarchy.path_list(spark, ["/1/"], "root_path")
    below = hierarchy.subtree(org_tree.tree(spark, sf_tiny), one).count()
    assert sizes.filter("node_path = '/1/'").first().n_below == below - 1


def test_only_requests_are_broadcast(spark):
    """The paths of a tree, repeated for every level, outgrow its stored size."""
    tree = spark.createDataFrame([("/1/2/3/",)], "node_path string").withColumn("levels", paths.parse_path(F.col("node_path")))
    units = spark.range(1000).select(paths.parse_path(F.concat(F.lit("/"), F.col("id"), F.lit("/"))).alias("unit"))
    plan = tree_moves._deepest(tree, "node_path", units)._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_few_requests_meet_the_tree_without_a_shuffle(spark):
    """No row is sorted or sent for each level above a path."""
    tree = spark.range(2000).select(F.concat(F.lit("/1/2/3/"), F.col("id"), F.lit("/")).alias("node_path")).union(
        spark.createDataFrame([("/1/2/",), ("/4/",)], "node_path string")).withColumn("levels", paths.parse_path(F.col("node_path")))
    asked = spark.createDataFrame([(1, "/1/2/", "/4/")], "move_id bigint, node_path string, new_parent_path string")
    moved = tree_moves.moved_tree(tree, tree_moves.judged_moves(tree, asked)[0])
    semi = [line for line in moved._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line and "BuildRight" in line for line in semi)
    assert moved.filter("new_path LIKE '/4/1/3/%'").count() == 2000


def test_repeated_and_unusual_paths(spark):
    rows = [("/1/", "a"), ("/1/", None), ("/01/5/", "b"), ("/1/-0/", "c"), ("/2.1/", "d"), ("/2.1/7/8/", "e"), ("/02/", "f"), ("/", "g")]
    tree = spark.createDataFrame(rows, "node_path string, node_name string").withColumn("levels", paths.parse_path(F.col("node_path")))
    asked = spark.createDataFrame([(1, "/1/", "/2.1/"), (2, "/1/5/", "/")], "move_id bigint, node_path string, new_parent_path string")
    moved = tree_moves.moved_tree(tree, tree_moves.judged_moves(tree, asked)[0])
    new = {"/1/": "/2.1/8/", "/01/5/": "/3/", "/1/-0/": "/2.1/8/0/"}
    found = sorted(map(str, moved.select("node_path", "node_name", "new_path").collect()))
    want = spark.createDataFrame([(p, n, new.get(p, p)) for p, n in rows], "node_path string, node_name string, new_path string")
    assert found == sorted(map(str, want.collect()))
