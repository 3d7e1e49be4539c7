import pytest
from hypothesis import given, settings, strategies as st

from loomkit.operators import hierarchy
from loomkit.plans import org_tree
from tests.oracle import assert_same

CASES = [
    (org_tree.org_tree_load_listing, org_tree.ORG_TREE_LOAD_LISTING_SQL),
    (org_tree.org_tree_level_parent, org_tree.ORG_TREE_LEVEL_PARENT_SQL),
    (org_tree.org_tree_subtree, org_tree.ORG_TREE_SUBTREE_SQL),
    (org_tree.org_tree_ancestors, org_tree.ORG_TREE_ANCESTORS_SQL),
    (org_tree.org_tree_ancestors_recursive, org_tree.ORG_TREE_ANCESTORS_RECURSIVE_SQL),
    (org_tree.org_tree_top_branch, org_tree.ORG_TREE_TOP_BRANCH_SQL),
    (org_tree.org_tree_delete_subtree, org_tree.ORG_TREE_DELETE_SUBTREE_SQL),
    (org_tree.org_tree_orphans, org_tree.ORG_TREE_ORPHANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def test_listing_is_depth_first(spark, sf_small):
    rows = org_tree.org_tree_load_listing(spark, sf_small, write=False).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    seen = set()
    for r in rows:
        if r.parent_path is not None and r.parent_path in {x.node_path for x in rows}:
            assert r.parent_path in seen
        seen.add(r.node_path)


SMALL_TREE = [("/", "hq"), ("/3/", "sales"), ("/3/1/", "north"), ("/3/4/", "south"), ("/3/4/2/", "coast"),
              ("/5/", "plant"), ("/5/2/", "press"), ("/5/2/6/", "tools"), ("/5/9/", "paint"), ("/50/", "depot"),
              ("/5.1/", "annex"), ("/-2/", "archive"), ("/50/8/7/", "stray")]


@pytest.fixture(scope="module")
def small(spark):
    df = spark.createDataFrame(SMALL_TREE + [("/3/", "sales")], "node_path string, node_name string")
    nodes, bad = hierarchy.tree_nodes(df)
    assert bad.count() == 0
    return nodes


def test_small_tree_cases(spark, small):
    def listed(paths, name):
        return hierarchy.path_list(spark, paths, name)

    by_root = {}
    for r in hierarchy.subtree(small, listed(["/3/", "/3/4/", "/5/"], "root_path")).collect():
        by_root.setdefault(r.root_path, set()).add(r.node_name)
    assert by_root == {"/3/": {"sales", "north", "south", "coast"}, "/3/4/": {"south", "coast"},
                       "/5/": {"plant", "press", "tools", "paint"}}
    anc = hierarchy.ancestors(small, listed(["/5/2/6/", "/50/8/7/"], "target_path")).collect()
    assert {r.node_name for r in anc if r.target_path == "/5/2/6/"} == {"tools", "press", "plant", "hq"}
    assert {r.node_name for r in anc if r.target_path == "/50/8/7/"} == {"stray", "depot", "hq"}
    rec = hierarchy.ancestors_recursive(small, listed(["/50/8/7/"], "target_path")).collect()
    assert {r.node_name for r in rec} == {"stray"}
    assert hierarchy.delete_subtrees(small, listed(["/3/"], "root_path")).count() == len(SMALL_TREE) - 4
    top = hierarchy.top_branch(small, listed(["/5/2/6/", "/"], "listed_path")).collect()
    assert {r.node_name for r in top} == {"hq", "plant", "press", "tools", "paint"}
    listing = small.orderBy("levels").select("node_name").collect()
    assert [r.node_name for r in listing][:5] == ["hq", "archive", "sales", "north", "south"]


def test_parent_chains_of_many_targets(spark, small):
    # More chain links than a recursive query may return.
    spark.conf.set("spark.sql.cteRecursionRowLimit", 5)
    try:
        targets = hierarchy.path_list(spark, [p for p, _ in SMALL_TREE], "target_path")
        got = {(r.target_path, r.node_path) for r in hierarchy.ancestors_recursive(small, targets).collect()}
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")
    known, want = {p for p, _ in SMALL_TREE}, set()
    for target in known:
        at = target
        while at in known:
            want.add((target, at))
            if at == "/":
                break
            at = at[:at[:-1].rindex("/") + 1]
    assert got == want


def test_insert_children(spark, small):
    req = spark.createDataFrame(
        [(1, "/5/", "last", "n1"), (2, "/5/", "first", "n2"), (3, "/5/", "first", "n3"),
         (4, "/3/1/", "first", "n4"), (5, "/3/1/", "last", "n5"), (6, "/7/", "last", "lost"),
         (7, "/", "last", "n7"), (8, "/5/", "last", "n8")],
        "request_id bigint, parent_path string, side string, node_name string")
    out = {r.request_id: r.node_path for r in hierarchy.insert_children(small, req).collect()}
    assert out == {1: "/5/10/", 8: "/5/11/", 2: "/5/0/", 3: "/5/1/", 4: "/3/1/1/", 5: "/3/1/2/", 7: "/51/"}
    existing = {p for p, _ in SMALL_TREE}
    assert not existing & set(out.values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=4), min_size=1, max_size=25))
def test_subtree_and_delete_partition_tree(spark, small, labels):
    paths = {"/"} | {"/" + "/".join(map(str, l[:k])) + "/" for l in labels for k in range(1, len(l) + 1)}
    df = spark.createDataFrame([(p, p) for p in paths], "node_path string, node_name string")
    nodes, _ = hierarchy.tree_nodes(df)
    roots = hierarchy.path_list(spark, sorted(paths)[:3], "root_path")
    removed = hierarchy.subtree(nodes, roots).select("node_path").distinct().count()
    kept = hierarchy.delete_subtrees(nodes, roots).count()
    assert removed + kept == len(paths)
    targets = hierarchy.path_list(spark, sorted(paths)[-3:], "target_path")
    a = hierarchy.ancestors(nodes, targets)
    b = hierarchy.ancestors_recursive(nodes, targets)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_depth_first_order_matches_label_order(spark):
    from hypothesis import given, settings, strategies as st
    from pyspark.sql import functions as F

    from loomkit.functions import paths

    label = st.lists(st.integers(-3, 12), min_size=1, max_size=3)
    path = st.lists(label, max_size=4)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(path, min_size=20, max_size=60, unique_by=lambda p: tuple(map(tuple, p))))
    def check(levels):
        texts = ["/" + "".join(".".join(map(str, lv)) + "/" for lv in p) for p in levels]
        df = spark.createDataFrame([(t,) for t in texts], "p string")
        got = [r.p for r in df.withColumn("l", paths.parse_path(F.col("p"))).orderBy("l").collect()]
        want = [t for _, t in sorted(zip([tuple(map(tuple, p)) for p in levels], texts))]
        assert got == want

    check()
