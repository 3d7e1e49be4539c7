import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.llm import merkle_manifest


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Brute force: the root over ``nodes`` and the siblings of each on the way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            if i ^ 1 < len(nodes):
                paths[leaf].append(nodes[i ^ 1])
        nodes, at = [hashed(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def test_every_place_is_used_once():
    for levels in range(1, 10):
        places = np.concatenate([merkle_manifest.address(d, np.arange(1 << d), levels) for d in range(levels)])
        assert sorted(places) == list(range((1 << levels) - 1)) and places[0] == 0


def test_lower_subtrees_lie_together():
    # Four levels: the upper two first, then the four subtrees of two levels each.
    assert merkle_manifest.address(2, np.arange(4), 4).tolist() == [3, 6, 9, 12]
    assert merkle_manifest.address(3, np.arange(8), 4).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_equal_brute_force(spark, monkeypatch, height):
    monkeypatch.setattr(merkle_manifest, "HEIGHT", height)
    sizes = {None: 1, "": 2, "a": 37, "z": 8, "é": 5}
    rows = [(i if i else None, name, f"text {i}", i) for i, name in enumerate(n for n, k in sizes.items() for _ in range(k))]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, root int").withColumn(
        "leaf", merkle_manifest.record_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = merkle_manifest.proven(df, "lang", ["doc_id"], "leaf").select(
        "row", "subroot", "root", merkle_manifest.path_digest(F.col("path")).alias("proof"),
        merkle_manifest.folded(F.col("row.leaf"), F.col("path")).alias("whole"),
        merkle_manifest.folded(F.sha2(F.col("row.leaf"), 256), F.col("path")).alias("other")).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    leaves = {name: [hashed(field(i), field(n), field(t)) for i, n, t, _ in rows if n == name] for name in sizes}
    trees = {name: climb(nodes) for name, nodes in leaves.items()}
    root, above = climb([t[0] for t in trees.values()])
    want = {leaf: (trees[name][0], hashed(*path, *up)) for (name, nodes), up in zip(leaves.items(), above)
            for leaf, path in zip(nodes, trees[name][1])}
    assert {r.row.leaf: (r.subroot, r.proof) for r in found} == want and len(found) == len(rows)
    assert all(r.root == r.whole == root != r.other for r in found)


def test_repeated_rows_and_none(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a")], "id int, kind string").withColumn(
        "leaf", merkle_manifest.record_digest(F.col("id")))
    found = merkle_manifest.proven(df, "kind", ["id"], "leaf").select(
        "root", merkle_manifest.folded(F.col("row.leaf"), F.col("path")).alias("whole")).collect()
    assert len(found) == 3 and all(r.root == r.whole for r in found)
    assert merkle_manifest.proven(df.limit(0), "kind", ["id"], "leaf").count() == 0
