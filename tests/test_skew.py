"""Operators on inputs where one key holds a third of the rows."""

from pyspark.sql import functions as F

from loomkit.operators.admission import admit_in_order
from loomkit.operators.topk import top_k_per_key


def test_salted_top_k_on_a_hot_key(spark):
    rows = [("hot", i, (i * 37) % 101) for i in range(600)] + \
           [(f"k{j}", i, (i * 13 + j) % 17) for j in range(40) for i in range(30)]
    df = spark.createDataFrame(rows, "key string, item long, score long")
    got = top_k_per_key(df, ["key"], [F.col("score").desc(), F.col("item").asc()], 3,
                        salt_on=["item"], salts=8).collect()
    want = {}
    for key, item, score in rows:
        want.setdefault(key, []).append((-score, item))
    for key in want:
        best = sorted(want[key])[:3]
        mine = sorted((r["rank"], r.item) for r in got if r.key == key)
        assert [i for _, i in mine] == [i for _, i in best]


def test_admission_with_a_hot_email(spark):
    # Made-up sign-ups for the test: a third share one e-mail key.
    rows = [(i, i, "same@x" if i % 3 == 0 else f"u{i}@x", f"user{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, ord long, e string, u string")
    admitted = {r.id for r in admit_in_order(df, "id", "ord", ["e", "u"]).collect()}
    assert admitted == {0} | {i for i in range(300) if i % 3}
