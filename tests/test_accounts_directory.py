import pytest

from loomkit.plans import accounts


def test_sequential_ids_global_and_grouped(spark):
    from pyspark.sql import functions as F
    from loomkit.operators.ids import sequential_ids
    # A hot group holding most rows, plus small groups.
    rows = [("hot", i) for i in range(500)] + [("a", 3), ("a", 1), ("b", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = sequential_ids(df, [F.col("v").desc(), F.col("g")], "n", start=10, partitions=7).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert {(r.g, r.v): r.n for r in out} == {r: 10 + i for i, r in enumerate(ordered)}
    grouped = sequential_ids(df, [F.col("v")], "k", start=1, partitions=7, group_by=["g"]).collect()
    got = {(r.g, r.v): r.k for r in grouped}
    assert got[("a", 1)] == 1 and got[("a", 3)] == 2 and got[("b", 7)] == 1
    assert sorted(got[("hot", i)] for i in range(500)) == list(range(1, 501))
    assert all(got[("hot", i)] == i + 1 for i in range(500))


def test_backfill_is_idempotent_and_counts_repeat(spark, sf_small):
    from pyspark.sql import functions as F
    df = spark.read.parquet(f"{sf_small}/accounts.parquet")
    once = accounts.backfill_vpn_role(df, "NEW")
    twice = accounts.backfill_vpn_role(once, "NEW")
    assert once.exceptAll(twice).count() == 0
    changed = df.join(once.select("account_id", F.col("vpn_client_role").alias("after")), "account_id")
    assert changed.filter(F.col("vpn_client_role").isNotNull() & (F.col("vpn_client_role") != F.col("after"))).count() == 0
    first = accounts.backfill_counts(df, "NEW").first()
    second = accounts.backfill_counts(once, "NEW").first()
    assert second.records_updated == first.records_updated and second.n_changed == 0
    assert first.error_count == 0


def test_update_where_is_idempotent(spark, sf_small):
    from pyspark.sql import functions as F
    from loomkit.operators import changes
    df = spark.read.parquet(f"{sf_small}/accounts.parquet")
    pred = (F.col("account_id") > 5) & (F.col("account_id") % 2 == 0)
    once = changes.update_where(df, pred, {"role": "INTERNAL"})
    assert changes.update_where(once, pred, {"role": "INTERNAL"}).exceptAll(once).count() == 0
    with_null = changes.update_where(df, F.lit(None).cast("boolean"), {"role": "X"})
    assert with_null.exceptAll(df).count() == 0


def test_guarded_transfer_all_or_nothing(spark, sf_small):
    from pyspark.sql import functions as F
    src = spark.read.parquet(f"{sf_small}/accounts.parquet")
    done = accounts.guarded_role_transfer(spark, sf_small, 1, 3, "Boss", write=False)
    roles = {r.account_id: r.role for r in done.filter(F.col("account_id").isin(1, 3)).collect()}
    assert roles == {1: None, 3: "Boss"}
    skipped = accounts.guarded_role_transfer(spark, sf_small, 1, 10**12, "Boss", write=False)
    assert skipped.exceptAll(src.select(*accounts.ACCOUNT_COLUMNS)).count() == 0


def test_delete_law(spark, sf_small):
    kept = accounts.accounts_delete_where(spark, sf_small, write=False)
    src = spark.read.parquet(f"{sf_small}/accounts.parquet")
    removed = src.join(kept, "account_id", "left_anti")
    assert removed.count() + kept.count() == src.count()
    assert removed.filter("role IS NULL").count() <= 2
