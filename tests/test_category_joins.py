"""Large tables are never shuffled by a column of few values."""

from loomkit.plans import listings, specimens


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_few_categories_are_broadcast(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for job, column in ((listings.listing_one_hot_categories, "origin"), (specimens.specimen_feature_correlation, "class")):
            plan = plan_of(job(spark, sf_small))
            assert "BroadcastHashJoin [" + column in plan
            assert f"hashpartitioning({column}" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
