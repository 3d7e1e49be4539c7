import pandas as pd
import pytest
from pyspark.sql import functions as F

from loomkit.plans import ratings
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (ratings.movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL),
    (ratings.ratings_complete_rows, ratings.RATINGS_COMPLETE_ROWS_SQL),
    (ratings.rating_time_parts, ratings.RATING_TIME_PARTS_SQL),
    (ratings.rating_day_type, ratings.RATING_DAY_TYPE_SQL),
    (ratings.ratings_daily_series, ratings.RATINGS_DAILY_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def test_distinct_raters_within_bound(spark, data_root):
    d = f"{data_root}/sf0.1"
    est = ratings.movie_distinct_raters_approx(spark, d).toPandas().set_index("movie_id")
    exact = (spark.read.parquet(f"{d}/movie_ratings.parquet").groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("exact")).toPandas().set_index("movie_id"))
    j = est.join(exact)
    err = (j.est_users - j.exact).abs()
    assert len(j) == len(exact)
    assert (err <= 0.25 * j.exact + 2).all()
    assert (err <= 0.10 * j.exact + 2).mean() >= 0.95


def test_quantiles_rank_bound(spark, sf_small):
    out = ratings.movie_rating_quantiles_approx(spark, sf_small).toPandas().set_index("movie_id")
    _, rows = duckdb_rows(ratings._DUCK_USABLE + "SELECT movie_id, rating FROM usable", sf_small)
    usable = pd.DataFrame(rows, columns=["movie_id", "rating"])
    for movie, g in usable.groupby("movie_id"):
        vals = g.rating.to_numpy()
        n = len(vals)
        r = out.loc[movie]
        assert r.n_ratings == n
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            assert v in vals
            assert (vals <= v).sum() >= (q - 0.01) * n
            assert (vals >= v).sum() >= (1 - q - 0.01) * n


def test_split_reproducible_and_balanced(spark, sf_small):
    a = ratings.ratings_train_test_split(spark, sf_small)
    b = ratings.ratings_train_test_split(spark, sf_small).repartition(7)
    assert a.exceptAll(b).count() == 0
    share = a.filter(F.col("part") == "test").count() / a.count()
    assert abs(share - 0.3) < 0.02
