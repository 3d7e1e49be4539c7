import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.operators import top_scores
from loomkit.plans import ratings


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


def test_evaluation_laws(spark, folder):
    r = ratings.movie_recommender_evaluation(spark, folder).first()
    model, train, test = ratings.fitted_recommender(spark, folder)
    n_usable = train.count() + test.count()
    assert abs(r.n_test / n_usable - 0.3) <= 0.01
    users = train.select("user").distinct()
    items = train.select("item").distinct()
    scorable = test.join(users, "user", "left_semi").join(items, "item", "left_semi").count()
    assert r.n_unscorable == r.n_test - scorable
    if r.n_unscorable:
        assert np.isnan(r.rmse_all)
    sd = test.agg(F.stddev_samp("rating")).first()[0]
    assert r.rmse_scored < sd


def _factors(model):
    u = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    i = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    return u, i


def test_user_recommendations_are_top_dot_products(spark, folder):
    model, _, _ = ratings.fitted_recommender(spark, folder)
    users, items = _factors(model)
    recs = ratings.recommend_movies_per_user(spark, folder).toPandas()
    assert set(recs.user_id) == set(users)
    item_ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in item_ids])
    for uid, g in list(recs.groupby("user_id"))[:300]:
        g = g.sort_values("rank")
        scores = mat @ users[uid]
        assert np.allclose(g.score, [scores[list(item_ids).index(m)] for m in g.movie_id], rtol=1e-5)
        assert (np.diff(g.score.to_numpy()) <= 1e-6).all()
        assert len(g) == 3 and (scores > g.score.min() + 1e-4).sum() < 3


def test_movie_recommendations_are_top_dot_products(spark, folder):
    model, _, _ = ratings.fitted_recommender(spark, folder)
    users, items = _factors(model)
    recs = ratings.recommend_users_per_movie(spark, folder).toPandas()
    assert set(recs.movie_id) == set(items)
    mat = np.stack([users[i] for i in sorted(users)])
    for movie, g in list(recs.groupby("movie_id"))[:300]:
        scores = mat @ items[movie]
        assert np.allclose(g.sort_values("rank").score, np.sort(scores)[::-1][:3], rtol=1e-5)


def test_ties_go_to_the_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "BLOCK", 7)  # several blocks on both sides
    random = np.random.default_rng(4)
    kinds = random.normal(size=(5, 3)).astype(np.float32).tolist()  # many equal vectors
    users, items = ([(int(i), kinds[i % 5]) for i in random.permutation(n)] for n in (20, 33))
    made = [spark.createDataFrame(rows, "id int, features array<float>") for rows in (users, items)]
    found = top_scores.top_scores(*made, 3).collect()
    assert len(found) == 60
    for u, vector in users:
        scores = {i: np.float32(np.dot(np.array(vector, float), np.array(v, float))) for i, v in items}
        best = sorted(scores, key=lambda i: (-round(float(scores[i]), 5), i))[:3]
        assert [r.other for r in sorted(found, key=lambda r: r["rank"]) if r.id == u] == best
    assert top_scores.top_scores(made[0], made[1].limit(0), 3).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id int, features array<float>")


def _compared_blocks(monkeypatch, folder):
    """Count the comparisons of blocks, made in other processes, as files."""
    inner = top_scores.best_of_block

    def counted(*args):
        import uuid

        open(f"{folder}/{uuid.uuid4().hex}", "w").close()
        return inner(*args)

    monkeypatch.setattr(top_scores, "BLOCK", 100)
    monkeypatch.setattr(top_scores, "best_of_block", counted)


def test_movies_too_short_to_win_are_not_compared(spark, monkeypatch, tmp_path):
    _compared_blocks(monkeypatch, tmp_path)
    random = np.random.default_rng(5)
    users = random.uniform(0.5, 1, size=(600, 4)).astype(np.float32)
    movies = random.uniform(0.5, 1, size=(2000, 4)).astype(np.float32)
    movies[:1900] *= 0.1
    found = top_scores.top_scores(_vectors(spark, users), _vectors(spark, movies), 3).toPandas()
    best = np.argsort(-(users.astype(float) @ movies.T.astype(float)), axis=1)[:, :3]
    assert (found.sort_values(["id", "rank"]).other.to_numpy().reshape(-1, 3) == best).all()
    assert 0 < len(list(tmp_path.iterdir())) < 60  # of at least 120 pairs of blocks


def test_users_with_equal_vectors_stay_few(spark, monkeypatch, tmp_path):
    _compared_blocks(monkeypatch, tmp_path)
    random = np.random.default_rng(6)
    movies = random.uniform(0.5, 1, size=(300, 4)).astype(np.float32)
    users = np.concatenate([np.full((1500, 4), 0.1), np.full((500, 4), 1)]).astype(np.float32)
    found = top_scores.top_scores(_vectors(spark, movies), _vectors(spark, users), 3).toPandas()
    assert (found.sort_values(["id", "rank"]).other.to_numpy().reshape(-1, 3) == [1500, 1501, 1502]).all()
    assert 0 < len(list(tmp_path.iterdir())) < 40  # of at least 60 pairs of blocks


class Multiplied(np.ndarray):
    """Vectors that count the scores computed from them."""

    scores = 0

    def __array_ufunc__(self, ufunc, method, *inputs, **options):
        plain = [x.view(np.ndarray) if isinstance(x, Multiplied) else x for x in inputs]
        found = getattr(ufunc, method)(*plain, **options)
        if ufunc is np.matmul:
            Multiplied.scores += found.size
        return found


def test_users_that_point_elsewhere_are_not_scored(monkeypatch):
    monkeypatch.setattr(top_scores, "WAITING", 50)
    monkeypatch.setattr(Multiplied, "scores", 0)
    random = np.random.default_rng(7)
    tastes = random.normal(size=(40, 10))  # of equal length, so that length alone leaves out nobody
    tastes /= np.linalg.norm(tastes, axis=1)[:, None]
    movies, users = ((tastes[random.integers(40, size=n)] + random.normal(scale=0.02, size=(n, 10))).astype(np.float32)
                     for n in (500, 6000))
    users = users[top_scores.by_direction(users)]
    found = top_scores.best_of_block(np.arange(500), movies.view(Multiplied), np.full(500, -np.inf), np.arange(6000),
                                     users, 3)
    best = np.argsort(-(movies.astype(float) @ users.T.astype(float)), axis=1)[:, :3]
    found = found.sort_values(["id", "score"], ascending=[True, False])
    assert (found.other.to_numpy().reshape(-1, 3) == best).all()
    assert 0 < Multiplied.scores < 500 * 6000 / 4


def test_training_ratings_are_the_latest_usable_ones(spark, folder):
    ratings_table = spark.read.parquet(f"{folder}/movie_ratings.parquet")
    found = ratings.latest_ratings(ratings_table)
    wanted = ratings.usable_ratings(ratings_table).select("user_id", "movie_id", "rating")
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_subsets_are_subsets(spark, folder):
    all_users = ratings.recommend_movies_per_user(spark, folder)
    sub = ratings.recommend_for_user_subset(spark, folder, [1, 2, 3, 3, 10**9])
    assert sub.exceptAll(all_users.join(sub.select("user_id").distinct(), "user_id", "left_semi")).count() == 0
    all_items = ratings.recommend_users_per_movie(spark, folder)
    sub_m = ratings.recommend_for_movie_subset(spark, folder)
    assert sub_m.select("movie_id").distinct().count() == 3
    assert sub_m.exceptAll(all_items).count() == 0
    assert all_items.filter("movie_id = 7").count() == 3


def test_evaluation_from_csv_export(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    export = str(tmp_path / "ratings_export")
    spark.read.parquet(f"{folder}/movie_ratings.parquet").write.option("header", True).option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(export)
    from_csv = ratings.movie_recommender_evaluation(spark, folder, export_path=export).first()
    from_table = ratings.movie_recommender_evaluation(spark, folder).first()
    assert (from_csv.n_test, from_csv.n_unscorable) == (from_table.n_test, from_table.n_unscorable)
    assert abs(from_csv.rmse_scored - from_table.rmse_scored) < 1e-6
