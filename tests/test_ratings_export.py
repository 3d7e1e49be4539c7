import os

from loomkit.plans import ratings
from loomkit.sources.published import read_published
from tests.oracle import assert_same


def test_exports_load_by_their_headers(spark, data_root, sf_tiny):
    for folder in (sf_tiny, os.path.join(data_root, "odd")):
        assert_same(ratings.ratings_export_load(spark, folder), ratings.RATINGS_EXPORT_LOAD_SQL, folder)
        lines = spark.read.parquet(f"{folder}/ratings_export_lines.parquet").collect()
        bad = read_published(spark, folder, "ratings_export_quarantine").collect()
        good = read_published(spark, folder, "ratings_export").count()
        empty = sum(r.line.removesuffix("\r") == "" for r in lines)
        headers = len({r.source_file for r in lines}) - len({r.source_file for r in bad if r.reason == "no_header"})
        assert headers + empty + len(bad) + good == len(lines) and all(r.reason for r in bad)


def test_headers_in_any_order(spark, tmp_path):
    # Lines made up for the test.
    files = {"a": ["userId,movieId,rating,timestamp", "1,2,3.5,60", '"1","3","",61\r', "1,2,NA,60", "1,2,3", "", "\r"],
             "b": ['timestamp,"rating",movieId,userId\r', "62,4,9,8\r", "62.5,4,9,8", "1,1,1,99999999999999999999"],
             "c": ["userId,movieId,rating", "1,2,3"]}
    rows = [(f, i, x) for f, lines in files.items() for i, x in enumerate(lines, 1)]
    spark.createDataFrame(rows, "source_file string, line_no bigint, line string").write.parquet(
        f"{tmp_path}/ratings_export_lines.parquet")
    found = ratings.ratings_export_load(spark, str(tmp_path)).collect()
    assert {(r.source_file, r.line_no, r.user_id, r.movie_id, r.rating, r.rated_at.timestamp()) for r in found} == {
        ("a", 2, 1, 2, 3.5, 60), ("a", 3, 1, 3, None, 61), ("b", 2, 8, 9, 4.0, 62)}
    bad = read_published(spark, str(tmp_path), "ratings_export_quarantine").collect()
    assert sorted((r.source_file, r.line_no, r.reason) for r in bad) == [
        ("a", 4, "bad_rating"), ("a", 5, "field_count"), ("b", 3, "bad_timestamp"), ("b", 4, "bad_id"),
        ("c", 1, "no_header"), ("c", 2, "no_header")]


def test_recommender_trains_on_the_loaded_export(spark, sf_tiny):
    ratings.ratings_export_load(spark, sf_tiny)
    row = ratings.movie_recommender_evaluation(spark, sf_tiny, loaded_export=True).first()
    assert row.n_test > 0 and row.rmse_scored < 5


def test_new_files_mean_a_new_fit(spark, tmp_path):
    path = f"{tmp_path}/export.csv"
    for shift in (0, 1):
        with open(path, "w") as f:
            f.write("movieId,userId,timestamp,rating\n")
            f.writelines(f"{m},{u},{u * m},{1 + (u * m + shift) % 4}\n" for u in range(30 + shift) for m in range(1, 20))
        _, train, test = ratings.fitted_recommender(spark, str(tmp_path), export_path=path, max_iter=2)
        assert train.count() + test.count() == (30 + shift) * 19
