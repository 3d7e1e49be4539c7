import datetime as dt
import tempfile

from loomkit.streaming import ratings as streams
from tests.oracle import assert_same

T0 = dt.datetime(2020, 1, 1)


def made_up_rows():
    """Made-up rating rows for the test, in arrival order, with repeats,
    bad values and late arrivals."""
    rows = []
    for i in range(60):
        rated = T0 + dt.timedelta(hours=7 * i)
        arrived = rated + (dt.timedelta(days=3) if i % 10 == 0 else dt.timedelta(minutes=5))
        rating = [3.0, None, float("nan"), 5.5, 0.5][i % 5] if i % 7 == 0 else 1.0 + (i % 8) * 0.5
        rows.append((i % 6, 7 if i % 3 else i, rating, rated, arrived))
        if i % 4 == 0:
            rows.append((i % 6, 7 if i % 3 else i, rating, rated, arrived))
    return sorted(rows, key=lambda r: r[4])


def write_slices(spark, folder, rows, n, first=0):
    size = (len(rows) + n - 1) // n
    for k in range(n):
        part = rows[k * size:(k + 1) * size]
        spark.createDataFrame(part, streams.RATING_SCHEMA).coalesce(1).write.parquet(f"{folder}/part_{first + k:03d}")


def expected_clean(rows):
    good = {r for r in rows if r[2] is not None and r[2] == r[2] and 0.5 <= r[2] <= 5.0}
    return good


def test_ingest_independent_of_batches_and_restarts(spark):
    rows = made_up_rows()[::-1]  # the oldest arrivals come in the last files
    base = tempfile.mkdtemp(prefix="ingest-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    landing = f"{base}/landing"
    write_slices(spark, landing, rows[: len(rows) // 2], 3)
    paths = streams.IngestPaths(f"{base}/clean", f"{base}/quarantine", f"{base}/ck")
    source = f"{landing}/*/*.parquet"
    streams.ingest_ratings(spark, source, paths, files_per_batch=1)
    # stop, then more files arrive and the stream restarts from its checkpoint
    write_slices(spark, landing, rows[len(rows) // 2:], 2, first=3)
    streams.ingest_ratings(spark, source, paths, files_per_batch=1)
    streams.ingest_ratings(spark, source, paths, files_per_batch=1)
    got = [tuple(r) for r in streams.read_clean(spark, paths).collect()]
    assert len(got) == len(set(got))
    want = expected_clean(rows)
    assert set(got) == want
    bad = spark.read.parquet(paths.quarantine).count()
    assert bad == sum(1 for r in rows if not (r[2] is not None and r[2] == r[2] and 0.5 <= r[2] <= 5.0))
    roll = streams.RollupPaths(f"{base}/partials", f"{base}/late", f"{base}/ck2", f"{base}/finished")
    streams.rollup_daily(spark, paths.clean, roll, files_per_batch=1)
    streams.rollup_daily(spark, paths.clean, roll, files_per_batch=1)
    daily = {(r.movie_id, r.day): r for r in streams.read_daily(spark, roll).collect()}
    on_time = [r for r in want if (r[4] - r[3]).total_seconds() <= 2 * 86400]
    agg = {}
    for r in on_time:
        agg.setdefault((r[1], r[3].date()), []).append(r[2])
    assert set(daily) == set(agg)
    for k, v in agg.items():
        assert daily[k].n_ratings == len(v) and abs(daily[k].mean_rating - sum(v) / len(v)) < 1e-9
    n_late = streams.read_late(spark, roll).count()
    assert n_late + sum(r.n_ratings for r in daily.values()) == len(want)


def test_stream_ingest_on_table(spark, sf_small):
    assert_same(streams.ratings_stream_ingest(spark, sf_small), streams.RATINGS_STREAM_INGEST_SQL, sf_small)


def test_daily_stream_on_table(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same(streams.movie_daily_ratings_stream(spark, folder), streams.MOVIE_DAILY_RATINGS_STREAM_SQL, folder)


def test_replayed_batch_is_read_once(spark):
    base = tempfile.mkdtemp(prefix="replay-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    part = spark.createDataFrame([(7, dt.date(2020, 1, 1), 2, 7.0)], "movie_id long, day date, n long, s double")
    for attempt in ["a", "b"]:
        part.write.parquet(f"{base}/partials/batch_id=0/attempt={attempt}")
    spark.createDataFrame([(7, dt.date(2020, 1, 1), 1, 4.0)], part.schema).write.parquet(
        f"{base}/partials/batch_id=1/attempt=c")
    # Both attempts of batch 0 ended; the smaller one of batch 1 stopped half-way.
    spark.createDataFrame([(1, dt.date(2020, 1, 1), 9, 9.0)], part.schema).write.parquet(
        f"{base}/partials/batch_id=1/attempt=b")
    spark.createDataFrame([(0, "a"), (0, "b"), (1, "c")], streams.ATTEMPT_SCHEMA).write.parquet(f"{base}/finished")
    daily = streams.read_daily(spark, streams.RollupPaths(f"{base}/partials", f"{base}/late", f"{base}/ck", f"{base}/finished")).first()
    assert daily.n_ratings == 3 and daily.mean_rating == 11.0 / 3


def test_rollup_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], streams.RATING_SCHEMA).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    found = streams.movie_daily_ratings_stream(spark, str(tmp_path))
    assert found.count() == 0 and found.columns == ["movie_id", "day", "n_ratings", "mean_rating"]
