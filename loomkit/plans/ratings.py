"""Jobs over ``movie_ratings``: explicit ratings as an export delivers them,
with NULL and out-of-range values, re-sent repeats, re-ratings and a few
very hot movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions import dates
from loomkit.operators import headed_csv, models
from loomkit.operators.delimited import DECIMAL
from loomkit.operators.top_scores import top_scores
from loomkit.session import checkpointed
from loomkit.sources.published import publish, read_published
from loomkit.sources.tables import input_state, read_csv_inferred, read_table

COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
MIN_RATING, MAX_RATING = 0.5, 5.0


def _ratings(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings", columns)


def in_range(rating) -> object:
    """A usable rating value: not NULL, not NaN and within [0.5, 5.0]."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.coalesce(r.between(MIN_RATING, MAX_RATING) & ~F.isnan(r), F.lit(False))


def usable_ratings(df: DataFrame) -> DataFrame:
    """One rating per (user, movie): in-range values only, exact repeats
    once, and of re-ratings the one with the latest ``rated_at`` (ties: the
    larger rating).

    This is one hash aggregate on (user_id, movie_id) with a map-side
    partial step; a hot movie spreads over as many keys as it has raters."""
    latest = F.max_by(F.struct("rating", "rated_at", "ingested_at"), F.struct("rated_at", "rating"))
    return (df.filter(in_range("rating"))
            .groupBy("user_id", "movie_id").agg(latest.alias("r"))
            .select("user_id", "movie_id", "r.rating", "r.rated_at", "r.ingested_at"))


def latest_ratings(df: DataFrame) -> DataFrame:
    """The user, movie and rating of ``usable_ratings``.  Without the other columns,
    less than half as much is sorted and shuffled."""
    latest = F.max(F.struct("rated_at", "rating"))
    return (df.filter(in_range("rating")).groupBy("user_id", "movie_id").agg(latest.alias("r"))
            .select("user_id", "movie_id", "r.rating"))


_DUCK_USABLE = """
WITH usable AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at FROM movie_ratings
  WHERE rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: count, raters, mean, sample deviation, range and first and
    last rating time of its usable ratings.

    Usable rows are unique per (user, movie), so the number of distinct
    raters equals the row count and needs no second distinct aggregation."""
    u = usable_ratings(_ratings(spark, data_dir, COLUMNS))
    return u.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


MOVIE_RATING_STATS_SQL = _DUCK_USABLE + """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       stddev_samp(rating) AS stddev_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM usable GROUP BY movie_id
"""


def movie_distinct_raters_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raters per movie from HyperLogLog++ sketches.

    Each task builds a sketch per movie and only sketches are shuffled and
    merged, so a movie holding a tenth of all rows costs one sketch per
    task; the relative standard deviation is ``rsd``."""
    df = _ratings(spark, data_dir, ["movie_id", "user_id"])
    return df.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("est_users"))


def movie_rating_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of each
    movie's usable ratings.  The quantile sketches are merged across tasks;
    returned values are actual ratings within ``1 / accuracy`` rank error."""
    u = usable_ratings(_ratings(spark, data_dir, COLUMNS))
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (u.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
            .select("movie_id", "n_ratings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def ratings_train_test_split(spark: SparkSession, data_dir: str, test_share: float = 0.3,
                             seed: int = 1234) -> DataFrame:
    """Train or test part of every row by a seeded draw on the row's values,
    so identical rows share a part whatever the partitioning."""
    df = _ratings(spark, data_dir, COLUMNS)
    return df.select("user_id", "movie_id", "rated_at",
                     models.split_part(seed, COLUMNS, test_share).alias("part"))


def ratings_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without NULL or NaN in any column; out-of-range values stay."""
    return _ratings(spark, data_dir, COLUMNS).na.drop(how="any")


RATINGS_COMPLETE_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rated_at IS NOT NULL AND ingested_at IS NOT NULL
"""


def rating_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and clock fields of every rating time (UTC)."""
    df = _ratings(spark, data_dir, ["user_id", "movie_id", "rated_at"])
    return df.select("user_id", "movie_id", "rated_at",
                     *[c.alias(n) for n, c in dates.time_parts(F.col("rated_at")).items()])


RATING_TIME_PARTS_SQL = """
SELECT user_id, movie_id, rated_at,
       CAST(year(rated_at) AS INTEGER) AS year, CAST(quarter(rated_at) AS INTEGER) AS quarter,
       CAST(month(rated_at) AS INTEGER) AS month, CAST(weekofyear(rated_at) AS INTEGER) AS week,
       CAST(day(rated_at) AS INTEGER) AS day_of_month, CAST(dayofyear(rated_at) AS INTEGER) AS day_of_year,
       CAST(hour(rated_at) AS INTEGER) AS hour, CAST(minute(rated_at) AS INTEGER) AS minute,
       CAST(second(rated_at) AS INTEGER) AS second
FROM movie_ratings
"""


def rating_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per English weekday name and weekday/weekend type."""
    df = _ratings(spark, data_dir, ["rated_at"])
    dow = F.date_format("rated_at", "EEE")
    return (df.select(dow.alias("dow")).withColumn("day_type", dates.day_type(F.col("dow")))
            .groupBy("dow", "day_type").agg(F.count(F.lit(1)).alias("n_ratings")))


RATING_DAY_TYPE_SQL = """
SELECT strftime(rated_at, '%a') AS dow,
       CASE WHEN strftime(rated_at, '%a') IN ('Sat', 'Sun') THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS n_ratings
FROM movie_ratings GROUP BY 1, 2
"""


def ratings_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ratings and distinct raters for every day from the first to
    the last, days without ratings included as zeros.

    The calendar is generated from the span (one row per day, bounded by
    the span, not the data) and left-joined to the per-day aggregates."""
    df = _ratings(spark, data_dir, COLUMNS).filter(in_range("rating")).distinct()
    per_day = (df.select(dates.utc_date(F.col("rated_at")).alias("day"), "user_id")
               .groupBy("day").agg(F.count(F.lit(1)).alias("n_ratings"),
                                   F.count_distinct("user_id").alias("n_users")))
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (calendar.join(per_day, "day", "left")
            .select("day", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                    F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users")))


RATINGS_DAILY_SERIES_SQL = """
WITH c AS (SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating)),
d AS (SELECT CAST(rated_at AS DATE) AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
      FROM c GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT cal.day, coalesce(d.n_ratings, 0) AS n_ratings, coalesce(d.n_users, 0) AS n_users
FROM cal LEFT JOIN d USING (day)
"""

# ---------------------------------------------------------------- recommender

_MODELS: dict = {}


EXPORT_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def ratings_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of CSV ratings exports, whose headers name the columns
    userId, movieId, rating and timestamp in any order.

    Lines that do not fit are published as ``ratings_export_quarantine`` with the
    reason, the others, with types inferred from them alone, as
    ``ratings_export``, which the recommender can train on."""
    lines = headed_csv.named_fields(read_table(spark, data_dir, "ratings_export_lines"), EXPORT_COLUMNS)
    whole = [F.col(c).rlike(headed_csv.WHOLE) & F.col(c).try_cast("bigint").isNotNull()
             for c in ("userId", "movieId", "timestamp")]
    rating = (F.col("rating") == "") | F.col("rating").rlike(DECIMAL)
    reason = (F.when(F.col("kind").isin("no_header", "field_count"), F.col("kind"))
              .when(F.col("kind") != "row", None).when(~(whole[0] & whole[1]), "bad_id")
              .when(~whole[2], "bad_timestamp").when(~rating, "bad_rating"))
    lines = checkpointed(lines.withColumn("reason", reason))
    publish(lines.filter("reason IS NOT NULL").select("source_file", "line_no", "line", "reason"), data_dir,
            "ratings_export_quarantine")
    rows = lines.filter("kind = 'row' AND reason IS NULL")
    types = headed_csv.inferred_types(rows, EXPORT_COLUMNS)
    typed = rows.select("source_file", "line_no", *[F.nullif(F.col(c), F.lit("")).cast(types[c]).alias(c)
                                                    for c in EXPORT_COLUMNS])
    return publish(typed.select("source_file", "line_no", *export_ratings()), data_dir, "ratings_export")


def export_ratings() -> list[Column]:
    """The columns of an export by the names and types of the ratings table."""
    return [F.col("userId").cast("bigint").alias("user_id"), F.col("movieId").cast("bigint").alias("movie_id"),
            F.col("rating").cast("double").alias("rating"),
            F.timestamp_seconds(F.col("timestamp").cast("bigint")).alias("rated_at")]


RATINGS_EXPORT_LOAD_SQL = """
WITH l AS (SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS line FROM ratings_export_lines),
f AS (SELECT source_file, line_no, list_transform(string_split(line, ','),
             lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS f FROM l WHERE line <> ''),
h AS (SELECT source_file, f AS h FROM f WHERE line_no = 1
      AND list_sort(f) = list_sort(['userId', 'movieId', 'rating', 'timestamp'])),
v AS (SELECT source_file, line_no, f[list_position(h, 'userId')] AS u, f[list_position(h, 'movieId')] AS m,
             f[list_position(h, 'rating')] AS r, f[list_position(h, 'timestamp')] AS t
      FROM f JOIN h USING (source_file) WHERE line_no > 1 AND len(f) = 4)
SELECT source_file, line_no, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id,
       CAST(nullif(r, '') AS DOUBLE) AS rating, to_timestamp(CAST(t AS BIGINT)) AS rated_at
FROM v WHERE regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
         AND regexp_full_match(t, '[+-]?[0-9]+') AND regexp_full_match(r, '([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))?')
"""


def read_ratings_export(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from CSV export files with a header line and inferred column
    types (inference costs one extra pass over the files), named as in exports or
    as in the ratings table.  The files must have their columns in one order;
    ``ratings_export_load`` takes any."""
    export = read_csv_inferred(spark, path)
    if "user_id" not in export.columns:
        return export.select(*export_ratings())
    return export.select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"),
                         F.col("rating").cast("double"), F.col("rated_at").cast("timestamp"),
                         F.col("ingested_at").cast("timestamp"))


def fitted_recommender(spark: SparkSession, data_dir: str, rank: int = 10, max_iter: int = 15,
                       seed: int = 1234, test_share: float = 0.3, export_path: str | None = None, blocks: int = 10,
                       loaded_export: bool = False):
    """Fit an explicit ALS factorisation on a seeded 70% of the usable (user,
    movie) pairs, read from the stored table, from CSV export files
    (``export_path``), or from the exports that ``ratings_export_load`` has
    published (``loaded_export``).  A fit is kept for the session and used again
    while its input files stay the same.

    ``blocks`` is the number of user blocks and of item blocks: each ALS step
    runs one task per block, and data is exchanged between all pairs of them.

    Returns ``(model, train, test)``.  The split draws on ``(user_id,
    movie_id)`` only, so it does not change with partitioning.  ALS ids are
    32-bit; the table promises ids below 2^31."""
    if loaded_export:
        raw = read_published(spark, data_dir, "ratings_export")
    else:
        raw = read_ratings_export(spark, export_path) if export_path else _ratings(spark, data_dir, COLUMNS)
    key = (spark.sparkContext.applicationId, input_state(raw), rank, max_iter, seed, test_share, blocks)
    if key not in _MODELS:
        from pyspark.ml.recommendation import ALS

        u = latest_ratings(raw).select(
            F.col("user_id").cast("int").alias("user"), F.col("movie_id").cast("int").alias("item"),
            "rating", models.split_part(seed, ["user_id", "movie_id"], test_share).alias("part"))
        u = checkpointed(u)
        train = u.filter(F.col("part") == "train")
        test = u.filter(F.col("part") == "test")
        als = ALS(rank=rank, maxIter=max_iter, seed=seed, userCol="user", itemCol="item",
                  ratingCol="rating", coldStartStrategy="nan", nonnegative=False,
                  numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=5)
        _MODELS[key] = (als.fit(train), train, test)
    return _MODELS[key]


def movie_recommender_evaluation(spark: SparkSession, data_dir: str, export_path: str | None = None,
                                 loaded_export: bool = False) -> DataFrame:
    """Held-out RMSE of the rank-10 factorisation over all test pairs (NaN
    when some pair cannot be scored) and over scorable pairs, with counts."""
    model, _, test = fitted_recommender(spark, data_dir, export_path=export_path, loaded_export=loaded_export)
    scored = model.transform(test)
    err = F.pow(F.col("prediction") - F.col("rating"), 2)
    unscorable = F.isnan("prediction")
    return scored.agg(
        F.sqrt(F.avg(err)).alias("rmse_all"),
        F.sqrt(F.avg(F.when(~unscorable, err))).alias("rmse_scored"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(unscorable).alias("n_unscorable"))


def recommend_movies_per_user(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-scored training movies for every training user, ties by
    movie_id (movies already rated are not excluded)."""
    model, _, _ = fitted_recommender(spark, data_dir)
    return top_scores(model.userFactors, model.itemFactors, k).select(*_named("user_id", "movie_id"))


def recommend_users_per_movie(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-scored training users for every training movie, ties by
    user_id."""
    model, _, _ = fitted_recommender(spark, data_dir)
    return top_scores(model.itemFactors, model.userFactors, k).select(*_named("movie_id", "user_id"))


def _named(key: str, other: str) -> list[Column]:
    return [F.col("id").cast("bigint").alias(key), F.col("rank"), F.col("other").cast("bigint").alias(other),
            F.col("score")]


def recommend_for_user_subset(spark: SparkSession, data_dir: str,
                              user_ids: Sequence[int] = (1, 2, 3, 5, 8, 13, 2, 10**9), k: int = 3) -> DataFrame:
    """Top ``k`` movies of the listed users; unknown ids give no rows and
    repeated ids one set."""
    model, _, _ = fitted_recommender(spark, data_dir)
    listed = model.userFactors.filter(F.col("id").isin([int(i) for i in user_ids]))
    return top_scores(listed, model.itemFactors, k).select(*_named("user_id", "movie_id"))


def recommend_for_movie_subset(spark: SparkSession, data_dir: str,
                               movie_ids: Sequence[int] = (7, 14, 21, 10**9, 10**9 + 1), k: int = 3) -> DataFrame:
    """Top ``k`` users of the listed movies; unknown ids give no rows."""
    model, _, _ = fitted_recommender(spark, data_dir)
    listed = model.itemFactors.filter(F.col("id").isin([int(i) for i in movie_ids]))
    return top_scores(listed, model.userFactors, k).select(*_named("movie_id", "user_id"))
