"""Streaming ingestion of rating exports and a daily per-movie rollup.

Stage one reads arriving rating files as a stream, sends bad ratings to a
quarantine and appends every distinct good row exactly once to a clean
table.  Stage two reads the clean table as a stream, sets aside rows that
arrived too late and keeps daily per-movie counts and means.

Both stages survive stops and restarts: progress lives in checkpoint
folders, the file sink commits each micro-batch atomically through its
metadata log, and the rollup writes each micro-batch's partial aggregates
under its batch id; a batch replayed after a failure writes a second
attempt beside the first, and readers take one finished attempt per batch, so
nothing is lost, counted twice or deleted.  The first stage keeps the distinct
rows as its state; the rollup keeps only per-batch partial sums that are merged
when read."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from loomkit.session import use_utc, work_path

RATING_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("rated_at", TimestampType()),
    StructField("ingested_at", TimestampType()),
])
COLUMNS = [f.name for f in RATING_SCHEMA.fields]
ATTEMPT_SCHEMA = "batch_id bigint, attempt string"


@dataclass(frozen=True)
class IngestPaths:
    clean: str
    quarantine: str
    checkpoints: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "IngestPaths":
        base = work_path(spark, "ratings_stream")
        return cls(f"{base}/clean", f"{base}/quarantine", f"{base}/_checkpoints")


def good_rating() -> object:
    r = F.col("rating")
    return F.coalesce(r.between(0.5, 5.0) & ~F.isnan(r), F.lit(False))


def ingest_ratings(spark: SparkSession, source: str, paths: IngestPaths,
                   files_per_batch: int | None = None,
                   file_filter: str | None = None) -> None:
    """Run the ingestion stream over everything available at ``source`` (a
    folder or file pattern of Parquet rating exports) and stop.  Calling it
    again with the same ``paths`` picks up only files added since.
    ``file_filter`` limits the files read from ``source`` by name pattern.

    A repeat may arrive in any later file, so the distinct rows seen so far are
    kept as state and none is evicted: the result is the same for any order of
    files and any batch size.  Large tables should keep this state in RocksDB."""
    use_utc(spark)
    reader = spark.readStream.schema(RATING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = reader.parquet(source).select(*COLUMNS)
    clean = (stream.filter(good_rating())
             .dropDuplicates(COLUMNS))
    bad = stream.filter(~good_rating()).withColumn(
        "reason", F.when(F.col("rating").isNull(), "null_rating")
        .when(F.isnan("rating"), "nan_rating").otherwise("out_of_range"))
    queries = [
        clean.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{paths.checkpoints}/clean")
        .trigger(availableNow=True).start(paths.clean),
        bad.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{paths.checkpoints}/quarantine")
        .trigger(availableNow=True).start(paths.quarantine),
    ]
    for q in queries:
        q.awaitTermination()


def read_clean(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.schema(RATING_SCHEMA).parquet(paths.clean).select(*COLUMNS)


def ratings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored rating table through ingestion and return the clean
    table it produced."""
    paths = IngestPaths.fresh(spark)
    ingest_ratings(spark, data_dir, paths, file_filter="movie_ratings.parquet")
    return read_clean(spark, paths)


@dataclass(frozen=True)
class RollupPaths:
    partials: str
    late: str
    checkpoint: str
    finished: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "RollupPaths":
        base = work_path(spark, "daily_ratings_stream")
        return cls(f"{base}/partials", f"{base}/late", f"{base}/_checkpoint", f"{base}/finished")


def rollup_daily(spark: SparkSession, clean_path: str, paths: RollupPaths,
                 max_delay_days: int = 2, files_per_batch: int | None = None) -> None:
    """Stream the clean table into per-batch daily partial aggregates.

    A row is late when it arrived more than ``max_delay_days`` after it was
    rated; late rows are written to a side output and not counted.  Each
    micro-batch's output is keyed by its batch id and an attempt id, and listed
    in ``finished`` once all of it is written.  A replayed batch (same offsets,
    same rows) adds another attempt, and readers take one finished attempt of
    each batch, so restarts neither lose nor double-count rows."""
    use_utc(spark)
    reader = spark.readStream.schema(RATING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(clean_path)
    late = (F.col("ingested_at").cast("double") - F.col("rated_at").cast("double")) > max_delay_days * 86400.0

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = uuid.uuid4().hex
        attempt = f"batch_id={batch_id}/attempt={name}"
        marked = batch.withColumn("_late", late)
        marked.filter("_late").drop("_late").write.parquet(f"{paths.late}/{attempt}")
        (marked.filter(~F.col("_late"))
         .groupBy("movie_id", F.to_date("rated_at").alias("day"))
         .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
         .write.parquet(f"{paths.partials}/{attempt}"))
        (batch.sparkSession.createDataFrame([(batch_id, name)], ATTEMPT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(paths.finished))

    # Readers need the folders even if no batch ever arrives.
    empty = spark.createDataFrame([], RATING_SCHEMA)
    unused = "batch_id=-1/attempt=none"
    empty.write.mode("ignore").parquet(f"{paths.late}/{unused}")
    empty.select("movie_id", F.to_date("rated_at").alias("day"), F.lit(0).cast("bigint").alias("n"), F.col("rating").alias("s")
                 ).write.mode("ignore").parquet(f"{paths.partials}/{unused}")
    spark.createDataFrame([], ATTEMPT_SCHEMA).write.mode("ignore").parquet(paths.finished)
    q = (stream.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def finished_attempts(df: DataFrame, paths: RollupPaths) -> DataFrame:
    """Rows of one finished attempt per batch id, so that a replayed batch is
    read once and a half-written one never."""
    done = df.sparkSession.read.schema(ATTEMPT_SCHEMA).parquet(paths.finished)
    chosen = done.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(chosen, ["batch_id", "attempt"], "left_semi")


def read_late(spark: SparkSession, paths: RollupPaths) -> DataFrame:
    schema = StructType(RATING_SCHEMA.fields + [StructField("batch_id", LongType()),
                                                StructField("attempt", StringType())])
    return finished_attempts(spark.read.schema(schema).parquet(paths.late), paths).drop("batch_id", "attempt")


def read_daily(spark: SparkSession, paths: RollupPaths) -> DataFrame:
    """Daily counts and means merged from all committed partial aggregates."""
    schema = "movie_id bigint, day date, n bigint, s double, batch_id bigint, attempt string"
    partials = finished_attempts(spark.read.schema(schema).parquet(paths.partials), paths)
    return (partials.groupBy("movie_id", "day")
            .agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating")))


def movie_daily_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored rating table as a stream, roll the clean rows up by
    movie and day as a second stream, and return the final counts."""
    ingest = IngestPaths.fresh(spark)
    ingest_ratings(spark, data_dir, ingest, file_filter="movie_ratings.parquet")
    rollup = RollupPaths.fresh(spark)
    rollup_daily(spark, ingest.clean, rollup)
    return read_daily(spark, rollup)


RATINGS_STREAM_INGEST_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM movie_ratings
WHERE rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating)
"""

MOVIE_DAILY_RATINGS_STREAM_SQL = """
WITH kept AS (SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM movie_ratings
              WHERE rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating))
SELECT movie_id, CAST(rated_at AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM kept WHERE epoch(ingested_at) - epoch(rated_at) <= 2 * 86400
GROUP BY 1, 2
"""
