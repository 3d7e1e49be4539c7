"""Parquet tables, CSV text and literal rows as DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loomkit.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table.  Selecting ``columns`` here lets the Parquet
    scan prune every other column."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def input_state(df: DataFrame) -> tuple:
    """The files behind ``df`` with their sizes and times of change: what is kept
    from a table is out of date once this differs."""
    spark, found = df.sparkSession, []
    for name in sorted(df.inputFiles()):
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((name, status.getLen(), status.getModificationTime()))
    return tuple(found)


def read_csv_declared(spark: SparkSession, path: str, schema: StructType | str,
                      header: bool = False) -> DataFrame:
    """Read CSV files with a declared schema (no inference pass).  Blank lines
    are skipped by the reader; malformed values become NULL."""
    return (spark.read.schema(schema).option("header", header)
            .option("mode", "PERMISSIVE").csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header line and inferred column types.  Inference
    costs one extra pass over the files."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def literal_table(spark: SparkSession, rows: Iterable[tuple],
                  schema: StructType | str) -> DataFrame:
    """A small table from literal rows, such as a lookup list."""
    return spark.createDataFrame(list(rows), schema)


def number_range(spark: SparkSession, start: int, end: int, step: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Rows ``start, start + step, ...`` up to ``end`` exclusive, generated on
    the executors; ``step`` may be negative."""
    return spark.range(start, end, step, partitions)


def spread(df: DataFrame) -> DataFrame:
    """Spread a thinly partitioned input over every task slot before costly
    per-row work.  Large inputs already arrive in many splits and pass
    through unchanged, so no shuffle is added at scale."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_documents(spark: SparkSession, path: str, loaded_at=None) -> DataFrame:
    """Load every file under ``path`` as one row: ``file_path``, ``data`` (the
    whole text) and ``loaded_at`` (the load time, or the given fixed time so
    that runs can be compared)."""
    from pyspark.sql import functions as F

    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("data"),
                     stamp.alias("loaded_at"))
