"""Small helpers shared by the corpus operators: stored intermediate tables,
byte-bounded Arrow batches and objects kept by a Python worker."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.sinks import write_version

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_noted: list[list[str]] = []


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that runs meanwhile as soon
    as it ends.  Otherwise they stay until the driver collects its garbage, and those
    of a job with many steps add up."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it
    back.  Later steps, and retries after a lost executor, read these files, so
    the shuffle files behind them are removed."""
    with brief_shuffles(df.sparkSession):
        path = write_version(df, name)
    if _noted:
        _noted[-1].append(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def noted_tables(paths: list[str]) -> Iterator[None]:
    """Add the path of every table that is ``stored`` meanwhile to ``paths``."""
    _noted.append(paths)
    try:
        yield
    finally:
        _noted.pop()


def remove_noted(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables that ``noted_tables`` has listed, and empty the list."""
    java = spark._jvm.org.apache.hadoop.fs.Path
    while paths:
        path = java(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def kept(key: tuple, make):
    """``make()``, built once per Python worker process and kept for its later
    tasks.  Functions reach the workers by value, so their module globals do
    not outlive a task; an entry of ``sys.modules`` does."""
    home = sys.modules.setdefault("_loomkit_kept", types.ModuleType("_loomkit_kept"))
    store = home.__dict__.setdefault("store", {})
    if key not in store:
        store[key] = make()
    return store[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``, read
    in the process that opens the file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
