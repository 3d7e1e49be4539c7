"""Top-k rows per key that stays parallel when one key holds a large share
of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  k: int, rank_name: str = "rank", salt_on: Sequence[str] = (),
                  salts: int = 32) -> DataFrame:
    """Keep the first ``k`` rows of each key group under ``order`` and number
    them 1..k.

    With ``salt_on`` columns the work runs in two steps: each key group is
    first cut to ``k`` rows within ``salts`` hash buckets of those columns, so
    a hot key is spread over many tasks, and only ``salts * k`` rows per key
    reach the final ranking.  ``order`` must end on a unique column for ties
    to be reproducible."""
    work = df
    if salt_on:
        work = work.withColumn("_salt", F.pmod(F.xxhash64(*salt_on), F.lit(salts)))
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        work = work.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1", "_salt")
    w = Window.partitionBy(*keys).orderBy(*order)
    return work.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
