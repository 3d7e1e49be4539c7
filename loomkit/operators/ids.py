"""Consecutive numbering of a whole table, or of each group, without a
single-task window.

A global ``row_number()`` moves every row into one task, and one numbered
per group moves a hot group into one task.  Here rows are range-partitioned
and sorted on (group, order), the sorted layout is checkpointed so that its
bounds are fixed once, and each partition's rows are counted per group.  A
small table of cumulative offsets (one row per partition and group piece)
is joined back, and every row gets ``start + offset of its piece + its
position in the piece``.  A hot group simply spans several partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import checkpointed


def _partitions_for(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sequential_ids(df: DataFrame, order: Sequence[Column], name: str,
                   start: int | Column = 1, partitions: int | None = None,
                   group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (restarting in
    every group of ``group_by`` columns).

    ``order`` holds columns or sort orders (``col.desc()``) and must be a
    total order within a group (break ties on a unique key) for the
    numbering to be reproducible.  ``start`` may be a scalar
    column, such as the current maximum id plus one."""
    n = partitions or _partitions_for(df)
    groups = list(group_by)
    sort_by = [F.col(g) for g in groups] + list(order)
    laid_out = checkpointed(df.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by))
    tagged = (laid_out.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    pieces = tagged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_pid", *groups, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    base = F.lit(start) if not isinstance(start, Column) else start
    if not groups:
        offsets = F.broadcast(offsets)
    same = tagged["_pid"] == offsets["_pid"]
    for g in groups:  # rows without a group form one of their own
        same = same & tagged[g].eqNullSafe(offsets[g])
    out = (tagged.join(offsets, same).drop(*[offsets[c] for c in ("_pid", *groups)])
           .withColumn(name, (base + F.col("_off") + F.col("_pos") - F.col("_first")).cast("bigint")))
    return out.drop("_pid", "_pos", "_off", "_first")
