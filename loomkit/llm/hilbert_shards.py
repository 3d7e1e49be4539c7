"""Shards cut from a Hilbert curve through several metadata dimensions.

Each dimension is quantised to a few bits, and the cells are numbered along a
Hilbert curve, whose neighbours are neighbours in every dimension.  Rows sorted
by that number and cut into equal runs give shards with narrow ranges in all
dimensions, so a filter on any of them skips most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.ids import sequential_ids
from loomkit.session import work_path

BITS = 5


def curve_steps(dimensions: int) -> list[int]:
    """The curve as a table.  A state is the corner at which a cell is entered
    and the axis along which it is left.  For each state and corner bits, an
    entry holds the next state and the corner's place on the curve, as
    ``next << dimensions | place``."""
    n, size = dimensions, 1 << dimensions

    def turn(x: int, by: int) -> int:
        by %= n
        return (x >> by | x << (n - by)) & (size - 1)

    def trailing_ones(x: int) -> int:
        return ((~x & (x + 1)).bit_length() - 1) % n

    steps = []
    for state in range(n * size):
        corner, axis = state % size, state // size
        for bits in range(size):
            gray, place = turn(bits ^ corner, axis + 1), 0
            while gray:  # undo the Gray code
                place ^= gray
                gray >>= 1
            entry = 0 if place == 0 else (e := (place - 1) // 2 * 2) ^ e >> 1
            leave = 0 if place == 0 else trailing_ones(place if place % 2 else place - 1)
            following = (axis + leave + 1) % n * size + (corner ^ turn(entry, -(axis + 1)))
            steps.append(following << n | place)
    return steps


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the curve of a cell, given by one number of ``bits`` bits for
    each dimension."""
    n = len(cells)
    table = F.array(*map(F.lit, curve_steps(n)))
    zero = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("index"))

    def descend(at: Column, level: Column) -> Column:
        corner = sum((F.call_function("shiftright", c.cast("int"), level).bitwiseAND(1) * (1 << k)
                      for k, c in enumerate(cells)), F.lit(0))
        step = F.get(table, at["state"] * (1 << n) + corner)
        return F.struct(F.shiftright(step, n).alias("state"),
                        (at["index"] * (1 << n) + step.bitwiseAND((1 << n) - 1)).alias("index"))

    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), zero, descend)["index"]


def scaled(value: Column, low: Column, high: Column, bits: int = BITS) -> Column:
    """Quantise a number between two bounds; null falls into the first cell."""
    cells = 1 << bits
    share = (value - low) / F.greatest(high - low, F.lit(1))
    return F.coalesce(F.least(F.floor(share * cells), F.lit(cells - 1)), F.lit(0)).cast("int")


def name_cuts(rows: DataFrame, column: str, bits: int = BITS) -> list[str]:
    """Names that split all distinct names of a column, in name order, into at most
    ``2 ** bits`` even ranges: the first name of each.  Only these reach the driver."""
    names = sequential_ids(rows.select(F.col(column).alias("name")).dropna().distinct(), [F.col("name")], "_at", start=0)
    cell = F.floor(F.col("_at") * (1 << bits) / F.greatest(F.lit(1 << bits), F.lit(names.count())))
    first = names.groupBy(cell).agg(F.min("name").alias("name"))
    return sorted((r.name for r in first.collect()), key=str.encode)


def named(value: Column, cuts: Sequence[str], bits: int = BITS) -> Column:
    """Quantise a name by its place among ``name_cuts``, so that names in one cell
    are neighbours in name order; null falls into the first cell."""
    if not cuts:
        return F.lit(0)
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value)) - 1
    return F.when(value.isNull(), 0).otherwise(F.floor(place * (1 << bits) / F.lit(len(cuts)))).cast("int")


def _written(rows: DataFrame, name: str, *by: str) -> str:
    path = work_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").partitionBy(*by).parquet(path)
    return path


def curve_shards(rows: DataFrame, index: str, ties: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0 within the shard), in
    place of columns of these names.  Shards follow the curve and their row counts
    differ by one at most.

    Rows are sorted by ``index`` and then ``ties``, nulls first, and stored once; a
    row's place follows from its file and its place there.  Rows equal in all these
    columns may take each other's places.  An empty table gives no shards."""
    order = [F.col(index), *map(F.col, ties)]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = _written(rows.drop("shard", "slot").repartitionByRange(parts, *order).sortWithinPartitions(*order), "curve-rows")
    stored = rows.sparkSession.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_first"))
    in_order = Window.orderBy("_first", "_file")
    starts = files.select("_file", (F.sum("_n").over(in_order) - F.col("_n")).alias("_start"),
                          F.sum("_n").over(Window.partitionBy()).alias("_total"))
    at = F.col("_start") + F.col("_row")
    shard = F.call_function("div", at * shards, F.col("_total"))
    first = F.call_function("div", F.col("shard") * F.col("_total") + (shards - 1), F.lit(shards))
    return (stored.join(F.broadcast(starts), "_file")  # one row for each file
            .withColumn("shard", shard.cast("int")).withColumn("slot", (at - first).cast("bigint"))
            .drop("_file", "_row", "_start", "_total"))


def write_shards(rows: DataFrame, index: str, ties: Sequence[str], shards: int) -> str:
    """Write whole rows as one folder ``shard=N`` for each shard, in slot order, and
    return the path.  Parquet's own minima and maxima then let a filter on any
    dimension of the curve skip the files that can't match."""
    placed = curve_shards(rows, index, ties, shards)
    return _written(placed.sortWithinPartitions("shard", "slot"), "curve-shards", "shard")
