"""The best partners of every vector by dot product, with ties broken by id.

A score is at most the product of both lengths.  So once some good scores of a
vector are known, only partners of a certain length can still be among its best.
Vectors are kept in blocks by that length and partners in blocks by their own, and
only blocks that can hold a better pair are compared.  Within a block, partners of
similar directions lie together in cells, and a vector is scored only with the cells
that point its way closely enough."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import bound_batches, checkpointed

BLOCK = 10_000
CELL = 64
WAITING = 1_000_000  # scores that a task holds before it keeps only the best of them
TINY = 1e-30
SLACK = 1e-4  # far above the rounding errors of 32-bit products, relative to both lengths


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products row by row as 32-bit floats.  Each is summed in the same order,
    so equal vectors have equal scores."""
    total = np.zeros(len(left))
    for a, b in zip(left.T.astype(float), right.T.astype(float)):
        total += a * b
    return total.astype(np.float32)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def by_direction(vectors: np.ndarray) -> np.ndarray:
    """An order in which every ``CELL`` consecutive vectors have similar directions."""
    units = vectors / np.maximum(lengths(vectors), TINY)[:, None]
    ordered, parts = [], [np.arange(len(vectors))]
    while parts:
        part = parts.pop()
        if len(part) <= CELL:
            ordered.append(part)
            continue
        centred = units[part] - units[part].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        half = -(-len(part) // (2 * CELL)) * CELL  # whole cells, so that only the last one is smaller
        order = np.argpartition(along, half)
        parts += [part[order[half:]], part[order[:half]]]
    return np.concatenate(ordered) if ordered else np.zeros(0, int)


def cell_bounds(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The most that each vector can score with any of each ``CELL`` consecutive others:
    the longest of them, turned towards the vector as far as the cell is wide."""
    starts = np.arange(0, len(others), CELL)
    size, other_size = lengths(vectors), lengths(others)
    units = others / np.maximum(other_size, TINY)[:, None]
    axes = np.add.reduceat(units, starts)
    axes /= np.maximum(lengths(axes), TINY)[:, None]
    width = np.minimum.reduceat((units * np.repeat(axes, CELL, axis=0)[:len(others)]).sum(axis=1), starts).clip(-1, 1)
    towards = ((vectors / np.maximum(size, TINY)[:, None]) @ axes.T).clip(-1, 1)
    turned = towards * width + np.sqrt((1 - towards ** 2) * (1 - width ** 2))
    return np.where(towards >= width, 1, turned) * np.maximum.reduceat(other_size, starts) * size[:, None]


def first_of_each(row: np.ndarray, score: np.ndarray, other: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores of every row, ties by the smallest ``other``."""
    order = np.lexsort((other, -score, row))
    ranked = row[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def best_pairs(vectors: np.ndarray, floors: np.ndarray, other_ids: np.ndarray, others: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best ``others`` for each vector, leaving out
    scores below its floor.  Only cells that can reach the floor are scored, and the
    floor rises with the scores found."""
    slack = SLACK * lengths(vectors) * lengths(others).max()
    least = (floors - slack).astype(np.float32)
    possible = (cell_bounds(vectors, others) + slack[:, None]).astype(np.float32).T
    best = np.full((len(vectors), k), -np.inf, np.float32)
    found, waiting = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))], 0

    def kept() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, column, score = (np.concatenate(part) for part in zip(*found))
        near = score >= least[row]
        row, column = row[near], column[near]
        score = exact_scores(vectors[row], others[column])
        first = first_of_each(row, score, other_ids[column], k)
        return row[first], column[first], score[first]

    for cell in np.argsort(-possible.max(axis=1)):
        near = np.flatnonzero(possible[cell] >= least)
        if not len(near):
            continue
        rough = vectors[near] @ others[cell * CELL:(cell + 1) * CELL].T
        hit = rough.max(axis=1) >= least[near]
        near, rough = near[hit], rough[hit]
        best[near] = np.partition(np.concatenate([best[near], rough], axis=1), -k, axis=1)[:, -k:]
        least[near] = np.maximum(least[near], best[near].min(axis=1) - 2 * slack[near])
        row, column = np.nonzero(rough >= least[near, None])
        found.append((near[row], column + cell * CELL, rough[row, column]))
        waiting += len(row)
        if waiting > WAITING:
            found, waiting = [kept()], 0
    return kept()


def best_of_block(ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray, other_ids: np.ndarray,
                  others: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best ``others`` for each of ``ids``, leaving out scores below its floor."""
    row, column, score = best_pairs(vectors, floors, other_ids, others, k)
    return pd.DataFrame({"id": ids[row], "other": other_ids[column], "score": score})


def _longest(others: DataFrame) -> np.ndarray:
    """The longest ``others``, up to a block of them: they have good scores with most vectors."""
    square = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    found = others.orderBy(square.desc(), "id").limit(BLOCK).select("features").toPandas()["features"]
    if found.empty:
        return np.zeros((0, 1), np.float32)
    vectors = np.stack(found).astype(np.float32)
    return vectors[by_direction(vectors)]


def _blocks(vectors: DataFrame, name: str, measure: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
            copies: int | None = None) -> DataFrame:
    """Blocks of vectors with similar bounds.  ``measure`` gives each vector's bound
    and floor.  Of equal vectors in a block, the first ``copies`` by id are kept."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["features"]).astype(np.float32)
                bound, floor = measure(rows)
                yield pd.DataFrame({"id": batch["id"], "vector": [r.tobytes() for r in rows], "bound": bound,
                                    "floor": floor})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.iloc[start:start + BLOCK].sort_values("id")
                if copies is not None:
                    rows = rows.groupby("vector").head(copies)
                    stacked = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(len(rows), -1)
                    rows = rows.iloc[by_direction(stacked)]
                yield pd.DataFrame({"low": [rows["bound"].min()], "high": [rows["bound"].max()],
                                    "ids": [rows["id"].to_numpy(np.int32).tobytes()],
                                    "vectors": [b"".join(rows["vector"])],
                                    "floors": [rows["floor"].to_numpy(float).tobytes()]})

    rows = vectors.select("id", "features").mapInPandas(measured, "id int, vector binary, bound double, floor double")
    blocks = rows.orderBy("bound", "id").mapInPandas(packed, "low double, high double, ids binary, vectors binary, floors binary")
    return checkpointed(blocks.select(F.monotonically_increasing_id().alias(name),
                                      *[F.col(c).alias(f"{name}_{c}") for c in blocks.columns]))


def _paired(blocks: DataFrame, name: str, partners: DataFrame, partner: str, bound: str,
            fits: Callable[[Column], Column]) -> DataFrame:
    """Every block once for each partner block that it has to be compared with."""
    bounds = partners.agg(F.collect_list(F.struct(partner, F.col(bound).alias("bound")))).scalar()
    pairs = blocks.withColumn("_partner", F.explode(bounds)).filter(fits(F.col("_partner.bound")))
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.withColumn(partner, F.col("_partner")[partner]).drop("_partner").repartition(tasks, "left", "right")


def top_scores(factors: DataFrame, others: DataFrame, k: int) -> DataFrame:
    """``id``, ``rank`` (from 1), ``other`` and ``score`` of the ``k`` best
    partners of every row of ``factors`` (id, features) among ``others``.

    A task compares one block with another and passes on up to ``k`` rows for each
    id, which are then merged.  The result is exact: the longest partners, from which the
    first good scores come, decide only how much can be left out."""
    bound_batches(factors.sparkSession)
    longest = _longest(others)

    def needed(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least length of a partner that can be among the best, and the least score."""
        size, floor = lengths(rows), np.full(len(rows), -np.inf)
        if len(longest) >= k:
            row, _, found = best_pairs(rows, floor, np.arange(len(longest)), longest, k)
            floor[row[k - 1::k]] = found[k - 1::k]  # each row has k scores, the best first
            floor -= SLACK * size * lengths(longest).max()
        return np.where(size > 0, floor / np.where(size > 0, size, 1), -np.inf), floor

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids, other_ids = np.frombuffer(pair.left_ids, np.int32), np.frombuffer(pair.right_ids, np.int32)
                a, b = (np.frombuffer(v, np.float32).reshape(len(i), -1)
                        for v, i in ((pair.left_vectors, ids), (pair.right_vectors, other_ids)))
                yield best_of_block(ids, a, np.frombuffer(pair.left_floors), other_ids, b, k)

    left = _blocks(factors, "left", needed)
    right = _blocks(others, "right", lambda rows: (lengths(rows), np.zeros(len(rows))), copies=k)
    lefts = _paired(left, "left", right, "right", "right_high", lambda b: b * (1 + SLACK) >= F.col("left_low"))
    rights = _paired(right, "right", left, "left", "left_low", lambda b: F.col("right_high") * (1 + SLACK) >= b)
    best = lefts.join(rights, ["left", "right"]).select(
        "left_ids", "left_vectors", "left_floors", "right_ids", "right_vectors").mapInPandas(
        score, "id int, other int, score float")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
