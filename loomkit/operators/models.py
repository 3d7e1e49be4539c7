"""Model training helpers: reproducible splits and classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_RESOLUTION = 1_000_000


def seeded_draw(seed: int, columns: Sequence[str | Column]) -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed`` and the given
    column values: equal rows always draw the same number, whatever the
    partitioning or row order."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(SPLIT_RESOLUTION)).cast("double") / F.lit(float(SPLIT_RESOLUTION))


def split_part(seed: int, columns: Sequence[str | Column], test_share: float,
               train: str = "train", test: str = "test") -> Column:
    """'test' for a ``test_share`` of rows by a seeded draw, else 'train'."""
    return F.when(seeded_draw(seed, columns) < F.lit(test_share), F.lit(test)).otherwise(F.lit(train))


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Accuracy and weighted precision, recall and F1 in one row.

    Weights are the true classes' shares.  A class never predicted has
    precision 0, and F1 is 0 where precision and recall are both 0.  Only the
    confusion counts (one row per label and prediction pair) are shuffled."""
    pairs = scored.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    actual = pairs.groupBy("y").agg(F.sum("n").alias("n_true"),
                                    F.sum(F.when(F.col("y") == F.col("p"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = pairs.groupBy(F.col("p").alias("y")).agg(F.sum("n").alias("n_pred"))
    per_class = actual.join(predicted, "y", "left")
    total = F.sum("n_true").over(Window.partitionBy())
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred").cast("double")), F.lit(0.0))
    rec = F.col("tp").cast("double") / F.col("n_true")
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    weighted = per_class.select(
        (F.col("n_true") / total).alias("w"), prec.alias("prec"), rec.alias("rec"), f1.alias("f1"),
        "tp", "n_true")
    return weighted.agg(
        (F.sum("tp") / F.sum("n_true")).alias("accuracy"),
        F.sum(F.col("w") * F.col("f1")).alias("weighted_f1"),
        F.sum(F.col("w") * F.col("prec")).alias("weighted_precision"),
        F.sum(F.col("w") * F.col("rec")).alias("weighted_recall"))


def side_by_side(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine one-row frames into one row.  Each further frame's columns are
    attached as scalar subqueries, so no join is planned."""
    out = first
    for other in others:
        out = out.withColumns({c: other.select(c).scalar() for c in other.columns})
    return out
