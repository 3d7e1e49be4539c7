"""Document quality by a regularised quadratic discriminant.

Each class of labelled documents gets a mean and a covariance over transformed
text statistics.  Covariances are shrunk towards a multiple of the identity, so
that they can be inverted however few rows a class has, and their Cholesky
factors are kept with the model.  A score is the difference of the two classes'
log densities, taken from Mahalanobis distances by triangular solves."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINKAGE = 0.05
STATISTICS = ("words", "word length", "distinct words", "repeated neighbours", "repeated pairs", "capitals",
              "symbols", "exclamations", "digits", "sentence marks", "line length", "repeated lines", "separators")
MARKS = {"symbols": b"#*$%&<>|", "exclamations": b"!", "digits": b"0123456789", "sentence marks": b".,;:?"}


def statistics(text: str) -> list[float]:
    """Transformed statistics of one text, in the order of ``STATISTICS``.
    Shares enter as log(share + 0.01) and counts as log(count + 1)."""
    words, size = text.split(), max(1, len(text))
    n = max(1, len(words))
    lines = [x for x in text.split("\n") if x.strip()]
    data = text.encode("utf-8", "replace")

    def share(count: float, of: float) -> float:
        return float(np.log(count / of + 0.01))

    pairs = list(zip(words, words[1:]))
    return [
        float(np.log1p(len(words))), float(np.log1p(sum(map(len, words)) / n)),
        float(np.log(len(set(words)) + 1) / np.log(n + 1)), share(sum(a == b for a, b in pairs), n),
        share(len(pairs) - len(set(pairs)), n), share(sum(map(str.isupper, words)), n),
        *(share(len(data) - len(data.translate(None, marks)), size) for marks in MARKS.values()),
        float(np.log1p(size / max(1, len(lines)))), share(len(lines) - len(set(lines)), max(1, len(lines))),
        share(words.count("|"), n)]


def document_statistics(text: Column) -> Column:
    """``statistics`` of a text column; null counts as empty."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t or "") for t in texts], dtype=object)

    return measure(text)


@dataclass
class QuadraticDiscriminant:
    """Per class: mean, lower Cholesky factor and log prior minus half the log
    determinant.  ``constant`` is the score where a class has no rows."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]
    constant: float | None = None

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability-like scores of class 1 for a matrix of statistics."""
        if self.constant is not None:
            return np.full(len(rows), self.constant)
        density = [offset - 0.5 * (np.linalg.solve(factor, (rows - mean).T) ** 2).sum(0)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -500, 500)))


def class_moments(labelled: DataFrame, features: str, label: str) -> dict[int, np.ndarray]:
    """For each label, the sum over rows of the outer product of (1, features)
    with itself.  Tasks add up their rows first; the driver receives one number
    per label and entry."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for k, rows in frame.groupby("label")["features"]:
                x = np.column_stack([np.ones(len(rows)), np.stack(list(rows))])
                sums[k] = sums.get(k, 0) + x.T @ x
        for k, total in sums.items():
            yield pd.DataFrame({"label": int(k), "entry": np.arange(total.size), "value": total.ravel()})

    found = (labelled.select(F.col(features).alias("features"), F.col(label).cast("int").alias("label"))
             .filter("label is not null").mapInPandas(add, "label int, entry int, value double")
             .groupBy("label", "entry").agg(F.sum("value").alias("value")).toPandas())
    side = len(STATISTICS) + 1
    return {int(k): rows.sort_values("entry")["value"].to_numpy().reshape(side, side)
            for k, rows in found.groupby("label")}


def fit(labelled: DataFrame, features: str = "features", label: str = "label",
        shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit classes 0 and 1.  With rows of one class only, every score is that
    class; with none, every score is 0.5."""
    moments = class_moments(labelled, features, label)
    if not {0, 1} <= moments.keys():
        return QuadraticDiscriminant([], [], [], constant=float(next(iter(moments), 0.5)))
    total = moments[0] + moments[1]
    spread = np.diag(total)[1:] / total[0, 0] - (total[0, 1:] / total[0, 0]) ** 2
    scale = np.sqrt(np.maximum(spread, 1e-9))
    model = QuadraticDiscriminant([], [], [])
    for k in (0, 1):
        n = moments[k][0, 0]
        mean = moments[k][0, 1:] / n
        cov = (moments[k][1:, 1:] / n - np.outer(mean, mean)) / np.outer(scale, scale)
        target = max(np.trace(cov) / len(cov), 1e-3) * np.eye(len(cov))
        factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * target)
        model.means.append(mean)
        model.factors.append(scale[:, None] * factor)
        model.offsets.append(float(np.log(n / total[0, 0]) - np.log(np.diag(factor)).sum()))
    return model


def quality_score(features: Column, model: QuadraticDiscriminant) -> Column:
    """Score from 0 to 1 of a column of statistics; higher is likelier class 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(list(rows))) if len(rows) else [], dtype="float64")

    return score(features)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
