"""Language identification by error-correcting output codes.

Every language has a codeword.  One binary classifier per bit, a log-odds model
over hashed n-grams of letters, tells languages with a 1 there from those with
a 0.  A text's bit margins are compared with all codewords; each bit's loss is
weighted by how far apart its two sides lie in training, and the codeword with
the smallest total loss wins.  A text whose two best codewords are nearly as
good is flagged as ambiguous."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.session import bound_batches

BUCKETS = 1 << 14
UNKNOWN = "und"
#: Below this lead of the best codeword over the next (0 to 1), a text is ambiguous.
AMBIGUOUS = 0.05
#: Bytes other than ASCII letters and parts of longer characters count as a space.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
SLICE = 1 << 20
UNIT = 1_000_000


def profile(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How often each hashed 2-gram and 3-gram of letters occurs in a text."""
    out = np.zeros(buckets, dtype=np.int64)
    for a in range(0, len(text), SLICE):  # neighbouring slices share two characters
        data = b" ".join(text[max(0, a - 2):a + SLICE].lower().encode("utf-8", "replace").translate(LETTERS).split())
        b = np.frombuffer(b" " + data + b" ", dtype=np.uint8).astype(np.uint32)
        pairs = b[:-1] | b[1:] << 8
        triples = pairs[:-1] | b[2:] << 16
        for grams, salt in ((pairs, 0x9E3779B1), (triples, 0x85EBCA77)):
            mixed = grams * np.uint32(salt)
            out += np.bincount((mixed >> 18) % buckets, minlength=buckets)
    return out


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.  Up to six languages get the
    exhaustive code, all splits into two sides; more get the random code with
    the largest smallest distance among fixed draws."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.array([(splits >> k & 1) * 2 - 1 for k in range(languages)]).reshape(languages, len(splits))
    bits, best, gap = int(np.ceil(10 * np.log2(languages))), None, -1
    random = np.random.default_rng(0)
    for _ in range(50):
        code = random.choice((-1, 1), (languages, bits))
        same = code @ code.T - 2 * bits * np.eye(languages, dtype=int)
        distance = bits - same.max()
        if distance > gap and (abs(code.sum(0)) < languages).all():
            best, gap = code, distance
    return best


@dataclass
class OutputCodeModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # bucket x bit: log odds of the bit
    trust: np.ndarray  # bit: weight of its loss

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of each language's codeword."""
        margins = counts @ self.weights / max(1, counts.sum()) / self.trust
        return np.log1p(np.exp(-4 * self.codes * margins)) @ (self.trust / self.trust.sum())

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the choice is ambiguous."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = self.losses(profile(text, len(self.weights)))
        share = np.exp(-loss * 8)
        share /= share.sum()
        first, second = np.argsort(-share, kind="stable")[:2]
        return self.languages[first], float(share[first]), bool(share[first] - share[second] < AMBIGUOUS)


def language_counts(labelled: DataFrame, text: str, lang: str, buckets: int = BUCKETS) -> DataFrame:
    """``lang``, ``bucket``, ``weight``: n-gram shares summed over documents.
    Each task adds its documents up before anything is shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for string, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = profile(string.as_py(), buckets)
                total = sums.setdefault(label, np.zeros(buckets, dtype=np.int64))
                total += counts * UNIT // max(1, counts.sum())
        for label, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(total[at], pa.int64())], ["lang", "bucket", "weight"])

    bound_batches(labelled.sparkSession)
    return (labelled.select(F.col(text), F.col(lang)).filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
            .mapInArrow(add, "lang string, bucket int, weight bigint")
            .groupBy("lang", "bucket").agg(F.sum("weight").alias("weight")))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", buckets: int = BUCKETS) -> OutputCodeModel:
    """Fit all bit classifiers from the labelled rows.  The driver receives at
    most one number per language and bucket."""
    found = language_counts(labelled, text, lang, buckets).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((len(languages), buckets))
    table[np.searchsorted(languages, found["lang"]), found["bucket"]] = found["weight"]
    shares = (table + 1) / (table + 1).sum(1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.log(np.maximum(codes * s, 0).T @ shares / np.maximum(codes * s, 0).sum(0)[:, None])
             for s in (1, -1)] if codes.size else [np.zeros((0, buckets))] * 2
    weights = (sides[0] - sides[1]).T
    trust = np.abs(shares @ weights).min(0) + 1e-9 if codes.size else np.zeros(0)
    return OutputCodeModel(languages, codes, weights, trust)


def identify(text: Column, model: OutputCodeModel) -> Column:
    """A struct of ``lang``, ``score`` and ``ambiguous``.  Texts that are null
    or have no letter, and all texts if nothing was learned, are ``und``."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [model.predict(t) if model.languages and t and any(map(str.isalpha, t)) else (UNKNOWN, 0.0, False)
                for t in texts]
        return pd.DataFrame(rows, columns=["lang", "score", "ambiguous"])

    return predict(text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
