import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StopWordsRemover

from loomkit.plans import listings


def read(folder):
    return pq.read_table(os.path.join(folder, "car_listings.parquet")).to_pylist()


@pytest.mark.parametrize("common", [1000, 3])
def test_keywords_equal_brute_force(spark, sf_tiny, monkeypatch, common):
    monkeypatch.setattr(listings, "COMMON", common)  # 3: many words count as common
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    assert len(stop) == 181
    words = {r.listing_id: Counter(t for t in r.tokens if t and t not in stop)
             for r in listings.description_tokenize(spark, sf_tiny).collect() if r.tokens is not None}
    df = Counter(w for c in words.values() for w in c)
    want = {}
    for i, counts in words.items():
        best = sorted(((-n * math.log((len(words) + 1) / (df[w] + 1)), w) for w, n in counts.items()),
                      key=lambda p: (round(p[0], 9), p[1]))[:5]
        want |= {(i, k): (w, counts[w], round(-x, 9)) for k, (x, w) in enumerate(best, 1)}
    found = listings.listing_keywords(spark, sf_tiny).collect()
    assert {(r.listing_id, r["rank"]): (r.word, r.n_occurrences, round(r.weight, 9)) for r in found} == want


def test_no_common_word_fills_a_shuffle(spark, sf_tiny):
    """The join by word only carries words of at most one in COMMON listings."""
    plan = listings.listing_keywords(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan


def test_own_stop_words(spark, sf_tiny):
    first = listings.listing_keywords(spark, sf_tiny, stop_words=[]).first()
    rest = listings.listing_keywords(spark, sf_tiny, stop_words=[first.word.upper()])
    assert first.word not in {r.word for r in rest.collect()}


def test_default_formula(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [r for r in read(folder) if None not in (r["origin"], r["rating"], r["price"], r["preference"])]
    origins = [o for o, _ in sorted(Counter(r["origin"] for r in rows).items(), key=lambda p: (-p[1], p[0]))]
    labels = [p for p, _ in sorted(Counter(r["preference"] for r in rows).items(), key=lambda p: (-p[1], p[0]))]
    want = {r["listing_id"]: (labels.index(r["preference"]), [
        *(float(r["origin"] == o) for o in origins[:-1]), r["rating"], r["price"], r["rating"] * r["price"]]) for r in rows}
    found = listings.listing_features_by_formula(spark, folder).collect()
    assert {r.listing_id: (r.label, r.features) for r in found} == want


def test_formulas_of_the_caller(spark, sf_tiny):
    same = listings.listing_features_by_formula(spark, sf_tiny, "origin ~ model + rating + price + price:rating")
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, listings.listing_formula_features(spark, sf_tiny).collect()))
    # A column that no term uses may be NULL.
    rows = read(sf_tiny)
    for formula, used, size in [("price ~ rating", ["price", "rating"], 1), ("price ~ . - origin - model - preference", ["price", "rating"], 1),
                                ("rating ~ price + price", ["price", "rating"], 1)]:
        found = listings.listing_features_by_formula(spark, sf_tiny, formula).collect()
        assert {r.listing_id for r in found} == {r["listing_id"] for r in rows if all(r[c] is not None for c in used)}
        assert {len(r.features) for r in found} == {size}
