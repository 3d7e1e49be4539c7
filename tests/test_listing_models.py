import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.plans import listings


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def brute_tf(tokens, n=4096):
    counts = {}
    for t in tokens:
        b = murmur3_32(t.encode("utf-8")) % n
        counts[b] = counts.get(b, 0) + 1.0
    idx = sorted(counts)
    return idx, [counts[i] for i in idx]


@pytest.fixture(scope="module")
def tokens(spark, sf_small):
    rows = listings.description_tokenize(spark, sf_small).collect()
    return {r.listing_id: r.tokens for r in rows}


def test_hashing_tf_matches_brute_force(spark, sf_small, tokens):
    rows = listings.description_hashing_tf(spark, sf_small).collect()
    assert len(rows) == sum(1 for t in tokens.values() if t is not None)
    for r in rows:
        idx, vals = brute_tf(tokens[r.listing_id])
        assert list(r.tf_indices) == idx
        assert list(r.tf_values) == vals


def test_tf_idf_matches_brute_force(spark, sf_small, tokens):
    docs = {k: brute_tf(v) for k, v in tokens.items() if v is not None}
    df = {}
    for idx, _ in docs.values():
        for b in idx:
            df[b] = df.get(b, 0) + 1
    n = len(docs)
    rows = listings.description_tf_idf(spark, sf_small).collect()
    assert len(rows) == n
    for r in rows:
        idx, vals = docs[r.listing_id]
        assert list(r.indices) == idx
        want = [v * math.log((n + 1) / (df[b] + 1)) for b, v in zip(idx, vals)]
        assert np.allclose(list(r.weights), want)


def test_formula_features_shape(spark, sf_small):
    out = listings.listing_formula_features(spark, sf_small)
    src = spark.read.parquet(f"{sf_small}/car_listings.parquet").na.drop(
        subset=["origin", "model", "rating", "price"])
    k = src.select("model").distinct().count()
    rows = out.collect()
    assert len(rows) == src.count()
    assert {len(r.features) for r in rows} == {k - 1 + 3}
    by_id = {r.listing_id: r for r in src.collect()}
    for r in rows[:200]:
        s = by_id[r.listing_id]
        assert r.features[-3:] == [float(s.rating), s.price, s.price * s.rating]
    top_origin = src.groupBy("origin").count().orderBy(F.desc("count"), "origin").first().origin
    assert {r.label for r in rows if by_id[r.listing_id].origin == top_origin} == {0.0}


def test_feature_vectors_standardised(spark, sf_small):
    rows = listings.listing_feature_vectors(spark, sf_small).collect()
    m = np.array([r.features for r in rows])
    assert np.allclose(m.mean(axis=0), 0.0, atol=1e-9)


def test_preference_classifier_counts(spark, sf_small):
    r = listings.listing_preference_classifier(spark, sf_small).first()
    src = spark.read.parquet(f"{sf_small}/car_listings.parquet").na.drop(
        subset=["origin", "model", "rating", "price"]).filter(F.col("preference").isin("yes", "no"))
    assert r.n_train + r.n_test == src.count()
    assert 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.majority_share <= 1.0


def test_word2vec_mean_of_saved_vectors(spark, sf_small, tokens):
    words = listings.description_words(spark, sf_small)
    saved = listings.fit_word_vectors(words).checkpoint(eager=True)
    docs = listings.mean_word_vectors(words, saved, 3).collect()
    vecs = {r.word: np.array(r.vector) for r in saved.collect()}
    all_words = {w for t in tokens.values() if t for w in t if w}
    assert set(vecs) == all_words
    assert len(docs) == sum(1 for t in tokens.values() if t is not None)
    for d in docs:
        ws = [t for t in tokens[d.listing_id] if t]
        want = np.mean([vecs[w] for w in ws], axis=0) if ws else np.zeros(3)
        assert len(d.doc_vector) == 3
        assert np.allclose(d.doc_vector, want, rtol=1e-6, atol=1e-9)


def test_synonyms_are_top_cosine(spark, sf_small):
    words = listings.description_words(spark, sf_small)
    vecs = {r.word: np.array(r.vector) for r in listings.fit_word_vectors(words).collect()}
    out = listings.nearest_words(spark.createDataFrame(
        [(w, v.tolist()) for w, v in vecs.items()], "word string, vector array<double>"),
        ["engine", "smooth", "engine", "no-such-word"], 3).collect()
    for q in ["engine", "smooth"]:
        got = sorted([r for r in out if r.query_word == q], key=lambda r: r.rank)
        qv = vecs[q]
        sims = sorted(((-(qv @ v) / (np.linalg.norm(qv) * np.linalg.norm(v)), w)
                       for w, v in vecs.items() if w != q))[:3]
        assert [r.word for r in got] == [w for _, w in sims]
        assert np.allclose([r.similarity for r in got], [-s for s, _ in sims])
    assert not [r for r in out if r.query_word == "no-such-word"]


def test_preference_classifier_beats_majority_at_scale(spark, data_root):
    r = listings.listing_preference_classifier(spark, f"{data_root}/sf0.1").first()
    assert r.n_test >= 1000
    assert r.accuracy >= 0.68 and r.accuracy > r.majority_share


def test_word_jobs_share_saved_vectors(spark, sf_small):
    docs = listings.description_word2vec(spark, sf_small)
    syn = listings.description_word_synonyms(spark, sf_small).collect()
    vecs = {r.word: np.array(r.vector) for r in listings.saved_word_vectors(spark, sf_small).collect()}
    for r in syn:
        q, w = vecs[r.query_word], vecs[r.word]
        assert abs(r.similarity - q @ w / (np.linalg.norm(q) * np.linalg.norm(w))) < 1e-6
    words = listings.description_words(spark, sf_small)
    again = listings.mean_word_vectors(words, listings.saved_word_vectors(spark, sf_small), 3)
    a = {r.listing_id: r.doc_vector for r in docs.collect()}
    b = {r.listing_id: r.doc_vector for r in again.collect()}
    assert a.keys() == b.keys() and all(np.allclose(a[k], b[k]) for k in a)


@pytest.mark.parametrize("common", [1, 4, 1000])  # no word, some words or all words are common
def test_mean_vectors_of_common_and_rare_words(spark, monkeypatch, common):
    monkeypatch.setattr(listings, "COMMON", common)
    words = spark.createDataFrame([(1, ["a", "a", "b"]), (2, ["a"]), (3, []), (4, ["a", "c"]), (5, ["a", "d"])],
                                  "listing_id long, words array<string>")
    vectors = spark.createDataFrame([("a", [3.0, 0.0]), ("b", [0.0, 6.0]), ("c", [1.0, 1.0])],
                                    "word string, vector array<double>")
    found = {r.listing_id: r.doc_vector for r in listings.mean_word_vectors(words, vectors, 2).collect()}
    assert found == {1: [2.0, 2.0], 2: [3.0, 0.0], 3: [0.0, 0.0], 4: [2.0, 0.5], 5: [3.0, 0.0]}


def test_vectors_that_are_not_centred_stay_sparse(spark):
    rows = [(("Europe", "Asia")[i % 2], f"model {i % 50}", i % 5, 100.0 * i) for i in range(200)]
    df = spark.createDataFrame(rows, "origin string, model string, rating int, price double")
    vectors = [r.scaled for r in listings.encoded_listing_features(df, centred=False).collect()]
    assert all(v.numNonzeros() <= 4 for v in vectors)
    assert sum(len(v.indices) for v in vectors) <= 4 * len(vectors)
