import itertools
import re
import tracemalloc

import numpy as np
import pytest

from loomkit.llm import shingle_join


def components(texts, percent=80):
    """Brute force: the least id that links reach, for each text."""
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})
    least = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if least[i] != least[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = max(least[i], least[j]), min(least[i], least[j])
            least = [new if x == old else x for x in least]
    return least


def family(size, changes, seed, words=150):
    """Made-up copies of one text, each with so many words changed, some in common."""
    random = np.random.default_rng(seed)
    base = [f"w{k}" for k in random.integers(0, 5000, words)]
    texts = []
    for i in range(size):
        copy = list(base)
        for at in random.integers(0, words, changes):
            copy[at] = f"x{at}-{random.integers(0, 6)}" if at % 2 else f"y{i}-{at}"
        texts.append(" ".join(copy))
    return texts


@pytest.fixture
def written(monkeypatch):
    """Rows of every table that a join stores."""
    counts, real = {}, shingle_join.stored

    def counting(df, name):
        table = real(df, name)
        counts[name] = counts.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(shingle_join, "stored", counting)
    return counts


def groups(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_groups(rows).collect()}
    return [found[i] for i in range(len(texts))]


@pytest.mark.parametrize("changes", [3, 4])
def test_large_families_equal_brute_force(spark, monkeypatch, changes):
    texts = family(150, changes, changes) + family(60, changes, 9, words=40)
    want = components(texts)
    assert 2 < len(set(want)) < len(texts)
    assert groups(spark, texts) == want
    monkeypatch.setattr(shingle_join, "BLOCK", 20)  # several blocks in each family
    monkeypatch.setattr(shingle_join, "HOT_CLASS", 3)  # and shingles dealt out in parts
    monkeypatch.setattr(shingle_join, "FEW", 4)
    assert groups(spark, texts) == want


def test_rows_grow_with_the_family_not_its_square(spark, written):
    rows = []
    for size in (300, 1200):
        written.clear()
        groups(spark, family(size, 6, 1))
        rows.append(sum(written.values()))
    assert rows[1] < 8 * rows[0]


def test_repeats_are_counted_without_copies_of_all_shingles():
    tokens = np.random.default_rng(3).integers(0, 1 << 62, 200_000).astype(np.uint64)
    tokens[:3000] = tokens[3000]
    tokens[-2:] = 5
    values, counts = np.unique(tokens, return_counts=True)
    tracemalloc.start()
    found, count = shingle_join.repeated(tokens)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == values[counts > 1]).all() and (count == counts[counts > 1]).all()
    assert peak < tokens.nbytes
    assert [len(x) for x in shingle_join.repeated(np.zeros(0, np.uint64))] == [0, 0]
