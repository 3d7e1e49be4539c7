"""Jobs over stored documents against plain versions in Python."""

import glob
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from loomkit.llm import corpus_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_token_ids(spark, folder, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], corpus_jobs.BYTE_BPE))
    found = corpus_jobs.document_token_ids(spark, folder)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [") == 1  # encoded once
    want = set()
    for i, t in texts.items():
        ids = library.encode(t, add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        want.add((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                  hashlib.sha256(back.encode()).hexdigest()))
    assert {tuple(r) for r in found.collect()} == want


def test_equal_documents(spark, folder, texts):
    def lower(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text)

    groups = {}
    for i, t in texts.items():
        groups.setdefault(lower(t), []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r)[:5] for r in corpus_jobs.equal_documents(spark, folder).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == want


def test_strong_secrets(spark, folder, texts):
    assign = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)

    def spans(text):
        found = [("assign", m) for m in assign.finditer(text) if len(m[1]) >= 12]
        found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = ["assign", "access", "hex"]
        return sorted(((m.start(), kinds.index(k), m.end()) for k, m in found)), kinds

    for r in corpus_jobs.document_secrets(spark, folder).collect():
        found, kinds = spans(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == i for _, k, _ in found) for i in range(3))
        joined = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in found)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_line_quality_counts(spark, folder, texts):
    for r in corpus_jobs.document_line_quality(spark, folder).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 3000 else None
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.n_dup_lines == len(lines) - len(set(lines))
        if twice is not None:
            assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})


def test_shards(spark, folder, texts):
    rows = corpus_jobs.document_shards(spark, folder).collect()
    sizes = {i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == sizes
    shards = [sorted(r.slot for r in rows if r.shard == s) for s in range(corpus_jobs.SHARDS)]
    assert all(s == list(range(len(s))) for s in shards) and max(map(len, shards)) - min(map(len, shards)) <= 1


def test_filters_skip_shard_files(spark):
    """Made-up documents in 4 languages from 30 sources, some without either."""
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "repeat('word ', cast(pow(2, pmod(xxhash64(id, 1), 12)) as int)) as text",
        "element_at(array('de', 'en', 'es', 'fr', null), cast(pmod(xxhash64(id, 2), 5) + 1 as int)) as lang",
        "if(id % 50 = 0, null, concat('site', pmod(xxhash64(id, 3), 30))) as source", "'mine' as slot")
    path = corpus_jobs.write_document_shards(docs, 64)
    back = spark.read.parquet(path)
    assert back.select("doc_id", "text", "lang", "source").exceptAll(docs.drop("slot")).isEmpty() and back.count() == 6000
    files = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{path.removeprefix('file:')}/*/*.parquet")]

    def read(column, value):
        stats = [next(g.column(i).statistics for i in range(g.num_columns) if g.column(i).path_in_schema == column)
                 for g in files]
        return np.mean([s.has_min_max and s.min <= value <= s.max for s in stats])

    for column, values in {"lang": ["de", "en", "es", "fr"], "source": [f"site{i}" for i in range(30)],
                           "size": [5 * 2 ** i + 8 for i in range(12)], "doc_id": range(0, 6000, 500)}.items():
        assert np.mean([read(column, v) for v in values]) < 0.5, column
    assert spark.read.schema(back.schema).parquet(corpus_jobs.write_document_shards(docs.limit(0), 5)).count() == 0


@pytest.mark.parametrize("job, flag, least", [("document_languages", "lang", 0.95), ("document_quality", "quality", 0.9)])
def test_held_out_accuracy(spark, folder, job, flag, least):
    table = "documents" if flag == "lang" else "labels"
    known = {r.doc_id: r[flag] for r in spark.read.parquet(f"{folder}/{table}.parquet").collect() if r[flag] is not None}
    rows = [r for r in getattr(corpus_jobs, job)(spark, folder).collect() if r.held_out and r.doc_id in known]
    guess = "lang_pred" if flag == "lang" else "predicted"
    rows = [r for r in rows if r[guess] != "und"]
    assert len(rows) > 50 and np.mean([r[guess] == known[r.doc_id] for r in rows]) >= least
