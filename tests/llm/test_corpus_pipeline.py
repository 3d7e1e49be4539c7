import glob
import os
import re
import time
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from loomkit.llm import byte_bpe, corpus_jobs, workers


def test_unlabelled_documents_stay(spark):
    texts = ["A plain sentence.", "Ein Satz.", "中文", "123 !", "", None]
    for label in (None, "und"):
        docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
        kept = corpus_pipeline.known_language(spark, docs, "")
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_sequences_hold_all_texts(spark):
    texts = ["A plain sentence.", "many words " * 3000, "中文 😀", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = corpus_pipeline.packed(spark, docs, "").orderBy("doc_id", "piece").collect()
    codec = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], corpus_jobs.BYTE_BPE))
    names = {i: part for part, i in codec.ids.items()}
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p.ids for p in pieces if p.doc_id == doc_id), "<u4")
        assert b"".join(names[i] for i in ids[:-1].tolist()).decode() == text and ids[-1] == 0
    assert all(p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length for p in pieces)


def test_missing_labels_are_filled(spark):
    words = {"one": "alpha beta gamma delta", "two": "ququ wuwu zuzu kuku"}
    rows = [(i, f"{w} {w}", k) for k, v in words.items() for i, w in enumerate(v.split())]
    rows += [(10, words["one"], None), (11, words["two"], "und"), (12, None, None), (13, "12 !", "one")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect() if r.doc_id > 9} == {10: "one", 11: "two"}
    assert {r.lang for r in corpus_pipeline.known_language(spark, docs, "", languages=["two"]).collect()} == {"two"}


def tables(spark):
    home = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return set(glob.glob(f"{home}/loomkit/*"))


def test_whole_pipeline(spark, data_root):
    """On small tables with nulls and repeated rows: packed texts are distinct,
    hold no secret, and only the result stays on disk."""
    before = tables(spark)
    folder = os.path.join(data_root, "odd")
    pieces = corpus_pipeline.run(spark, folder)
    assert len(tables(spark) - before) == 1
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    codec = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], corpus_jobs.BYTE_BPE))
    texts, room = {}, {}
    for p in pieces.orderBy("doc_id", "piece").collect():
        texts[p.doc_id] = texts.get(p.doc_id, b"") + p.ids
        room[p.sequence_id] = room.get(p.sequence_id, 0) + p.length
    texts = {i: codec.decode(ids[:-4]) for i, ids in texts.items()}
    assert max(room.values()) <= 2048 and 0.5 * len(docs) < len(texts) < len(docs)
    assert len({t.lower() for t in texts.values()}) == len(texts)
    assert not any(re.search(r"AKIA[A-Z0-9]{14}", t) for t in texts.values())
    assert all(t == docs[i] or "[SECRET]" in t for i, t in texts.items())
    assert all(re.search(r"[^\W\d_]", docs[i]) for i in texts)


def test_near_copies_leave_only_the_list_of_dropped_rows(spark):
    """Made-up texts: each second one differs from the one before in its last word."""
    texts = [" ".join(f"w{i // 2}-{k}" for k in range(60)) + f" end{i % 2}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    before = tables(spark)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    left = tables(spark) - before
    assert {r.doc_id for r in kept.collect()} == set(range(0, 40, 2))
    assert len(left) == 1 and "text" not in spark.read.parquet(*left).columns


def shuffle_files(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_stored_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(workers.SHUFFLE_CLEANUP)
    table = workers.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().repartition(3), "counts")
    until = time.monotonic() + 20  # they are removed in the background
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left and table.count() == 7
    assert spark.conf.get(workers.SHUFFLE_CLEANUP) == setting


def test_pipeline_without_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pieces_name_the_language_of_their_text(spark):
    """Made-up texts; one has the label of the other language."""
    one, two = "alpha beta gamma delta " * 9, "ququ wuwu zuzu kuku " * 9
    rows = [(i, one if i % 2 else two, "one" if i % 2 else "two") for i in range(40)] + [(40, one, "two")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    pieces = corpus_pipeline.packed(spark, corpus_pipeline.known_language(spark, docs, ""), "")
    assert {r.doc_id: r.lang for r in pieces.collect()} == {i: "one" if i % 2 or i == 40 else "two" for i in range(41)}
