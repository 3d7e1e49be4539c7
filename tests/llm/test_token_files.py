import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.llm import token_files

BYTE_BPE = "byte_bpe_50k.json"


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_any_range_comes_back(width):
    random, file, all_ids = np.random.default_rng(width), token_files.FileBuilder(width), []
    for name in [5, None, 7, 8]:
        all_ids.append(random.integers(0, 1 << width, int(random.integers(1, 9000)), dtype=np.uint32))
        file.add(name, all_ids[-1])
    data = file.content(3, 4) + token_files.END.encode()
    read, whole = token_files.TokenFile(data), np.concatenate(all_ids)
    assert (read.task, read.number, read.size) == (3, 4, len(whole))
    assert len(data) < len(whole) * width / 8 + 200
    for start, stop in [(0, len(whole)), (4090, 4100), (len(whole) - 1, len(whole)), (5, 5)]:
        assert read.ids(start, stop).tolist() == whole[start:stop].tolist()
    assert all(read.document(i).tolist() == ids.tolist() for i, ids in enumerate(all_ids))
    with pytest.raises(ValueError):
        token_files.TokenFile(data[:-1])


def test_files_hold_the_library_s_ids_in_order(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    texts = [None, "", "one two  three", "é中😀", "<|endoftext|> x", "word " * 3000, "same", "same"]
    ids = [None, *range(10, 16), 15]
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id bigint, text string, task int")
    path = token_files.write_files(docs.repartition(3), BYTE_BPE, end_id=2, file_ids=100)
    found = token_files.with_starts(token_files.read_files(spark, path).withColumn("crc", F.crc32("ids")).drop("ids"))
    start = 0
    for r, text in zip(found.orderBy("start").collect(), texts, strict=True):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.crc) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    assert [r.doc_id for r in found.orderBy("start").collect()] == ids
    empty = token_files.write_files(docs.limit(0), BYTE_BPE, end_id=2)
    assert token_files.with_starts(token_files.read_files(spark, empty).drop("ids")).count() == 0
