"""Binary token files: fixed-width bit packing with block offsets.

Every id takes the fewest bits that hold any id of the vocabulary.  Ids are
packed in blocks of ``BLOCK``, each at a byte offset that the file lists, so a
reader finds any id by arithmetic and unpacks ranges with numpy, from bytes or
from a memory map.

A file holds, as little-endian numbers: the header (``HEADER``), the id of each
document, the count of token ids up to each document's end, the offset of each
block from the first, the blocks, and ``END``.  The files of a folder follow
each other by task and number; together they hold all documents in ascending
order of their ids."""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.llm.bin_slack import text_encoder
from loomkit.llm.workers import kept, stored, text_or_empty
from loomkit.session import bound_batches
from loomkit.session import work_path

#: Mark, bits per id, documents, token ids, task and number of the file.
HEADER = "<8s5Q"
MARK = b"TOKBITS1"
#: Spark's text writer, which stores the files on any file system, puts this after each.
END = "TOKENEND"
BLOCK = 4096
#: A file ends with the document that reaches so many ids.
FILE_IDS = 8 << 20
NO_ID = -1 << 63


def packed(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first, filled up to 8 bytes."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    data = np.packbits(bits.ravel(), bitorder="little").tobytes()
    return data + bytes(-len(data) % 8)


class FileBuilder:
    """Collects whole documents for one file."""

    def __init__(self, width: int):
        self.width, self.names, self.ends, self.blocks, self.rest = width, [], [], [], np.zeros(0, np.uint32)

    @property
    def size(self) -> int:
        return self.ends[-1] if self.ends else 0

    def add(self, name: int | None, ids: np.ndarray) -> None:
        self.ends.append(self.size + len(ids))
        self.names.append(NO_ID if name is None else name)
        self.rest = np.concatenate([self.rest, ids])
        full = len(self.rest) // BLOCK * BLOCK
        self.blocks += [packed(self.rest[at:at + BLOCK], self.width) for at in range(0, full, BLOCK)]
        self.rest = self.rest[full:]

    def content(self, task: int, number: int) -> bytes:
        blocks = self.blocks + ([packed(self.rest, self.width)] if len(self.rest) else [])
        offsets = np.cumsum([0, *map(len, blocks)])[:-1]
        return b"".join([struct.pack(HEADER, MARK, self.width, len(self.names), self.size, task, number),
                         np.array(self.names, "<i8").tobytes(), np.array(self.ends, "<i8").tobytes(),
                         offsets.astype("<i8").tobytes(), *blocks])


class TokenFile:
    """Random access to one file, given as bytes or a memory map."""

    def __init__(self, data):
        mark, self.width, documents, self.size, self.task, self.number = struct.unpack_from(HEADER, data)
        if mark != MARK or bytes(data[-len(END):]) != END.encode():
            raise ValueError("not a complete token file")
        blocks = -(-self.size // BLOCK)
        table = np.frombuffer(data, "<i8", 2 * documents + blocks, struct.calcsize(HEADER))
        self.names, self.ends, self.offsets = np.split(table, [documents, 2 * documents])
        first = struct.calcsize(HEADER) + table.nbytes
        # The 8 bytes from every place on; the last block is followed by END.
        self.words = np.ndarray(len(data) - first - 7, "<u8", data, first, (1,))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids from place ``start`` to ``stop``, exclusive."""
        block, nth = np.divmod(np.arange(start, stop), BLOCK)
        bit = nth * self.width
        found = self.words[self.offsets[block] + (bit >> 3)] >> (bit & 7).astype(np.uint64)
        return (found & np.uint64((1 << self.width) - 1)).astype("<u4")

    def document(self, nth: int) -> np.ndarray:
        return self.ids(self.ends[nth - 1] if nth else 0, self.ends[nth])


def write_files(docs: DataFrame, name: str, end_id: int, folder: str | None = None, doc_id: str = "doc_id",
                text: str = "text", file_ids: int = FILE_IDS) -> str:
    """Write the tokens of every document, each followed by ``end_id``, as token
    files of a new shared folder, and return its path.

    Null ids come first; rows that share an id follow by a hash of their text.
    A null or empty text has the end id only.  Other columns are ignored."""
    bound_batches(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("text_encoder", name, folder), lambda: text_encoder(name, folder))
        width = max(encoder.max_token_value, end_id).bit_length()
        task, number, file = TaskContext.get().partitionId(), 0, FileBuilder(width)

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file.content(task, number)], pa.binary())], ["content"])

        for batch in batches:
            for doc, string in zip(batch.column(0).to_pylist(), batch.column(1)):
                file.add(doc, np.append(encoder.encode_to_numpy(string.as_py(), allowed_special="all"), end_id))
                if file.size >= file_ids:
                    yield finished()
                    number, file = number + 1, FileBuilder(width)
        if file.names:
            yield finished()

    order = ["doc_id", "text_key"]
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"),
                       F.xxhash64(text).alias("text_key"))
    path = work_path(docs.sparkSession, "token-files")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(build, "content binary").select(F.col("content").cast("string"))
     .write.option("lineSep", END).option("maxRecordsPerFile", 1).text(path))
    return path


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files: doc_id, task and number
    of its file, ``file_start`` (ids before it in that file), n_tokens, and ids
    as little-endian unsigned 32-bit integers."""
    bound_batches(spark)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file, nth = TokenFile(content.as_buffer()), 0
                while nth < len(file.ends):
                    start = file.ends[nth - 1] if nth else 0
                    last = max(nth + 1, int(np.searchsorted(file.ends, start + (1 << 20))))
                    ends = file.ends[nth:last]
                    starts, ids = np.append(start, ends[:-1]), file.ids(start, ends[-1])
                    names, count = file.names[nth:last], last - nth
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names, pa.int64(), mask=names == NO_ID), pa.array([file.task] * count, pa.int64()),
                        pa.array([file.number] * count, pa.int64()), pa.array(starts, pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts - start, ends - start)], pa.binary()),
                    ], ["doc_id", "task", "number", "file_start", "n_tokens", "ids"])
                    nth = last

    return (spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
            .mapInArrow(unpack, "doc_id bigint, task bigint, number bigint, file_start bigint, n_tokens bigint, "
                                "ids binary"))


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before, to rows of ``read_files``.
    They are stored once; ``ids`` should have been dropped or digested."""
    rows = stored(documents, "token-index")
    files = rows.groupBy("task", "number").agg(F.sum("n_tokens").alias("n"))
    tasks = files.groupBy("task").agg(F.sum("n").alias("n"))

    def before(window) -> F.Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    firsts = (files.select("task", "number", before(Window.partitionBy("task").orderBy("number")).alias("in_task"))
              .join(tasks.select("task", before(Window.orderBy("task")).alias("in_all")), "task"))
    return (rows.join(firsts, ["task", "number"])
            .withColumn("start", F.col("in_all") + F.col("in_task") + F.col("file_start")).drop("in_all", "in_task"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
