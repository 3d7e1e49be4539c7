"""Best-fit packing of token sequences by minimum bin slack.

Every sequence of ``capacity`` tokens is filled by the fullest feasible
combination of the lengths still available.  A bitset holds all sums that the
lengths can reach (a shift and an OR per length), so the best combination is
its highest bit, and walking the stored bitsets back names the lengths.

Pieces of one length are interchangeable, so the search runs on the number of
pieces of each length (at most ``capacity`` counts, whatever the corpus size),
and a combination is applied as often as the counts allow: each application
uses up a length.  The pieces themselves are numbered within their length in
parallel and then look up their place in the plan."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.byte_bpe import WORDS, ByteBpe
from loomkit.llm.workers import kept, stored, text_or_empty, tokenizer_file
from loomkit.session import bound_batches

CAPACITY = 2048
PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, _task int, _nth bigint")


def best_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to
    ``capacity``, as {length: times}.  The longest available length is always
    in it, so that long pieces aren't left over for bins of their own."""
    lengths = sorted(counts, reverse=True)
    first = lengths[0]
    room = capacity - first
    full = (1 << (room + 1)) - 1
    usable = [n for n in lengths if n <= room]
    reach, steps = 1, []
    for n in usable:
        if reach >> room & 1:
            break
        left, times = min(counts[n] - (n == first), room // n), 1
        while left > 0:
            take = min(times, left)
            grown = (reach | reach << n * take) & full
            steps.append((n, take, reach))
            reach, left, times = grown, left - take, times * 2
    at = reach.bit_length() - 1
    found = {first: 1}
    for n, take, before in reversed(steps):
        if not before >> at & 1:
            found[n] = found.get(n, 0) + take
            at -= n * take
    return found


@dataclass
class PackingPlan:
    """Runs of pieces: those numbered ``first`` and up of one length lie in
    sequences ``sequence`` and up, ``times`` in each, from ``offset`` on."""

    keys: np.ndarray  # length << 44 | first
    sequence: np.ndarray
    offset: np.ndarray
    times: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << 44) | number
        run = np.searchsorted(self.keys, key, side="right") - 1
        nth = key - self.keys[run]
        return self.sequence[run] + nth // self.times[run], self.offset[run] + nth % self.times[run] * length


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Plan all sequences for ``counts`` pieces of each length."""
    counts = {int(n): int(c) for n, c in counts.items() if c}
    used = dict.fromkeys(counts, 0)
    runs, sequence = [], 0
    while counts:
        chosen = best_combination(counts, capacity)
        repeats = min(counts[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((n << 44 | used[n], sequence, offset, k))
            used[n] += k * repeats
            counts[n] -= k * repeats
            if not counts[n]:
                del counts[n]
            offset += n * k
        sequence += repeats
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return PackingPlan(*table.T.copy(), sequences=sequence)


def text_encoder(name: str, folder: str | None):
    """A fast encoder for a byte-level BPE vocabulary file; special strings in
    a text become their own ids, as the file asks for."""
    import tiktoken  # only encoding needs it

    codec = ByteBpe(tokenizer_file(name, folder))
    return tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=codec.ids, special_tokens=codec.special)


def token_pieces(docs: DataFrame, name: str, folder: str | None = None, capacity: int = CAPACITY,
                 end_id: int = 0, doc_id: str = "doc_id", text: str = "text",
                 labels: Sequence[str] = ()) -> DataFrame:
    """Tokens of every document followed by ``end_id``, cut into pieces of at
    most ``capacity`` ids: doc_id, piece, start, length, ids (little-endian
    unsigned 32-bit).  Only documents above the capacity are cut, and their
    first piece takes the remainder.  A null text is empty: one piece that
    holds the end id.  ``_task`` and ``_nth`` number the pieces of each length
    within the task that made them.  Each piece repeats the document's ``labels``,
    string columns."""
    bound_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("bin_slack", name, folder), lambda: text_encoder(name, folder))
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            named = [batch.column(2 + k).to_pylist() for k in range(len(labels))]
            for doc, string, *marks in zip(batch.column(0).to_pylist(), batch.column(1), *named):
                ids = np.append(encoder.encode_to_numpy(string.as_py(), allowed_special="all"), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    length = end - start
                    rows.append((doc, piece, start, length, ids[start:end].tobytes(), task, seen[length], *marks))
                    seen[length] += 1
            if rows:
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64(),
                         *[pa.string() for _ in labels])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids", "_task", "_nth", *labels])

    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"), *labels)
            .mapInArrow(cut, ", ".join([PIECES, *(f"{c} string" for c in labels)])))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry ``length``,
    ``_task`` and ``_nth`` (see ``token_pieces``); other columns pass through.

    Pieces are stored once, so that their numbers hold for the plan and for the
    placing.  Only the count of each length reaches the driver."""
    rows = stored(pieces, "packing-pieces")
    made = rows.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = made.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    counts = {r[0]: r[1] for r in rows.groupBy("length").count().collect()}
    plan = plan_bins(counts, capacity)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (rows.join(firsts, ["length", "_task"])
            .withColumn("_at", place("length", F.col("_first") + F.col("_nth")))
            .select(*[c for c in rows.columns if c not in ("_task", "_nth")], "_at.sequence_id", "_at.offset"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
