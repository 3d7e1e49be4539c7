"""Token counts of whole documents, huge ones by overlapping chunks.

A document above ``CHUNK`` bytes is encoded in chunks that overlap.  Two
neighbouring encodings are spliced at a boundary that both have inside the
overlap and that is proven stable: no vocabulary piece holds the character
before it directly followed by the character after it, so no merge can ever
cross it, whatever stands further left or right.  If an overlap has no such
boundary, it is widened, up to the whole document."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from loomkit.llm.workers import kept, tokenizer_file

CHUNK = 32_768
OVERLAP = 512
#: Texts are handed to the library in groups of about this many characters.
GROUP = 1 << 20


class ChunkedCounter:
    """Counts tokens with a SentencePiece model."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.model.serialized_model_proto())
        # A model that rewrites its input could move boundaries; its texts are encoded whole.
        self.plain = not (spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces
                          or spec.trainer_spec.treat_whitespace_as_suffix)
        self.joined = {piece[i:i + 2] for k in range(self.model.get_piece_size())
                       if not self.model.is_byte(k) for piece in [self.model.id_to_piece(k)]
                       for i in range(len(piece) - 1)}
        self.chunk, self.overlap = chunk, overlap

    def _stable(self, data: bytes, at: int) -> bool:
        before = data[max(0, at - 4):at].decode("utf-8", "ignore")[-1:]
        after = data[at:at + 4].decode("utf-8", "ignore")[:1]
        return (before + after).replace(" ", "▁") not in self.joined

    def _starts(self, data: bytes, a: int, b: int) -> np.ndarray:
        """Byte offsets in the document at which the tokens of a chunk start."""
        pieces = self.model.encode(data[a:b].decode("utf-8"), return_type="proto").pieces
        return np.fromiter((p.begin for p in pieces), np.int64, len(pieces)) + a

    def _splice(self, data: bytes, left: np.ndarray, right: np.ndarray, a: int, b: int) -> int | None:
        """The last stable boundary strictly between a and b that both have."""
        both = np.intersect1d(left[(left > a) & (left < b)], right[(right > a) & (right < b)])
        return next((int(p) for p in both[::-1] if self._stable(data, int(p))), None)

    def count_long(self, data: bytes) -> int:
        def whole(at: int) -> int:  # the start of the character at this byte
            while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
                at -= 1
            return min(at, len(data))

        total, done = 0, 0  # tokens that start before byte ``done``, a stable boundary
        a, b = 0, whole(self.chunk)
        left = self._starts(data, a, b)
        while b < len(data):
            overlap, cut = self.overlap, None
            while cut is None and b < len(data):
                start = whole(max(done, b - overlap))
                end = whole(max(b + self.chunk, b + 2 * overlap))
                right = self._starts(data, start, end)
                cut = self._splice(data, left, right, start, b)
                if cut is None and start == done:  # no boundary at all: take both chunks as one
                    # From one character earlier, so that a space put before the text can't join what follows.
                    b, left, overlap = end, self._starts(data, whole(max(0, done - 1)), end), self.overlap
                else:
                    overlap *= 4
            if cut is not None:
                total += int(((left >= done) & (left < cut)).sum())
                done, b, left = cut, end, right
        return total + int((left >= done).sum())

    def counts(self, texts: list[str]) -> list[int]:
        out, group, size = [0] * len(texts), [], 0

        def flush() -> None:
            for i, ids in zip(group, self.model.encode([texts[i] for i in group], num_threads=1)):
                out[i] = len(ids)
            group.clear()

        for i, text in enumerate(texts):
            if self.plain and len(text) > self.chunk:
                out[i] = self.count_long(text.encode("utf-8"))
                continue
            group.append(i)
            size += len(text)
            if size >= GROUP:
                flush()
                size = 0
        flush()
        return out


def token_counts(text: Column, name: str, folder: str | None = None,
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Number of tokens of each text without begin or end tokens.  A null text
    counts as empty and has none."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        path = tokenizer_file(name, folder)
        counter = kept(("overlap_tokens", path, chunk, overlap), lambda: ChunkedCounter(path, chunk, overlap))
        return pd.Series(counter.counts([t or "" for t in texts]), dtype="int64")

    return count(text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
