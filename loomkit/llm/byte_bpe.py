"""Byte-level BPE encoding and decoding with a contiguous rank array.

A text is split into words by the tokenizer's pattern.  Each short word keeps
two lists side by side: the boundaries of its parts and the merge rank of every
pair of neighbouring parts.  The smallest rank is found by a scan, its inner
boundary is deleted and only the neighbouring ranks are looked up again.  Words
are short, so scanning a contiguous list beats a priority queue; a word longer
than ``LONG_WORD`` bytes takes a queue instead, which gives the same parts."""

from __future__ import annotations

import heapq
import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from loomkit.llm.workers import kept, tokenizer_file

#: The word pattern of byte-level BPE vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Between these characters every match of the pattern ends.
SAFE_CUT = r"\S(?= \S)"
NO_MERGE = 1 << 60
LONG_WORD = 256
#: Words kept in each of the two generations of the cache.
CACHED_WORDS = 350_000
SEGMENT = 1 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        import regex  # only encoding needs it

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.ranks = {(raw(a), raw(b)): r for r, (a, b) in enumerate(
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])}
        self.byte_ranks = {a + b: r for (a, b), r in self.ranks.items() if len(a) == len(b) == 1}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.words = regex.compile(WORDS)
        self.cut = regex.compile(SAFE_CUT)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def parts(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if len(word) > LONG_WORD:
            return self._long_parts(word)
        look = self.ranks.get
        bounds = list(range(len(word) + 1))
        of_bytes = self.byte_ranks.get
        ranks = [of_bytes(word[i:i + 2], NO_MERGE) for i in range(len(word) - 1)]
        while ranks:
            least = min(ranks)
            if least == NO_MERGE:
                break
            i = ranks.index(least)
            del bounds[i + 1], ranks[i]
            part = word[bounds[i]:bounds[i + 1]]
            if i < len(ranks):
                ranks[i] = look((part, word[bounds[i + 1]:bounds[i + 2]]), NO_MERGE)
            if i:
                ranks[i - 1] = look((word[bounds[i - 1]:bounds[i]], part), NO_MERGE)
        return [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _long_parts(self, word: bytes) -> list[int]:
        n = len(word)
        end = list(range(1, n + 1)) + [n]  # end of the part that starts at i; 0 once i is merged away
        before = list(range(-1, n))
        look = self.ranks.get
        queue = []

        def offer(a: int) -> None:
            b = end[a]
            if b < n and (r := look((word[a:b], word[b:end[b]]))) is not None:
                heapq.heappush(queue, (r, a, b, end[b]))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, a, b, c = heapq.heappop(queue)
            if end[a] != b or end[b] != c:
                continue
            end[a], end[b] = c, 0
            if c < n:
                before[c] = a
            offer(a)
            if a:
                offer(before[a])
        out, i = [], 0
        while i < n:
            out.append(self.ids[word[i:end[i]]])
            i = end[i]
        return out

    def _word(self, word: str) -> bytes:
        packed = self.older.get(word) or np.array(self.parts(word.encode("utf-8")), dtype="<u4").tobytes()
        if len(word) <= LONG_WORD:
            if len(self.cache) >= CACHED_WORDS:
                self.cache, self.older = {}, self.cache
            self.cache[word] = packed
        return packed

    def _segments(self, text: str) -> Iterator[str]:
        """Cut a long text where the pattern is sure to end a match, so that
        the words of one segment at a time are in memory."""
        start = 0
        while len(text) - start > SEGMENT:
            found = self.cut.search(text, start + SEGMENT)
            if not found:
                break
            yield text[start:found.end()]
            start = found.end()
        yield text[start:]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.  Special
        strings in the text become their own ids."""
        out = []
        for piece in self.specials.split(text) if self.specials else [text]:
            if piece in self.special:
                out.append(np.array([self.special[piece]], dtype="<u4").tobytes())
                continue
            for segment in self._segments(piece):
                known = self.cache.get  # words of an outgoing generation are found by _word
                out.append(b"".join([known(w) or self._word(w) for w in self.words.findall(segment)]))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        token = self.tokens
        return b"".join([token[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


def _codec(name: str, folder: str | None) -> ByteBpe:
    path = tokenizer_file(name, folder)
    return kept(("byte_bpe", path), lambda: ByteBpe(path))


def encode_text(text: Column, name: str, folder: str | None = None) -> Column:
    """Token ids of a text column as binary (4 bytes an id, little-endian).  A
    null or empty text has no ids, which is an empty value."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = _codec(name, folder)
        return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return encode(text)


def decode_ids(ids: Column, name: str, folder: str | None = None) -> Column:
    """The text that a column of ids (as ``encode_text`` gives them) stands
    for.  Null ids stand for the empty text."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        codec = _codec(name, folder)
        return pd.Series([codec.decode(p or b"") for p in packed], dtype=object)

    return decode(ids)


def round_trip(text: Column, name: str, folder: str | None = None) -> Column:
    """A struct of ``ids`` (see ``encode_text``) and ``decoded``, the text that
    they stand for, for checks of both that encode each text once."""

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(name, folder)
        ids = [codec.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)

    return both(text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
