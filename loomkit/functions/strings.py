"""String helpers with the semantics of the stored-procedure and web code
they replace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_pad(login: Column, width: int = 8, left_pad: str = "-",
             right_pad: str = "=") -> dict[str, Column]:
    """Space-only trims (tabs stay) and fixed-width pads that cut longer
    text to ``width`` characters."""
    trimmed = F.trim(login)
    return {
        "trim": trimmed,
        "ltrim": F.ltrim(login),
        "rtrim": F.rtrim(login),
        "lpad": F.lpad(trimmed, width, left_pad),
        "rpad": F.rpad(trimmed, width, right_pad),
    }


def join_skipping_nulls(parts: Sequence[Column], sep: str = " ") -> Column:
    """Join parts with ``sep``, leaving NULL parts out; all NULL gives ''."""
    return F.concat_ws(sep, *parts)


def join_strict(parts: Sequence[Column], sep: str = " ") -> Column:
    """Join parts with ``sep``; NULL when any part is NULL (SQL ``+``)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p)
    return F.concat(*pieces)


def case_forms(text: Column) -> dict[str, Column]:
    """Lower, upper, word-capitalised (words start after a space only) and
    reversed forms of a string."""
    return {
        "lower": F.lower(text),
        "upper": F.upper(text),
        "initcap": F.initcap(text),
        "reversed": F.reverse(text),
    }


def normalized_key(text: Column) -> Column:
    """Comparison key of a case-insensitive, trailing-space-insensitive
    collation: trailing spaces removed, then Unicode lower case."""
    return F.lower(F.rtrim(text))


def count_matches(text: Column, pattern: str) -> Column:
    """Number of non-overlapping matches of a Java regex in ``text``."""
    return F.size(F.split(text, pattern, -1)) - F.lit(1)
