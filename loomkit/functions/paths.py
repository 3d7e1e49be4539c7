"""Text hierarchy paths such as ``/3/1/`` or ``/2.1/``.

A parsed path is an ``array<array<bigint>>``: one inner array per level, one
number per dot-separated part of the label.  ``/`` is the empty array.
Spark orders such arrays element by element, shorter prefix first, which is
exactly depth-first order with siblings in label order, and the type works as
an equi-join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL = "-?[0-9]+(\\.-?[0-9]+)*"
PATH_PATTERN = f"^/({LABEL}/)*\\z"


def is_valid_path(path: Column) -> Column:
    return F.coalesce(path.rlike(PATH_PATTERN), F.lit(False))


def parse_path(path: Column) -> Column:
    """Levels of a valid text path; NULL for text that is not a path, labels
    beyond 64 bits included."""
    levels = F.filter(F.split(path, "/", -1), lambda s: s != F.lit(""))
    parsed = F.transform(levels, lambda lbl: F.transform(
        F.split(lbl, "\\.", -1), lambda n: n.try_cast("bigint")))
    # As the element of an array the result is parsed once and then tested.
    whole = F.transform(F.array(parsed), lambda p: F.when(~F.exists(p, lambda lbl: F.exists(lbl, lambda n: n.isNull())), p))
    return F.when(is_valid_path(path), F.get(whole, 0))


def path_text(levels: Column) -> Column:
    """Canonical text of parsed levels: ``/`` for the root."""
    body = F.array_join(F.transform(levels, lambda lv: F.array_join(lv, ".")), "/")
    return F.when(F.size(levels) == 0, F.lit("/")).otherwise(F.concat(F.lit("/"), body, F.lit("/")))


def level(levels: Column) -> Column:
    return F.size(levels)


def parent_text(path: Column) -> Column:
    """The path without its last label, in the input's own text form; NULL
    for the root."""
    return F.when(path != F.lit("/"), F.regexp_replace(path, "[^/]+/$", ""))


def ancestor_levels(levels: Column, n: int) -> Column:
    """Levels of the n-th ancestor; NULL above the root."""
    size = F.size(levels)
    return F.when(size >= n, F.slice(levels, 1, F.greatest(size - n, F.lit(0))))


def prefixes(levels: Column) -> Column:
    """Every prefix of the levels, root first, with its distance from the
    full path: ``array<struct<prefix, distance>>``."""
    size = F.size(levels)
    return F.transform(F.sequence(F.lit(0), size), lambda k: F.struct(
        F.slice(levels, 1, k).alias("prefix"), (size - k).alias("distance")))


def text_prefixes(path: Column) -> Column:
    """Every prefix of a canonical text path, root first."""
    return F.transform(F.sequence(F.lit(1), F.size(F.split(path, "/")) - 1), lambda k: F.concat(
        F.call_function("substring_index", path, F.lit("/"), k), F.lit("/")))
