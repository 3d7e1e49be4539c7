"""Expressions over arrays that Spark has no function for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 512


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running_sums(numbers: Column) -> Column:
    """For an array of n longs, the n + 1 sums of its first 0, 1, ... n values.
    Sums grow within blocks, so that long arrays aren't copied at every step."""

    def grow(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def over(blocks: Column) -> Column:
        return let(grow(F.transform(blocks, total), F.lit(0).cast("bigint")), lambda starts: F.concat(
            F.flatten(F.transform(blocks, lambda b, i: F.slice(grow(b, F.get(starts, i)), F.lit(1), F.size(b)))),
            F.array(F.element_at(starts, -1))))

    return F.when(F.size(numbers) == 0, F.array(F.lit(0).cast("bigint"))).otherwise(let(
        F.transform(F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK)),
                    lambda at: F.slice(numbers, at, F.lit(BLOCK))), over))


def outside(text: Column, spans: Column) -> Column:
    """The parts of a text before, between and after spans: structs of start and
    end as longs, at least one, in any order, overlapping or not.  Spans that
    only touch have an empty part between them.  Parts are taken from blocks, so
    that a long text isn't read from its start for each."""
    zero = F.lit(0).cast("bigint")

    def edge(at: Column, step: int) -> Column:
        return F.struct(at.alias("at"), F.lit(step).cast("bigint").alias("step"))

    def cut(ends: Column) -> Column:  # where parts start and end, by turns
        def block(first: Column) -> Column:
            start = F.get(ends, first)
            last = F.least(first + F.lit(2 * BLOCK), F.size(ends)) - 1
            return let(F.substring(text, start + 1, F.get(ends, last) - start), lambda piece: F.transform(
                F.sequence(first, last, F.lit(2)),
                lambda i: F.substring(piece, F.get(ends, i) - start + 1, F.get(ends, i + 1) - F.get(ends, i))))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(ends) - 2, F.lit(2 * BLOCK)), block))

    def outer(edges: Column) -> Column:
        return let(running_sums(F.transform(edges, lambda e: e["step"])), lambda depth: F.transform(F.filter(
            edges, lambda e, i: (F.get(depth, i) == zero) | (F.get(depth, i + 1) == zero)), lambda e: e["at"].cast("int")))

    edges = F.sort_array(F.flatten(F.transform(spans, lambda s: F.array(edge(s["start"], 1), edge(s["end"], -1)))))
    return let(F.concat(F.array(F.lit(0)), let(edges, outer), F.array(F.length(text))), cut)
