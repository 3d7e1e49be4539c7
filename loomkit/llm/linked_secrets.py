"""Secrets in texts, with multipart credentials linked by an interval join.

Strong patterns are reported wherever they stand.  A weak candidate, a random
looking string that may be anything, is reported only if a complementary part,
an access identifier or an endpoint, lies within ``REACH`` characters in the
same scope (texts end a scope with a blank line).

The join runs inside each row: the complementary parts cut the text into gaps,
and a candidate only needs to be compared with the two ends of its gap.  Its
work grows with the text and nothing is shuffled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomkit.llm.arrays import let, outside, running_sums

#: Names that assign a secret, the assignment, and the value's characters.
ASSIGNED = r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
LONG_ASSIGNED = ASSIGNED.removesuffix("+)") + "{12,})"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
ENDPOINT = r"https?://[^\s\"'<>]+"
COMPLEMENT = rf"AKIA[A-Z0-9]{{14,}}|{ENDPOINT}"
#: 24 or more characters of base 64 with a digit and letters of both cases.
CANDIDATE = (r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])"
             r"[A-Za-z0-9+/]{24,}={0,2}(?![A-Za-z0-9+/=])")
REACH = 200
MASK = "[SECRET]"
KINDS = ("assign", "access", "hex", "linked")
NO_SPANS = "array<struct<start:bigint,rank:int,end:bigint>>"


def matches(text: Column, pattern: str, rank: int, long_enough: Column, keep=None) -> Column:
    """Spans of all matches, leftmost and without overlap, as an array of
    structs (start, rank, end) in code points.  ``keep`` tests a match's text;
    ``long_enough`` is a cheap test that skips texts without any."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def located(hits: Column) -> Column:
        between = F.transform(F.slice(gaps, F.lit(1), F.size(hits)), lambda g: F.length(g).cast("bigint"))
        steps = F.zip_with(between, hits, lambda gap, hit: gap + F.length(hit))
        spans = let(running_sums(steps), lambda ends: F.transform(hits, lambda hit, i: F.struct(
            (F.get(ends, i + 1) - F.length(hit)).alias("start"), F.lit(rank).alias("rank"),
            F.get(ends, i + 1).alias("end"), hit.alias("hit"))))
        kept = F.filter(spans, lambda s: keep(s["hit"])) if keep else spans
        return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"),
                                                    s["end"].alias("end")))

    return F.when(long_enough, let(found, located)).otherwise(F.array().cast(NO_SPANS))


def strong_spans(text: Column) -> Column:
    """Assigned values of 12 or more characters, access identifiers of 18 or
    more and hexadecimal runs of 16 or more."""
    return F.concat(
        matches(text, ASSIGNED, 0, text.rlike(ASSIGNED),
                lambda hit: F.length(F.regexp_extract(hit, ASSIGNED, 2)) >= 12),
        matches(text, ACCESS, 1, text.rlike(r"AKIA[A-Z0-9]{14}"), lambda hit: F.length(hit) >= 18),
        matches(text, HEX, 2, text.rlike(r"[0-9a-f]{16}")))


def linked_spans(text: Column) -> Column:
    """Weak candidates with a complementary part within reach in their scope."""

    def near(gaps: Column, parts: Column) -> Column:
        sizes = F.transform(gaps, lambda g, i: (F.length(g) + F.coalesce(F.length(F.get(parts, i)), F.lit(0)))
                            .cast("bigint"))

        def in_gap(gap: Column, i: Column, offset: Column) -> Column:
            def linked(s: Column) -> Column:
                before, after = s["start"], F.length(gap) - s["end"]
                return (((i > 0) & (before <= REACH)
                         & (F.instr(F.substring(gap, F.lit(1), before.cast("int")), "\n\n") == 0))
                        | ((i < F.size(parts)) & (after <= REACH)
                           & (F.instr(F.substring(gap, s["end"].cast("int") + 1, after.cast("int")), "\n\n") == 0)))

            return F.transform(F.filter(matches(gap, CANDIDATE, 3, gap.rlike(CANDIDATE)), linked), lambda s: F.struct(
                (s["start"] + offset).alias("start"), s["rank"].alias("rank"), (s["end"] + offset).alias("end")))

        return let(running_sums(sizes), lambda starts: F.flatten(
            F.transform(gaps, lambda gap, i: in_gap(gap, i, F.get(starts, i)))))

    both = text.rlike(COMPLEMENT) & text.rlike(CANDIDATE)
    return F.when(both, let(F.split(text, COMPLEMENT, -1), lambda gaps: let(
        F.regexp_extract_all(text, F.lit(COMPLEMENT), F.lit(0)), lambda parts: near(gaps, parts)))
    ).otherwise(F.array().cast(NO_SPANS))


def secret_spans(text: Column) -> Column:
    """All secrets of a text, sorted by start and kind, as structs of start,
    rank (the place in ``KINDS``) and end.  A null text has none."""
    def together(strong: Column) -> Column:
        added = F.filter(linked_spans(text), lambda s: ~F.exists(
            strong, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.sort_array(F.concat(strong, added))

    return F.when(text.isNull(), F.array().cast(NO_SPANS)).otherwise(let(strong_spans(text), together))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column) -> Column:
    """The text with the value of every secret replaced by ``MASK``.  A linked
    secret is masked wherever it occurs in the text.  Null stays null.

    All places are found in the text as it is, so that secrets which overlap are
    masked as one and no part of the longer stays."""
    def part(s: Column) -> Column:
        return F.substring(text, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))

    def place(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def value(s: Column) -> Column:  # the name that assigns it stays
        name = F.when(s["rank"] == 0, F.length(F.regexp_extract(part(s), ASSIGNED, 1))).otherwise(F.lit(0))
        return place(s["start"] + name.cast("bigint"), s["end"])

    def everywhere(secret: Column) -> Column:
        size = F.length(secret).cast("bigint")
        gaps = F.split(text, F.concat(F.lit(r"\Q"), secret, F.lit(r"\E")), -1)
        ends = running_sums(F.transform(gaps, lambda gap: F.length(gap).cast("bigint") + size))
        return F.transform(F.slice(ends, F.lit(2), F.size(gaps) - 1), lambda end: place(end - size, end))

    # A short value may itself be the name that assigns a long one.
    strong = F.concat(strong_spans(text), matches(text, LONG_ASSIGNED, 0, text.rlike(LONG_ASSIGNED)))
    linked = let(linked_spans(text), lambda spans: F.concat(
        F.transform(spans, lambda s: place(s["start"], s["end"])),
        F.flatten(F.transform(F.array_distinct(F.transform(spans, part)), everywhere))))
    return F.when(text.isNotNull(), let(F.concat(F.transform(strong, value), linked), lambda places: F.when(
        F.size(places) == 0, text).otherwise(F.array_join(outside(text, places), MASK))))
