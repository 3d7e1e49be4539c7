"""Conversation repair at least cost, planned on a suffix-shared automaton.

A conversation is reduced to its signature, one letter per row for its role and
fault.  How a conversation is best mended from some row on depends only on the
letters that follow and on what the grammar expects there.  So signatures are
sorted from their ends: those with a common ending share the nodes of that
ending, and the least cost and the best edits to the end are found once per node
and state of the grammar.  Conversations with equal signatures are neighbours and
share the whole plan, however many there are.

A valid conversation is empty, or an optional system row followed by pairs of a
user's and an assistant's row."""

from __future__ import annotations

import os.path
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.workers import stored
from loomkit.session import bound_batches

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
#: Signature letters: the role's initial (o: any other), in upper case if the text is truncated, or this one.
MUST_GO = "x"
LEGAL = {"su", "ua", "au"}
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow each state: a role's initial and the state that it leads to.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
WANTED = ("user", "user", "assistant", "user")


class Edit(NamedTuple):
    """The first of the best edits to the end, their cost, and the rest.  Letters
    are K(eep), R(erole), D(elete) and I(nsert)."""

    cost: int
    letter: str = ""
    role: str | None = None
    rest: Edit | None = None


def node(best: list[Edit | None]) -> list[Edit]:
    """Complete a node: any state may also insert a row first.  Of edits of equal
    cost the one with the least letter stays; no two have the same letter."""
    for state in (USER, ASSISTANT, START, SYSTEM):
        rest = best[NEXT[state][WANTED[state][0]]]
        if rest and (best[state] is None or (rest.cost + INSERT, "I") < best[state][:2]):
            best[state] = Edit(rest.cost + INSERT, "I", WANTED[state], rest)
    return best


def before(letter: str, after: list[Edit]) -> list[Edit]:
    """The node of an ending that is longer by one letter."""
    best = []
    for state in range(4):
        options = [Edit(after[state].cost + DELETE, "D", None, after[state])]
        if letter != MUST_GO:
            extra, initial, wanted = TRUNCATED * letter.isupper(), letter.lower(), WANTED[state]
            if initial in NEXT[state]:
                rest = after[NEXT[state][initial]]
                options.append(Edit(rest.cost + extra, "K", None, rest))
            rest = after[NEXT[state][wanted[0]]]
            options.append(Edit(rest.cost + extra + REROLE, "R", wanted, rest))
        best.append(min(options, key=lambda e: e[:2]))
    return node(best)


class Endings:
    """The automaton's nodes along one signature.  Given signatures in the order
    of their reversed letters, every ending's node is made once."""

    def __init__(self):
        self.backward, self.nodes = "", [node([Edit(0), None, None, Edit(0)])]

    def best(self, signature: str) -> Edit:
        backward = signature[::-1]
        common = len(os.path.commonprefix([backward, self.backward]))
        del self.nodes[common + 1:]
        for letter in backward[common:]:
            self.nodes.append(before(letter, self.nodes[-1]))
        self.backward = backward
        return self.nodes[-1][START]


def edit_list(first: Edit) -> tuple[str, list[dict]]:
    """The letters of all edits, and the rows that they leave: the place of the
    row (null where inserted) and its new role (null where kept)."""
    letters, left, at, edit = [], [], 0, first
    while edit.letter:
        letters.append(edit.letter)
        if edit.letter != "D":
            left.append({"at": None if edit.letter == "I" else at, "role": edit.role})
        at += edit.letter != "I"
        edit = edit.rest
    return "".join(letters), left


def diagnosis(rows: list[dict]) -> tuple[int, int, int, int, int, str]:
    """Missing turns, blank, duplicate and truncated rows, illegal successions
    and the signature of a conversation's rows in order."""
    seen, faults, letters = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for r in rows:
        key = (r["role"], r["key"])
        fault = "blank" if r["last"] == "" else "duplicate" if key in seen else "" if r["last"] in ".!?" else "truncated"
        seen.add(key)
        initial = r["role"][:1] if r["role"][:1] in ("s", "u", "a") else "o"
        letters.append(MUST_GO if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if fault:
            faults[fault] += 1
    turns = {r["turn"] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a["role"][:1] + b["role"][:1] not in LEGAL for a, b in zip(rows, rows[1:]))
    return gaps, *faults.values(), illegal, "".join(letters)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def plans(rows: DataFrame) -> DataFrame:
    """Counts, cost, audit (the edits' letters) and rows left for each
    ``conv_id``, from the light columns that ``repaired`` makes."""

    def diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(diagnosis, batch.column(1).to_pylist()))) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in found[:5]), pa.array(found[5], pa.string())],
                ["conv_id", *COUNTS, "signature"])

    left = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, last, found = Endings(), None, None
        for batch in batches:
            out = []
            for signature in batch.column(batch.num_columns - 1).to_pylist():
                if signature != last:
                    best = endings.best(signature)
                    last, found = signature, (best.cost, *edit_list(best))
                out.append(found)
            costs, audits, rows_left = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(rows_left, left)],
                ["conv_id", *COUNTS, "cost", "audit", "left"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    counts = f"conv_id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)
    signed = stored(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
                    .mapInArrow(diagnose, f"{counts}, signature string"), "dialogue-signatures")
    order = [F.reverse("signature"), F.col("conv_id")]
    return signed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        plan, f"{counts}, cost bigint, audit string, left array<struct<at int, role string>>")


def repaired(rows: DataFrame, listed: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
             role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated,
    illegal (all of the rows as given), cost and audit of the cheapest edits, and
    ``turns``, the repaired rows as role and text.

    Rows follow by turn, nulls first; those of one turn by role and a hash of the
    text.  A null role or text counts as one space, a null ``conv_id`` as a
    conversation of its own.  ``listed`` may hold more ids: conversations without
    rows have zeros and no turns.  A conversation is handled whole, like a text."""
    bound_batches(rows.sparkSession)
    words = F.coalesce(F.col(text), F.lit(" "))
    place = [F.col(turn).cast("bigint").alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
             F.md5(words.cast("binary")).alias("key")]
    name = F.col(conv_id).alias("conv_id")
    ids = (rows if listed is None else listed).select(name)
    last = F.substring(F.rtrim(words, F.lit(BLANKS)), -1, 1)
    light = rows.select(name, F.struct(*place, last.alias("last")).alias("row"))
    found = plans(light.unionByName(ids.distinct(), allowMissingColumns=True))

    plan = found.select("conv_id", F.struct(*found.columns[1:]).alias("plan"))
    whole = rows.select(name, F.struct(*place, words.alias("text")).alias("row"))
    both = plan.unionByName(whole, allowMissingColumns=True).groupBy("conv_id").agg(
        F.first("plan", ignorenulls=True).alias("plan"), F.sort_array(F.collect_list("row")).alias("rows"))
    turns = F.transform("plan.left", lambda e: F.struct(
        F.coalesce(e["role"], F.get("rows", e["at"])["role"]).alias("role"),
        F.coalesce(F.get("rows", e["at"])["text"], F.lit("")).alias("text")))
    return both.select("conv_id", *(f"plan.{c}" for c in [*COUNTS, "cost", "audit"]), turns.alias("turns"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
