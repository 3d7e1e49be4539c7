"""Admission of submitted records in arrival order.

A record is admitted when it passes its own checks and no stored record or
*earlier admitted* record holds one of its keys.  Whether an earlier record
was admitted depends on the records before it, so a single ranking pass is
not enough: given (email, username) pairs (a,x), (a,y), (b,y) in that order,
the third is admitted because the second was not.

The decision runs in rounds of parallel greedy selection: in every round a
remaining candidate that comes first among the remaining candidates on each
of its keys is admitted, and every remaining candidate sharing a key with a
record admitted in this round is rejected.  The earliest remaining candidate
always wins, so each round admits at least one record, and the result
equals processing the records one at a time.  Each round is a few grouped
aggregates and joins; its state is checkpointed so lineage stays short."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.relational import left_join_sparse
from loomkit.session import checkpoint_dir, checkpointed


def admit_in_order(candidates: DataFrame, id_col: str, order_col: str, keys: Sequence[str],
                   stats: dict | None = None, outcomes: bool = False) -> DataFrame:
    """Ids of the admitted candidates; with ``outcomes``, the ids, arrivals and keys
    of all candidates and whether each is ``admitted``.

    ``candidates`` holds only records that passed their own checks and clash
    with no stored record; ``order_col`` is a unique, orderable arrival key
    and ``keys`` are normalised key columns (NULL matches nothing).  Each
    round first finds the earliest remaining arrival per key (a grouped
    minimum) and so the winners.  Only the others, mostly few, then look for
    winners that hold one of their keys."""
    checkpoint_dir(candidates.sparkSession)
    state = checkpointed(candidates.select(id_col, order_col, *keys))
    parts = []
    rounds = 0
    while not state.isEmpty():
        rounds += 1
        r = state
        for k in keys:
            first = (state.filter(F.col(k).isNotNull()).groupBy(k)
                     .agg(F.min(order_col).alias(f"_first_{k}")))
            r = r.join(first, k, "left")
        win = None
        for k in keys:
            cond = F.col(k).isNull() | (F.col(order_col) == F.col(f"_first_{k}"))
            win = cond if win is None else win & cond
        r = checkpointed(r.select(id_col, order_col, *keys, win.alias("admitted")))
        rest = r.filter(~F.col("admitted"))
        held = F.lit(False)
        for k in keys:
            taken = r.filter(F.col("admitted") & F.col(k).isNotNull()).select(k).distinct() \
                .withColumn(f"_held_{k}", F.lit(True))
            rest = rest.join(taken, k, "left")
            held = held | F.coalesce(F.col(f"_held_{k}"), F.lit(False))
        rest = checkpointed(rest.select(id_col, order_col, *keys, held.alias("_lost")))
        parts += [r.filter("admitted"), rest.filter("_lost").withColumn("_lost", F.lit(False))]
        state = rest.filter(~F.col("_lost")).drop("_lost")
    if stats is not None:
        stats["rounds"] = rounds
    decided = state.withColumn("admitted", F.lit(False))  # no candidate is left in it
    for part in parts:
        decided = decided.union(part)
    return decided if outcomes else decided.filter("admitted").select(id_col)


def earlier_holder(records: DataFrame, holders: DataFrame, order_col: str, key: str) -> DataFrame:
    """For each record, whether some holder with the same non-NULL ``key``
    comes strictly before it.  Holders are reduced to their earliest arrival
    per key (a partial aggregate) before the join; records without a key don't
    meet in one task."""
    first = holders.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(order_col).alias("_held_from"))
    flag = F.coalesce(F.col("_held_from") < F.col(order_col), F.lit(False))
    return left_join_sparse(records, first, key, order_col).withColumn(f"held_{key}", flag).drop("_held_from")
