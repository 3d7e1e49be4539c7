"""Row changes expressed as projections over immutable frames.

A change never edits stored files: it returns the changed frame, which a
writer publishes as a new table version.  Loops over rows in procedural code
become one projection, because the rows are independent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def holds(predicate: Column) -> Column:
    """Three-valued predicate read as SQL ``WHERE`` reads it: NULL is false."""
    return F.coalesce(predicate, F.lit(False))


def update_where(df: DataFrame, predicate: Column,
                 assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set columns where ``predicate`` is true; false or NULL rows keep their
    values.  A value of ``None`` sets NULL of the column's type."""
    types = dict(df.dtypes)
    changed = {}
    for name, value in assignments.items():
        new = value if isinstance(value, Column) else F.lit(value)
        changed[name] = F.when(holds(predicate), new.cast(types[name])).otherwise(F.col(name))
    return df.withColumns(changed)


def delete_where(df: DataFrame, predicate: Column | None = None,
                 key: str | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Remove rows where ``predicate`` is true or whose ``key`` is listed in
    ``keys`` (a one-column frame; repeats and unknown values are harmless).
    Rows where the predicate is NULL stay."""
    out = df
    if predicate is not None:
        out = out.filter(~holds(predicate))
    if keys is not None and key is not None:
        listed = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
        out = out.join(listed, key, "left_anti")
    return out


def guarded_update(df: DataFrame, steps: list[tuple[Column, Mapping[str, object]]],
                   check) -> DataFrame:
    """Apply several updates as one all-or-nothing change.

    ``check`` receives the updated frame and returns a boolean scalar column
    (for example ``updated.filter(...).exists()``); the decision to commit
    is taken from the updated result.  When it is false every row keeps its
    old values, so the result never mixes applied and skipped steps.  The
    check is a scalar subquery, evaluated once and broadcast to all tasks."""
    touched = {name for _, a in steps for name in a}
    old = {f"_old_{c}": F.col(c) for c in touched}
    both = df.withColumns(old)
    for predicate, assignments in steps:
        both = update_where(both, predicate, assignments)
    commit = check(both.drop(*old.keys()))
    chosen = {c: F.when(commit, F.col(c)).otherwise(F.col(f"_old_{c}")) for c in touched}
    return both.withColumns(chosen).drop(*old.keys())


def fill_by_rules(target: Column, rules: list[tuple[Column, Column | object]]) -> Column:
    """Fill a NULL ``target`` with the value of the first matching rule; a
    non-null target and rows matching no rule stay as they are."""
    chain = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        chain = F.when(holds(cond), v) if chain is None else chain.when(holds(cond), v)
    return F.coalesce(target, chain) if chain is not None else target


def changed_values(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Every value that differs between two versions of a table, as the key,
    ``column_name``, ``old_value`` and ``new_value`` (as text).  NULL equals NULL
    only.  Rows are matched by ``key``, which must be unique; those of one version
    only are left out."""
    columns = [c for c in before.columns if c != key]
    pairs = (before.select(key, F.struct(*columns).alias("old"))
             .join(after.select(key, F.struct(*columns).alias("new")), key))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
                                F.col(f"new.{c}").cast("string").alias("new_value"),
                                F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")).alias("same")) for c in columns])
    return (pairs.select(key, F.explode(F.filter(values, lambda v: ~v["same"])).alias("v"))
            .select(key, "v.column_name", "v.old_value", "v.new_value"))
