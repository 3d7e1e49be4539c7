"""One-table storage of an entity with subtypes.

All subtypes live in one wide table with a discriminator column and
nullable subtype columns.  These operators stack subtype tables into that
form, read one subtype back, and split the table into a base table plus one
table per subtype."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_subtypes(tables: Mapping[str, DataFrame], shared: Sequence[str],
                   discriminator: str = "discriminator",
                   prefixed: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Stack subtype tables under a discriminator holding the type name.

    ``prefixed`` lists, per type, columns whose names clash with another
    type's column; they are stored as ``<type>_<column>`` so that the two
    meanings stay apart.  Columns a type lacks are NULL."""
    prefixed = prefixed or {}
    parts = []
    for type_name, df in tables.items():
        renames = {c: f"{_snake(type_name)}_{c}"
                   for c in prefixed.get(type_name, ())}
        part = df.withColumnsRenamed(renames) if renames else df
        parts.append(part.withColumn(discriminator, F.lit(type_name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i:
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def select_subtype(df: DataFrame, subtype: str, own_columns: Mapping[str, Sequence[str]],
                   key_columns: Sequence[str], base_type: str,
                   discriminator: str = "discriminator") -> DataFrame:
    """Rows of one subtype with the columns it owns; columns owned by other
    subtypes are NULL.  The base type returns every row."""
    all_own = [c for cols in own_columns.values() for c in cols]
    all_own = list(dict.fromkeys(all_own))
    mine = set(own_columns.get(subtype, ()))
    rows = df if subtype == base_type else df.filter(F.col(discriminator) == F.lit(subtype))
    types = dict(df.dtypes)
    cols = [F.col(c) for c in key_columns]
    cols += [F.col(c) if c in mine else F.lit(None).cast(types[c]).alias(c) for c in all_own]
    return rows.select(*cols)


def split_subtypes(df: DataFrame, key: str, base_columns: Sequence[str],
                   own_columns: Mapping[str, Sequence[str]],
                   discriminator: str = "discriminator") -> dict[str, DataFrame]:
    """A base table with the shared columns of every row, and one table per
    subtype with the key and that subtype's own columns."""
    tables = {"base": df.select(key, *[c for c in base_columns if c != key])}
    for type_name, cols in own_columns.items():
        tables[type_name] = (df.filter(F.col(discriminator) == F.lit(type_name))
                             .select(key, *cols))
    return tables


def rejoin_subtypes(tables: Mapping[str, DataFrame], key: str,
                    merged_columns: Sequence[str]) -> DataFrame:
    """Rejoin a base table to its subtype tables by left joins on the key.

    A column present in several subtype tables is taken from whichever
    matches (a row belongs to at most one subtype)."""
    base = tables["base"]
    out = base
    subtype_names = [n for n in tables if n != "base"]
    for name in subtype_names:
        t = tables[name]
        out = out.join(t.select(key, *[F.col(c).alias(f"_{name}_{c}") for c in t.columns if c != key]),
                       key, "left")
    merged = {}
    for col in merged_columns:
        sources = [F.col(f"_{n}_{col}") for n in subtype_names if col in tables[n].columns]
        merged[col] = F.coalesce(*sources) if len(sources) > 1 else sources[0]
    out = out.withColumns(merged)
    drop = [c for c in out.columns if c.startswith("_") and any(c.startswith(f"_{n}_") for n in subtype_names)]
    return out.drop(*drop)
