"""Parsing of delimited text lines with a declared schema, keeping every
line that fails together with the reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a
# fraction alone.  Words such as NaN or Infinity are not numbers here.
DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"
# Characters trimmed from a line and from each field: space, tab and CR.
TRIM_CHARS = "[ \\t\\r]"


def trim_chars(text: Column) -> Column:
    return F.regexp_replace(text, f"^{TRIM_CHARS}+|{TRIM_CHARS}+$", "")


def parse_lines(df: DataFrame, line_col: str, numeric: Sequence[str], text: Sequence[str],
                sep: str = ",") -> DataFrame:
    """Split each line into trimmed fields and add one column per declared
    field (numeric fields as doubles, NULL when not a decimal number), plus
    ``blank`` (nothing left after trimming), ``n_fields`` and ``reason``:
    NULL for a usable line, else 'field_count', 'bad_number' or
    'empty_class' (the first that applies).  Blank lines have no reason."""
    names = list(numeric) + list(text)
    fields = F.transform(F.split(F.col(line_col), sep, -1), trim_chars)
    blank = trim_chars(F.col(line_col)) == F.lit("")
    out = df.withColumn("_f", fields).withColumn("blank", blank).withColumn("n_fields", F.size("_f"))
    cols = {}
    for i, name in enumerate(names):
        raw = F.get(F.col("_f"), i)
        if name in numeric:
            cols[name] = F.when(raw.rlike(DECIMAL), raw.cast("double"))
        else:
            cols[name] = raw
    out = out.withColumns(cols)
    bad_number = F.exists(F.slice(F.col("_f"), 1, len(numeric)),
                          lambda v: ~F.coalesce(v.rlike(DECIMAL), F.lit(False)))
    last_text = F.get(F.col("_f"), len(names) - 1)
    reason = (F.when(F.col("blank"), F.lit(None).cast("string"))
              .when(F.col("n_fields") != len(names), F.lit("field_count"))
              .when(bad_number, F.lit("bad_number"))
              .when(last_text == F.lit(""), F.lit("empty_class")))
    return out.withColumn("reason", reason).drop("_f")
