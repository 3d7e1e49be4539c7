"""CSV lines of many files whose own header lines say what their fields mean."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.operators.delimited import DECIMAL

WHOLE = "^[+-]?[0-9]+\\z"


def fields(line: Column) -> Column:
    """Fields of a line without its last CR and the quotes around fields."""
    return F.transform(F.split(F.regexp_replace(line, "\\r\\z", ""), ",", -1),
                       lambda f: F.regexp_replace(f, '^"(.*)"\\z', "$1"))


def named_fields(lines: DataFrame, columns: Sequence[str], file: str = "source_file", number: str = "line_no",
                 line: str = "line") -> DataFrame:
    """Add the text of every column, found by its name in line 1 of the file, and
    ``kind``: 'empty', 'header', 'no_header' (line 1 does not name exactly these
    columns), 'field_count' or 'row'."""
    parsed = lines.withColumn("_f", fields(F.col(line)))
    names = F.array(*map(F.lit, columns))
    headers = parsed.filter(F.col(number) == 1).select(F.col(file).alias("_file"), F.col("_f").alias("_names")).filter(
        F.array_sort("_names") == F.array_sort(names))
    kind = (F.when((F.size("_f") == 1) & (F.regexp_replace(line, "\\r\\z", "") == ""), "empty")
            .when(F.col("_names").isNull(), "no_header").when(F.col(number) == 1, "header")
            .when(F.size("_f") != len(columns), "field_count").otherwise("row"))
    found = parsed.join(headers, F.col(file) == F.col("_file"), "left").withColumn("kind", kind)
    value = {c: F.when(F.col("kind") == "row", F.get("_f", F.array_position("_names", c).cast("int") - 1)) for c in columns}
    return found.withColumns(value).drop("_f", "_file", "_names")


def inferred_types(rows: DataFrame, columns: Sequence[str]) -> Mapping[str, str]:
    """The narrowest of bigint, double and string that holds all values of each
    text column, empty ones aside; string for a column without values."""
    def holds(column: str, pattern: str, kind: str) -> Column:
        value = F.nullif(F.col(column), F.lit(""))
        return F.coalesce(F.bool_and(value.rlike(pattern) & value.try_cast(kind).isNotNull()), F.lit(False))

    found = rows.agg(*[F.when(holds(c, WHOLE, "bigint"), "bigint").when(holds(c, DECIMAL, "double"), "double")
                       .otherwise("string").alias(c) for c in columns]).first()
    return found.asDict()
