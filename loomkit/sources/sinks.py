"""Writers.  Stored Parquet tables are immutable, so a change, including
replacing a table's whole content, is published as a new table version at
a fresh path, and readers switch to that path in one step.  Writers never
delete or overwrite existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loomkit.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and read it back.  Joins
    with the result are planned from its true size."""
    return df.sparkSession.read.parquet(write_version(df, name))


def write_version(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                  path: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and return its path.

    The files appear under a fresh folder; Spark's commit protocol makes the
    folder visible only after every task has committed, so a reader never
    sees a half-written version."""
    target = path or work_path(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def append_table(df: DataFrame, path: str) -> str:
    """Append the rows of ``df`` to the table stored at ``path``."""
    df.write.mode("append").parquet(path)
    return path
