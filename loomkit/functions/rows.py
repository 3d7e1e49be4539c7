"""Row and partition tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, id_name: str = "row_id", partition_name: str = "partition_id") -> DataFrame:
    """Add a unique, increasing but not consecutive row id (partition index
    times 2^33 plus the row's position in its partition) and the index of
    the partition holding the row."""
    return df.withColumns({id_name: F.monotonically_increasing_id(),
                           partition_name: F.spark_partition_id()})
