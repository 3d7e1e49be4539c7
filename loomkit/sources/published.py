"""Tables and models published by name.

Every change makes a new numbered version in the folder of its name.  A version
is a list of Parquet folders, written last: until then readers see the version
before, and afterwards the whole new one.  So an append writes its new rows only
and lists the older folders again, and the first one can start from a stored
table without copying it.

Names belong to the data folder that the content was made from.  They are kept
beside the sessions' checkpoints (``spark.checkpoint.dir``), so every session
with the same setting finds them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loomkit.session import checkpoint_dir

PARTS = "_parts"


class Published:
    """The versions of one name."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        home = checkpoint_dir(spark).rsplit("/", 1)[0]  # each session has a folder of its own below it
        source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
        self.spark, self.folder = spark, f"{home}/loomkit-published/{source}/{name}"

    def _path(self, *names: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *names]))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        """All versions begun, the newest first."""
        path, files = self._path()
        found = files.listStatus(path) if files.exists(path) else []
        return sorted((int(f.getPath().getName()) for f in found), reverse=True)

    def parts(self) -> list[str]:
        """Folders of the newest complete version; none if nothing is published."""
        for number in self._numbers():
            path, files = self._path(str(number), PARTS)
            if files.exists(path):
                stream = files.open(path)
                try:
                    return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
                finally:
                    stream.close()
        return []

    def add_version(self, write: Callable[[str], None], before: Sequence[str] = ()) -> str:
        """Let ``write`` fill a fresh folder, then publish it after the folders
        ``before``.  Of two writers of one number, the later one fails."""
        number = str(max(self._numbers(), default=0) + 1)
        target = f"{self.folder}/{number}/data"
        write(target)
        path, files = self._path(number, PARTS)
        stream = files.create(path, False)
        stream.write(bytearray("\n".join([*before, target]).encode()))
        stream.close()
        return target


def publish(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Publish ``df`` as the new content of a name, and read it back."""
    Published(df.sparkSession, data_dir, name).add_version(df.write.mode("errorifexists").parquet)
    return read_published(df.sparkSession, data_dir, name)


def publish_appended(df: DataFrame, data_dir: str, name: str, to: str | None = None) -> DataFrame:
    """Publish the rows of ``df`` after those already published under the name,
    or after the table stored at the path ``to``.  Older rows aren't copied."""
    table = Published(df.sparkSession, data_dir, name)
    table.add_version(df.write.mode("errorifexists").parquet, table.parts() if to is None else [to])
    return read_published(df.sparkSession, data_dir, name)


def read_published(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The newest complete version of a table; None if there is none."""
    parts = Published(spark, data_dir, name).parts()
    return spark.read.parquet(*parts) if parts else None
