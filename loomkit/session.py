"""Session settings and the shared work folder.

Jobs that cut lineage or keep intermediate tables write them below the
folder the cluster names in ``spark.checkpoint.dir``.  The folder is read
from the session; it is never invented here, because a machine-local path
would not survive the loss of an executor on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = 32 * 1024 * 1024


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so that day and hour fields agree
    across machines."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # In local mode every executor thread shares this machine's disk, so
        # a fresh local folder is a valid shared folder.  A cluster must name
        # its own shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loomkit-ckpt-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that keep tables")
    return found.rstrip("/")


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of text that one Arrow batch hands to Python, so that a
    run of very long documents can't exhaust a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location for a table written by one job run."""
    return f"{checkpoint_dir(spark)}/loomkit/{name}-{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so later steps (and retries after a lost executor) read the stored rows
    instead of recomputing them."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
