"""Where jobs put intermediate tables and outputs that have no path of their own.

Jobs that must write (snapshot documents, published tables, streaming state)
take explicit output paths.  The convenience entry points in ``jobs`` place
their output in a fresh folder under the session's checkpoint directory, which
on a cluster names shared storage that every executor and the driver can reach.
"""

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage; a
    machine-local folder is only chosen for a local-mode session without one.
    """
    context = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    master = context.master if context is not None else ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ladder jobs")
    local = tempfile.mkdtemp(prefix="ladderlake-checkpoints-")
    context.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ladderlake/{purpose}/{uuid.uuid4().hex}"
