"""Session-level helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the mart's jobs are designed for; apply them when creating a session.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for checkpoints and written tables.

    Taken from the session's `spark.checkpoint.dir`, or the checkpoint folder set
    on the SparkContext. Only a local-mode session without either gets a fresh
    folder of its own, which is also registered as its checkpoint folder; a
    cluster session without one is an error, because a machine-local folder is
    not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors (e.g. on HDFS or S3)"
        )
    folder = tempfile.mkdtemp(prefix="martforge-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/martforge/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/martforge/checkpoints")
    return sc.getCheckpointDir()
