"""Session settings and the shared scratch area.

Jobs never invent machine-local folders: tables they write and checkpoints
they keep live under the cluster's ``spark.checkpoint.dir``, which every
executor can reach.  Only a local-mode session without that setting (a
laptop or a test) gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on; they are applied only where the session has none.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A shuffle into more than 200 partitions keeps a task's rows in memory until they reach this size.
    "spark.shuffle.spill.maxSizeInBytesForSpillThreshold": "512m",
    # Batch jobs need no web page; pass spark.ui.enabled=true to get one.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelhouse", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder;
    on a cluster the setting is required, because a folder on one machine is
    invisible to the executors of another.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared scratch area for one run of a job."""
    return f"{checkpoint_root(spark)}/reelhouse/{purpose}/{uuid.uuid4().hex}"
