"""Where jobs keep files they make: curated copies, stream checkpoints.

A cluster names a shared, durable folder in ``spark.checkpoint.dir``; every
executor can reach it and it outlives lost executors. Jobs read that setting
from the session and take a fresh sub-folder per run, so one run never
touches another's files. Only a local session (as in tests) without the
setting gets a private temporary folder; on a cluster the setting is
required, since a machine-local folder is not shared by the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only if unset."""
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no SparkContext
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured is None and sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not str(master).startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs keep their working files there"
            )
    root = configured or tempfile.mkdtemp(prefix="fieldhouse-")
    if sc is not None:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
