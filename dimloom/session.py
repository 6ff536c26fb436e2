"""Where jobs keep intermediate and output data.

On a cluster, ``spark.checkpoint.dir`` names a shared folder every executor
can reach; checkpoints and run folders go there.  Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, setting one up for local sessions."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="dimloom-")
    sc.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/dimloom-runs/{name}-{uuid.uuid4().hex[:12]}"
