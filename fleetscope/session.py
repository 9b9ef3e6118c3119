"""Where jobs write their tables.

Jobs that store results (ingest, layout, state, streams) write below the
shared folder the cluster names in ``spark.checkpoint.dir``, so that lost
executors and restarted drivers find the same files.  Only a local session
without that setting gets a folder of its own.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a
    fresh temporary folder, which is then set as its checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="fleetscope-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), "fleetscope", f"{name}-{uuid.uuid4().hex}")
