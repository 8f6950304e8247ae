"""Where jobs keep the tables they write.

Load jobs write their targets, staging copies and load logs under the shared
folder that the cluster names in ``spark.checkpoint.dir``; that folder is
visible to every executor and survives the loss of any of them.  Only when it
is unset and Spark runs in local mode (tests, notebooks) does this module set
a private one.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tallyspark-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    else:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else ever writes there."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tallyspark/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
