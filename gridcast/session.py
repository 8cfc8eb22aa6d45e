"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor can read it, and it survives a lost executor). Only a local
session without that setting gets a fresh temporary folder as its checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    context = spark.sparkContext
    root = spark.conf.get(_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(f"set {_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="gridcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/gridcast/{job}/{uuid.uuid4().hex}"
