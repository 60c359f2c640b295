"""Paths on the cluster's file system (Hadoop FileSystem API through the session).

Jobs write their intermediate and output tables under a folder the caller
names, or under the shared folder the session names in ``spark.checkpoint.dir``;
never under a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting is required.  A local-mode session without one
    (a single machine, as in tests) gets a new temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job tables")
        sc.setCheckpointDir(os.path.join(tempfile.mkdtemp(prefix="tickbars-"), "checkpoints"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, not yet existing folder path under ``root`` (default: the shared folder)."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/tickbars/{name}-{uuid.uuid4().hex[:12]}"
