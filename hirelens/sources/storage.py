"""Where jobs write, and the few file-system questions snapshot tables need.

Jobs write intermediate and output tables under the shared folder named by
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a rerun or a
lost executor never overwrites a table that is being read.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    A cluster must name it in ``spark.checkpoint.dir``. A ``local[...]`` session,
    whose executors share the driver's disk, gets a fresh scratch folder when
    none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="hirelens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job."""
    return f"{checkpoint_root(spark)}/hirelens/{job}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job that goes on where its last call with the same ``source`` stopped."""
    return f"{checkpoint_root(spark)}/hirelens/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:24]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or folder, or of all that a glob pattern names; 0 if there is none."""
    fs, hpath = _fs_path(spark, path)
    found = [hpath] if fs.exists(hpath) else [s.getPath() for s in fs.globStatus(hpath) or []]
    return sum(fs.getContentSummary(each).getLength() for each in found)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
