"""Where jobs keep what they write: snapshots, side outputs and checkpoints.

Everything goes below the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    sc = spark.sparkContext
    value = sc.getCheckpointDir()
    if not value:
        value = sc.getConf().get("spark.checkpoint.dir", None)
        if not value:
            if not (sc.master or "").startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            value = tempfile.mkdtemp(prefix="rentscope-")
        sc.setCheckpointDir(value)
        value = sc.getCheckpointDir() or value
    return value.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/rentscope/{name}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())
