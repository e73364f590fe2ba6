"""Session settings and the shared work folder.

Jobs that write (stream sinks, checkpoints, owned tables) put their files under
the folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC calendar days and AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one for local sessions."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="stratus-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/stratus/{job}-{uuid.uuid4().hex[:12]}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def hadoop_touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by an earlier attempt)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def hadoop_list(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is missing."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def hadoop_delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def hadoop_write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def hadoop_rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file its final name in one step; fails where that name is taken."""
    p, fs = _fs(spark, source)
    if hadoop_path_exists(spark, target) or not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise FileExistsError(target)
