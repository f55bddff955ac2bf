"""Where jobs keep their outputs and stream progress.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor can reach it, so a lost executor never takes written data with
it). A local-mode session without that setting, such as a test session,
gets a fresh temporary folder once; a cluster session must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_fallback: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(sc)
    if key not in _fallback:
        _fallback[key] = tempfile.mkdtemp(prefix="shoplens-")
        sc.setCheckpointDir(_fallback[key])
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/shoplens/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, which outlives executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at
