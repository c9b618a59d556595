"""Shared working folders for jobs that write intermediate or final tables.

A job that writes (a partitioned rollup, a stream's checkpoint, an ingest's
tables) needs a folder that every executor can reach.  The cluster names it
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder, which is then recorded as its checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="callscope-")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` stored in a new shared folder and read back.

    Spark then knows the table's true size.  It broadcasts a small one to a
    join from the start, instead of shuffling the other side before it finds
    out; a large one it still shuffles.
    """
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
