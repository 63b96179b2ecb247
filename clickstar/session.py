"""Where jobs that write tables put their output when no path is given."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must name storage every executor can reach. A local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an output path")
        configured = tempfile.mkdtemp(prefix="clickstar-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of ``name``."""
    return os.path.join(checkpoint_dir(spark), "clickstar", f"{name}-{uuid.uuid4().hex}")


def write_shared(df, spark: SparkSession, name: str):
    """Write ``df`` as a Parquet table in a new folder under the checkpoint folder and read it back.

    This cuts the lineage the way a checkpoint does, but the copy is columnar:
    later queries read only the columns they use, and the write goes through
    Spark's commit protocol, so a lost executor only reruns its tasks.
    """
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
