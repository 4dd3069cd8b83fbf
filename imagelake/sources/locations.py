"""Where jobs put what they write when the caller gives no location.

Jobs that write tables, models or stream checkpoints take explicit paths. The
convenience job entry points place them under the shared folder named by the
session's ``spark.checkpoint.dir`` setting, in a fresh sub-folder per call, so
that every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no shared folder configured: set spark.checkpoint.dir to a location "
            "every executor can read and write, or pass output paths explicitly"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared root for one call of a job."""
    sub = "/".join(p.strip("/") for p in parts if p)
    return f"{shared_root(spark)}/imagelake/{sub}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared root, if not already set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/imagelake/rdd-checkpoints")
    return sc.getCheckpointDir()
