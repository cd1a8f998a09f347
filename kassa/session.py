"""Spark session and shared-storage folders for jobs.

Jobs that write tables or checkpoints take their output folder as an argument. When a
caller does not give one, a fresh folder is made under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return d


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "kassa", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the shared folder."""
    spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "kassa", "rdd"))


def build_session(app_name: str = "kassa", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution with skew
    splitting, UTC session time, Arrow transfer for the few Python steps."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return b.getOrCreate()
