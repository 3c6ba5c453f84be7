"""Where jobs keep their working data.

Jobs that store tables or land files work under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without it gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local one only when unset
    on a local master (a cluster must name a shared folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="statmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/statmart/{purpose}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh database whose tables live under the checkpoint root."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    location = new_work_dir(spark, purpose)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
