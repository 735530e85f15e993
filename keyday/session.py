"""Spark session settings and shared working folders.

Every job in this package runs on an ordinary ``SparkSession``. The builder
below only fixes what the jobs rely on: UTC as the session time zone (days are
UTC calendar days), adaptive query execution (runtime coalescing and skew-join
splitting) and no web UI.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "keyday",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process, with one file system."""
    return re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``); jobs never fall back to a
    machine-local folder because executors on other hosts could not see it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store prefix)")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared root."""
    return f"{shared_root(spark)}/keyday/{name}-{uuid.uuid4().hex[:12]}"
