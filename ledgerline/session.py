"""Session helpers: a session builder for local runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerline") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session may go
    without one; it then gets a fresh temporary folder, which is also set as the
    session's checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        # Local folders are made here; other file systems are made by Spark's writers.
        os.makedirs(parsed.path, exist_ok=True)
    return path
