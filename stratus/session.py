"""Session set-up and the shared folder that jobs write their intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the library runs with. Times are zoneless UTC throughout, so the
# session zone is pinned to UTC; AQE re-plans joins, coalesces small shuffles and splits skew.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stratus", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_CONF.items():
        if key not in conf and key != "spark.sql.execution.arrow.pyspark.enabled":
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables: ``spark.checkpoint.dir``.

    A cluster must name it. Only a local session without one gets a fresh folder of its own,
    which is then also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="stratus-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
