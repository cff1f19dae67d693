"""Session helpers: time zone, adaptive execution and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on.  The time zone matters for hour, minute and
# date truncation; adaptive execution re-plans joins at run time (broadcast
# when a side turns out small, split skewed partitions of the hot item).
# Top-k rankings (the search service's term lists hold up to 5,000 values)
# keep only the top rows per group in each task before the group shuffle,
# which Spark does only for limits up to the window group limit threshold.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    The steps that run Python on the executors (model passes, draws) refer
    to functions of this package, so a zip of it is added to the context
    once, the way ``spark-submit --py-files`` would ship it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="exposure-analytics-code-"),
                          "exposure_analytics.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    arc = os.path.join("exposure_analytics",
                                       os.path.relpath(full, package_dir))
                    zf.write(full, arc)
    sc.addPyFile(target)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session and ship
    the package to the executors."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for written stage tables and stream checkpoints.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    already set on the context).  When none is configured, a local session
    gets a fresh folder; on a cluster, where each machine would write to its
    own disk, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="exposure-analytics-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
