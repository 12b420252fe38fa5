"""Spark session defaults and the shared folders every job writes to.

Jobs never invent a machine-local scratch folder on a cluster: outputs and
lineage cuts go under the shared folder named by ``spark.checkpoint.dir``
(or ``batchguard.zones`` for outputs, when a deployment sets it).
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for: adaptive execution re-plans joins
# and coalesces shuffle partitions at run time, skew-join splitting protects
# the joins whose keys are batches of very uneven size, and all timestamps
# are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Version of the zone folder layout; state kept under another layout is
# never read.
ZONE_LAYOUT = "layout-5"


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "batchguard", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh private folder;
    a cluster without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="batchguard-")
        spark.sparkContext.setCheckpointDir(configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def zone_root(spark: SparkSession, data_dir: str) -> str:
    """Root of the output zones (curated, remediated, quarantine, ...) for one dataset.

    Each input dataset gets its own root, so runs over different datasets in
    one session never mix their outputs.
    """
    base = spark.conf.get("batchguard.zones", None) or (shared_dir(spark) + "/batchguard-zones")
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{ZONE_LAYOUT}/{tag}"
