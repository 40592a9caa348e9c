"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall time for batch seconds and day partitions, strict casts,
# Parquet timestamps that row-group statistics can skip on, and adaptive execution (runtime
# broadcast choice, partition coalescing, skew splitting).  Writes that replace partitions
# ask for dynamic overwrite themselves, so the session's default is left alone.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


_LOCAL_ROOT: str | None = None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir`, created only for a local session.

    On a cluster the setting names a folder every executor can reach; jobs keep their
    written tables and stream checkpoints below it, so a cluster session without it is an
    error.  A local session without the setting (tests, a laptop) gets a fresh temporary
    folder, which is then recorded in the session.
    """
    global _LOCAL_ROOT
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"spark.checkpoint.dir is not set on {master or 'this cluster'}: "
            "jobs write there and every executor must reach it")
    if _LOCAL_ROOT is None:
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="marketsnap-")
    spark.conf.set("spark.checkpoint.dir", _LOCAL_ROOT)
    return _LOCAL_ROOT


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/marketsnap/{job}-{uuid.uuid4().hex[:12]}"
