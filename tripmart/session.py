"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a batch job over this warehouse wants regardless of cluster size:
# adaptive execution re-plans joins and shuffle sizes at runtime, skew handling
# splits hot partitions (one pickup zone holds a tenth of all trips), and the
# session time zone is pinned so that no zoned conversion sneaks into the
# wall-clock (timestamp_ntz) arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "tripmart",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Working tables (staging, warehouse builds, stream checkpoints) live below it,
    so that lineage is cut by written tables a lost executor can re-read.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (HDFS, object store or a shared mount)")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/tripmart/{purpose}-{uuid.uuid4().hex[:12]}"
