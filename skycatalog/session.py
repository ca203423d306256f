"""Spark session settings for catalog jobs and the shared work folder.

Jobs that must cut lineage or keep streaming progress write under the folder the
cluster names in `spark.checkpoint.dir`.  Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a catalog session should have: adaptive execution (runtime broadcast
# choice, partition coalescing, skew-join splitting), UTC timestamps, no UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints go when no DataFrame reads them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "skycatalog",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (explicit conf wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from `spark.checkpoint.dir`; a local-mode session without it gets a new
    folder under the system temporary directory, which is then set for the session.
    A cluster session without it is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="skycatalog-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path below the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """df computed once and written to the shared work folder, with its lineage cut."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
