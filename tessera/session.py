"""Session construction and the shared work folder.

Jobs that write intermediate or final output (checkpoints, exported files,
streaming state) put it under one shared folder: the one the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent and Spark runs in
local mode does the library create a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a private folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        folder = configured
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            folder = os.path.dirname(current.rstrip("/"))
        elif _is_local(spark):
            # Registered below as the checkpoint folder, so later calls find it again.
            folder = tempfile.mkdtemp(prefix="tessera-work-")
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the work folder for one run of one job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    work_dir(spark)
