"""Session settings and the shared working folder used by writing jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: zone-less timestamps read as written, adaptive
# execution for runtime join selection, partition coalescing and skew splitting,
# and removal of checkpoint files once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Defaults of sessions this library creates itself: batch jobs open no web UI
# unless the caller asks for it (``spark.ui.enabled="true"``).
QUIET_DEFAULTS = {"spark.ui.enabled": "false"}


def build_session(master: str | None = None, app_name: str = "boxflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**QUIET_DEFAULTS, **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage (HDFS, object store); it is read from
    the session. Only a local session may leave it unset and gets a temporary folder; on a
    cluster that would be a different disk on every machine, so it is an error. The folder is also made the context's checkpoint folder
    (when none is set) so ``DataFrame.checkpoint`` writes there.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and not context.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to storage that all machines of the cluster share")
    if not folder:
        folder = tempfile.mkdtemp(prefix="boxflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused path below the shared folder for one job run."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
