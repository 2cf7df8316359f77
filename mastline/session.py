"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; cluster-wide values (partitions, memory) are left
# to the deployment.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Archives travel to the Python workers a few at a time: one zip can hold a
    # whole department.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "mastline",
                  checkpoint: str | None = None) -> SparkSession:
    """A session for local runs and tests. On a cluster, use the cluster's own session,
    whose ``spark.checkpoint.dir`` names the shared work folder."""
    builder = SparkSession.builder.master(master).appName(app)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name it. Only a local session without one gets a fresh private
    folder, so tests and local runs work out of the box.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mastline-"))
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def work_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "mastline", job, uuid.uuid4().hex[:12])
