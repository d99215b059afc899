"""Spark session defaults and the shared work folder.

Jobs that must cut lineage or keep state (stream checkpoints, staging for
keyed replaces) write under the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session; a folder is created
only when the setting is absent, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "courtside", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Session with the defaults the jobs assume (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` or, when unset under a
    local master, a new local folder that is then registered as the checkpoint
    dir. On a cluster the setting is needed, as executors share no local folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="courtside-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    path = os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path
