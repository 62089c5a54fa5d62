"""Session settings and output locations.

Jobs that persist tables (prepared events, models, rule tables, streaming
sinks) write them under one root folder.  On a cluster that folder must be
shared storage, so it is taken from the session: ``shoplens.output.dir`` if
set, else a ``shoplens`` folder under ``spark.checkpoint.dir``.  Only a
local-mode session with neither setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "shoplens.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs rely on; callers building their own session can apply them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "shoplens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**RECOMMENDED_CONF, **quiet, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only where it is unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} (or {OUTPUT_DIR_KEY}) to a shared folder before running shoplens jobs on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="shoplens-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shoplens"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for the jobs run over one input folder.

    Outputs of different inputs never share a folder: the name carries the
    input folder's last part and a hash of its full path.
    """
    clean = data_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(clean)) or "data"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{tail}-{digest}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/tables/{name}"


def stream_checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/checkpoints/{name}"
