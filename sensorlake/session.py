"""Spark session and shared work folder.

Jobs that write (the reading store, event and alert sinks, streaming
checkpoints, saved models) write below the folder named by the session's
``spark.checkpoint.dir``: on a cluster that is a shared file system every
executor can reach.  Only when the setting is absent (a single-machine run)
is a fresh local folder made and set.  Every run writes into its own new
sub-folder, so reruns never collide and nothing is cleared.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "sensorlake", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution
    and skew-join splitting on, Arrow transfer for pandas functions, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  If the session has none and runs in
    local mode, a new local folder is made and registered as the checkpoint
    folder; on a cluster a machine-local folder would not be seen by the
    executors, so the setting is required there."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on a file system shared by all executors")
        root = tempfile.mkdtemp(prefix="sensorlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the work root."""
    root = work_root(spark)
    path = os.path.join(root, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
