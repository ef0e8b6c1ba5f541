"""Session settings and the shared storage folder the jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the jobs' plans at any scale: adaptive execution
# (runtime coalescing and skew-join splitting), UTC as the one time zone the
# data is written in, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming state (order keys for de-duplication, per-user RFM, hourly
    # windows) lives in RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tagloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can
    reach. Only a local session without it gets a fresh scratch folder.
    """
    path = _conf(spark, "spark.checkpoint.dir")
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="tagloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def storage_root(spark: SparkSession) -> str:
    """Folder under which jobs keep their tables when the caller names none.

    ``spark.tagloom.storage.dir`` wins when set; otherwise a ``tagloom`` folder
    inside the shared checkpoint folder is used.
    """
    root = _conf(spark, "spark.tagloom.storage.dir")
    if root:
        return root.rstrip("/")
    return os.path.join(ensure_checkpoint_dir(spark).rstrip("/"), "tagloom")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so concurrent runs never collide."""
    return f"{storage_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
