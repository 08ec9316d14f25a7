"""Session settings and the shared work folder.

Every job runs in UTC: event times are epoch milliseconds and the
serving cut-offs are instants, so the session time zone only affects how
timestamps are displayed and collected.  Folders that jobs write to (view
snapshots, stream checkpoints, lineage cuts) live under the cluster's
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Stream state (the speed view keeps one entry per window and movie, and
# without a watermark it never shrinks) goes to RocksDB: off the JVM heap,
# spilled to local disk, and checkpointed as changelogs instead of full
# copies.  Applied only where the session still has Spark's built-in value,
# so a cluster's own choice wins; a restarted query keeps the provider its
# checkpoint was started with.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        ("org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": ("false", "true"),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, turn adaptive execution on and pick the state store."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, (builtin, value) in STATE_STORE_DEFAULTS.items():
        if spark.conf.get(key, None) in (None, builtin):
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "recflow",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create a session with the settings the jobs expect (used by tests and tools)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**SESSION_DEFAULTS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...).  Only a local-mode
    session without it gets a fresh folder of its own, which is then
    registered as the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="recflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/recflow/{name}/{stamp}-{uuid.uuid4().hex[:10]}"
