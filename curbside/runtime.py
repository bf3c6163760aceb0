"""Session settings and the shared working folder for checkpoints and outputs.

Jobs that write (streaming checkpoints, topic folders, exported files) put
their output under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Only a local-mode session without that
setting gets a fresh folder on the local disk, since there the driver and the
executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs rely on: UTC rendering of instants and adaptive
# query execution (partition coalescing and skew-join splitting at runtime).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "curbside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session's cluster."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the working root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# State in local RocksDB files with a log of changes, for state that may outgrow memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def streaming_session(spark: SparkSession, state_partitions: int | None = None,
                      state_on_disk: bool = False) -> SparkSession:
    """A child session for streaming queries, with its own state partition count.

    A stateful stream keeps as many state partitions as
    ``spark.sql.shuffle.partitions`` says when its checkpoint is first
    written, and every micro-batch runs one task per partition.  The child
    session shares the SparkContext, copies the caller's settings, and sets
    that number to ``state_partitions`` -- by default the cluster's cores,
    capped by the caller's setting -- without changing the caller's session.
    ``state_on_disk`` keeps the streams' state in files instead of memory.
    """
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            child.conf.set(key, value)
    if state_partitions is None:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
        state_partitions = max(1, min(spark.sparkContext.defaultParallelism, configured))
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    for key, value in STATE_ON_DISK.items() if state_on_disk else ():
        child.conf.set(key, value)
    return child
