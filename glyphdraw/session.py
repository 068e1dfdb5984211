"""Session settings and the shared work folder.

Jobs never pick machine-local folders on a cluster: checkpoints, streaming
state and intermediate tables live under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC timestamps and adaptive execution
# (runtime partition coalescing and skew splitting).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Streaming state (record identities, running counts) grows with the topic;
# RocksDB keeps it on local disk with checkpointed snapshots instead of in
# executor memory.  Used only when the session names no provider; a restarted
# query keeps the provider recorded in its checkpoint.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings jobs rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, STATE_STORE)
    return spark


def build_session(master: str | None = "local[*]", app_name: str = "glyphdraw", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``master=None`` keeps the submitted master and, unless ``shuffle_partitions``
    is given, the session's own number of shuffle partitions.
    """
    builder = SparkSession.builder
    if master is not None:
        builder = builder.master(master)
        shuffle_partitions = shuffle_partitions or 8
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; when it is unset, a local session gets
    a new temporary folder and a cluster session is refused.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="glyphdraw-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/glyphdraw/{job}/{uuid.uuid4().hex}"
