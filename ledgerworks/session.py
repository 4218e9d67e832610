"""Session construction and shared storage locations.

Jobs never pick a machine-local folder on their own: intermediate and
checkpoint data goes under the folder named by ``spark.checkpoint.dir``,
which a cluster sets to shared storage.  Only a local-mode session without
that setting gets a private temporary folder, so tests and laptops work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HDFS_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def build_session(
    master: str | None = None,
    app_name: str = "ledgerworks",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings every job here relies on.

    UTC session time (wall-clock timestamps round-trip unchanged), adaptive
    query execution with partition coalescing and skew-join splitting, the
    web UI off for batch runs, and streaming state kept in RocksDB with
    changelog checkpoints (join state lives off the JVM heap and each
    micro-batch uploads only its changes) unless a state store is already
    configured.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    chosen = spark.sparkContext.getConf().contains(STATE_STORE_CONF)
    if not chosen and spark.conf.get(STATE_STORE_CONF, HDFS_PROVIDER) == HDFS_PROVIDER:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        spark.conf.set(CHANGELOG_CONF, "true")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job-owned intermediate tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a private temporary folder is created and recorded in the session
    so later calls agree; on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "reachable from every executor"
        )
    root = tempfile.mkdtemp(prefix="ledgerworks-")
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the scratch root."""
    root = scratch_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the scratch root for one run's output."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
