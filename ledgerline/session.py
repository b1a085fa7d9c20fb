"""Session settings for ledger jobs and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def ledger_session(master: str | None = None, app_name: str = "ledgerline",
                   shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the ledger jobs assume.

    Times are handled in UTC by the operators themselves; the session zone is
    pinned to UTC only so that displayed timestamps read as UTC. AQE stays on
    so that shuffle partitions are coalesced and skewed joins are split at run
    time, even where splitting costs an extra shuffle after the join (a hot
    account joined to its per-account values is worth it). Streams keep their
    state in RocksDB on the executors' disks, since it grows with the accounts.
    JSON values in which an object repeats a key are read rather than refused.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB on the executors' disks, whatever the session's settings.

    A stream copies the settings when it starts, and the session then gets its own back.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when it is not set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables.

    Jobs that need to cut lineage or stage files write them here, never to a
    machine-local temporary folder, so that lost executors can be replaced.
    Only a local session may lack the setting: its executors run on the
    driver's machine, so a temporary folder there is shared as well.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the scratch folder and read it back, for work that needs its rows several times."""
    path = scratch_root(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
