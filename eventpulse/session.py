"""Spark session defaults and the shared work folder.

Jobs that write tables (conversions, quarantines, serving-store versions,
streaming checkpoints) write under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage that survives the loss of any
executor. Only a local-mode session with no such setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "eventpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution
    (partition coalescing and skew-join splitting), UTC time, Arrow transfer
    and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Fall back from whole-stage codegen for a stage whose generated
        # method the JIT would refuse to compile (over 8000 bytes of
        # bytecode); the per-operator code Spark then generates is split into
        # small methods that do get compiled.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Streaming state that must accept late rows of any age has no
        # watermark; RocksDB keeps it off the JVM heap, on local disk, with
        # incremental changes checkpointed to the shared folder.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints the jobs write.

    Read from ``spark.checkpoint.dir``. When it is unset and the master is
    local, one temporary folder is made per application; on a cluster an unset
    value is an error, since executor-local folders do not survive executor
    loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder on the cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="eventpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root; runs never
    share output folders, so a retried or repeated run cannot see another
    run's partial files."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query that runs in this block as
    soon as the query has ended, and not only after a later garbage collection.

    For jobs of many steps that checkpoint their tables: nothing reads those
    files again, and without this the disk holds the files of many steps at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
