"""Session and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def make_session(master: str | None = None, app: str = "mailsift",
                 shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that joins against small model tables become broadcasts
    only after their real size is known, and skewed shuffle partitions (the
    bulk sender holds about a tenth of the mail) are split at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (one id per distinct inbox message) grows with the
        # data; RocksDB keeps it on local disk instead of the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session that names none gets a fresh local folder, registered as
    the checkpoint folder.  On a cluster a folder that only the driver sees
    would lose data, so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="mailsift-ckpt-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name`` in the shared folder."""
    return f"{shared_dir(spark)}/mailsift-runs/{name}-{uuid.uuid4().hex[:12]}"
