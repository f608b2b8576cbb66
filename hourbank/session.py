"""Spark session settings for the ledger jobs.

The jobs are written for a large cluster: adaptive execution re-plans joins at
run time (a per-bank side that turns out small becomes a broadcast; a hot account
or post key is split by the skew-join rule), and coalesces the many small shuffle
partitions of per-bank aggregates.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Target size of shuffle partitions after coalescing and of split skewed ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key even when that needs an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Rewrite only the partitions a job touches when it overwrites a partitioned table.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "hourbank",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so that ``spark-submit`` decides it.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only when neither is set in a local session a fresh
    folder is created and registered as the checkpoint directory; on a cluster a
    machine-local folder would be lost with its executor, so the setting is
    required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="hourbank-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/hourbank-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_broadcasts(spark: SparkSession, limit: str = "1m") -> Iterator[None]:
    """Within this block joins broadcast only tables up to ``limit``, unless a hint asks for more.

    Every broadcast table passes through the driver.  A job that repeats the same joins
    many times would send the accounts there again and again.
    """
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    if not before.startswith("-"):  # a negative value turns broadcasts off
        spark.conf.set(key, limit)
    try:
        yield
    finally:
        spark.conf.set(key, before)
