"""Session construction and shared storage locations.

Jobs that write tables put them under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster is shared storage that
every executor can reach.  Only a local-mode session without that setting gets
a private scratch folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "marketpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps ``timestamp_ntz`` arithmetic free of zone shifts,
    adaptive execution re-plans joins and coalesces small shuffles at runtime,
    and dynamic partition overwrite lets a rerun replace only its own days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When unset, a local-mode session gets
    a fresh scratch folder; a cluster session must name one, because a
    machine-local folder is invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write tables"
            )
        root = tempfile.mkdtemp(prefix="marketpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back."""
    store = new_store(df.sparkSession, name)
    df.write.parquet(store)
    return df.sparkSession.read.schema(df.schema).parquet(store)
