"""Session helpers: a local session for tests and tools, and the checkpoint root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for hour/day extraction, ANSI
# arithmetic, and adaptive execution so shuffle sizes and join strategies are
# re-planned from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tallyflow",
                  extra: dict | None = None) -> SparkSession:
    """A local-mode session with the library's defaults (for tests and one-machine runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    Without it, a folder inside the session's warehouse is used, which all executors
    share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root, unique to this call."""
    base = checkpoint_root(spark).rstrip("/")
    return "/".join([base, *parts, uuid.uuid4().hex])
