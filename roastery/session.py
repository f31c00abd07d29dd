"""Spark session settings the warehouse relies on.

Business time is ``timestamp_ntz`` and landing time a UTC ``timestamp``; the
session time zone is pinned to UTC so both read the same everywhere.  ANSI mode
makes decimal overflow and bad casts raise instead of yielding NULL.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects; applied by ``configure``.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # MIN/MAX/COUNT without grouping answered from Parquet footers (high-water marks).
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Tasks are sized by compressed bytes, and ordered keys take about 3 bytes each but over 100 in a task's memory.
SMALL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.files.maxPartitionBytes": "8m",
}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Within the block, jobs deal shuffled rows to small tasks, for groupings and joins of large tables by key.

    Only what is computed inside the block counts: a lazy result must be written or checkpointed there.
    """
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    for key, value in SMALL_TASKS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse depends on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    app_name: str = "roastery",
    cores: str = "*",
    shuffle_partitions: int = 8,
    scratch_dir: str | None = None,
) -> SparkSession:
    """A local session for development and tests.

    The checkpoint folder is a fresh scratch folder unless one is given; on a
    cluster the session's own ``spark.checkpoint.dir`` is used instead (see
    ``checkpoint_dir``).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        base = scratch_dir or tempfile.mkdtemp(prefix="roastery-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream progress.

    Read from the session: the context's checkpoint folder, else
    ``spark.checkpoint.dir``.  When neither is set, a local session uses a
    ``_checkpoints`` folder under ``spark.sql.warehouse.dir``; on a cluster,
    whose machines may not share that folder, it is an error.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured
    chosen = spark.conf.get("spark.checkpoint.dir", None)
    if not chosen:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        chosen = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir()
