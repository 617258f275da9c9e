"""Spark session helpers.

Jobs never assume a machine-local folder: anything they write for themselves
(intermediate tables, stream checkpoints, published files of a job run without
an explicit output folder) goes below ``spark.checkpoint.dir``, which on a
cluster names shared storage.  Only when that setting is unset (local runs,
tests) does :func:`work_dir` pick a fresh local folder and record it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "kinoscope",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    * UTC session time zone: listing times are epoch seconds and history dates
      are rendered explicitly, so the session zone must not shift them.
    * Adaptive execution with skew-join splitting and runtime broadcast
      conversion: several joins have a few very hot keys (one film appears on
      every channel in every version).
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder; a local session without one gets a fresh folder."""
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not current:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to storage that all executors share")
        current = tempfile.mkdtemp(prefix="kinoscope-ckpt-")
        spark.conf.set(CHECKPOINT_DIR_KEY, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return the frame that reads it.

    Used where one result feeds several later actions (a size check and a join,
    the sections of a report) so it is computed once, and where later steps must
    see exactly the same rows even if an executor is lost and work is redone.
    The frame is persisted while it is written so the write does not compute it
    a second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
