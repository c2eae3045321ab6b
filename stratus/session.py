"""Session settings the jobs rely on, and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: What a task reads from a shuffle at most, unless a single key has more, and the parts a shuffle starts in.
TASK_INPUT, SHUFFLE_PARTS = "8m", 500


def build_session(master: str = "local[*]", app: str = "stratus", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC wall clock, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All times in the data are receiver wall-clock times stored as UTC instants.

    Day files, hour keys and calendar days are derived from those wall-clock
    values, so every job pins the session zone to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_tasks(spark: SparkSession) -> None:
    """Lets the number of tasks grow with the data, so that the memory of one task doesn't.

    Sorts and windows over readings hold about fifty times what a task reads from
    a shuffle, as shuffled readings compress well.  So shuffles start in many parts,
    which adaptive execution joins up to ``TASK_INPUT`` for a task.
    """
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_INPUT)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", SHUFFLE_PARTS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set by the deployment.  Only a local session
    without one gets a fresh private folder, so that tests can run.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="stratus-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/stratus-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Location of a parquet table ``name`` inside a data folder ``base``."""
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"
