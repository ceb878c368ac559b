"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import math
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and skewed
# partitions at runtime, time is UTC, and the Spark UI server stays off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# What one task reads, and the rows that it groups or sorts, where nearly every row has a key of its own.
BYTES_PER_SCAN = "16m"
ROWS_PER_TASK = 200_000
# What Spark hands to a task's Python code at a time; 10,000 long texts at once would take far more.
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = "4m"


def build_session(app_name: str = "sitelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    the setting gets a fresh private folder; on a cluster the setting must
    name storage that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that all executors can reach")
        configured = tempfile.mkdtemp(prefix="sitelens-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage", release: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used for results that several later plans reuse (cohorts, model inputs,
    iteration state): the lineage is cut, a lost executor never forces the
    upstream plan to rerun, and the planner sees the stored size.

    ``release`` removes this query's shuffle files as soon as it is stored, rather
    than when the driver happens to collect its garbage.  Set it for steps that
    shuffle about as much as they read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with _settings(spark, {ARROW_BATCH: BYTES_PER_BATCH} | ({SHUFFLE_CLEANUP: "true"} if release else {})):
        df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    """Use ``settings`` for queries run inside."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, rows: int):
    """Let queries run inside read tables in small parts and shuffle their ``rows`` rows into as many
    partitions as ``ROWS_PER_TASK`` asks for.

    The memory of a task then stays about the same however large the tables are.
    """
    settings = {"spark.sql.files.maxPartitionBytes": BYTES_PER_SCAN,
                "spark.sql.shuffle.partitions": str(max(1, math.ceil(rows / ROWS_PER_TASK))),
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with _settings(spark, settings):
        yield
