"""Writing tables and exports.

Tables are Parquet folders.  Exports are written into a fresh run folder and
published by adding its name to a small list once every export is complete.
Readers take the last name, so they never see a mix of old and new files, even
when a run stops part way.  Folders of earlier runs are left for the operator's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.session import materialize

POINTER = "_CURRENT"
# Exports written at the same time; each is a job of one small task.
WRITERS = 8


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False) -> None:
    """Replace a Parquet table; with ``dynamic`` only the partitions present in ``df``.

    Rows are gathered by partition first, so small partitions get one file and large ones
    a few, however many tasks made them.  A plain replacement removes the old table when it starts,
    so its rows are computed and stored before that.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(name) for name in partition_by])
    if not dynamic:
        df = materialize(df, "table")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def export_frames(frames: dict[str, DataFrame], out_dir: str, run_id: str | None = None) -> str:
    """Write each named frame as CSV (with header) and JSON Lines, then publish.

    Each export is a folder with one file, in month order where the report has
    months.  Files land in ``<out_dir>/runs/<run_id>/{csv,json}/<name>/``; the list
    ``<out_dir>/_CURRENT`` gets the run's name last.  Returns the run id.
    """
    run_id = run_id or new_run_id()
    base = f"{out_dir.rstrip('/')}/runs/{run_id}"

    def write(name: str) -> None:
        frame = frames[name]
        # Reports have a few rows per month, so one sorted file holds each.
        frame = frame.repartition(1).sortWithinPartitions(*[c for c in frame.columns if c == "month"] or frame.columns)
        frame.write.mode("overwrite").option("header", True).csv(f"{base}/csv/{name}")
        frame.write.mode("overwrite").option("ignoreNullFields", False).json(f"{base}/json/{name}")

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, frames))
    spark = next(iter(frames.values())).sparkSession if frames else None
    if spark is not None:
        publish(spark, out_dir, run_id)
    return run_id


def publish(spark: SparkSession, out_dir: str, run_id: str) -> None:
    """Point readers at a completed run; earlier entries stay, so there is always one to read."""
    entry = f"{time.time_ns():020d} {run_id}"
    spark.createDataFrame([(entry,)], "run string").coalesce(1).write.mode("append").text(
        f"{out_dir.rstrip('/')}/{POINTER}")


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing is stored at its path."""
    return (error.getCondition() or "").startswith("PATH_NOT_FOUND")


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """The published run id, or None before the first run."""
    try:
        newest = spark.read.text(f"{out_dir.rstrip('/')}/{POINTER}").agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None  # nothing was published yet
    return newest.split(" ", 1)[1] if newest else None


def read_export(spark: SparkSession, out_dir: str, name: str, fmt: str = "csv") -> DataFrame:
    """Read one export of the published run."""
    run_id = current_run(spark, out_dir)
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {out_dir}")
    path = f"{out_dir.rstrip('/')}/runs/{run_id}/{fmt}/{name}"
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    return spark.read.json(path)

