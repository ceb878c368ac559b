"""Validity ranges of local origins, kept up to date as field months arrive.

The stored history has one row per country, origin and run of consecutive
present months in which the origin was local: ``valid_from`` is the run's
first month and ``valid_to`` the first present month after it (null while the
run is open).  New months are folded in as an upsert of their countries'
partitions, and only those months are read from the sources.  Merging a month
twice, or again after a stop, changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators.cohorts import local_by_month
from sitelens.operators.field_analysis import validity_ranges
from sitelens.session import materialize
from sitelens.sources import sinks
from sitelens.sources.tables import Sources

HISTORY_SCHEMA = "origin string, valid_from string, valid_to string, country string"
MERGED_SCHEMA = "yyyymm string, country string"


class MonthOrderError(ValueError):
    """A month older than the newest merged month was offered."""


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not sinks.is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The stored ranges of all countries."""
    return _read(spark, f"{history_dir.rstrip('/')}/ranges", HISTORY_SCHEMA).select(
        "country", "origin", "valid_from", "valid_to")


def merge_months(sources: Sources, history_dir: str, country: str | None = None, month: str | None = None) -> DataFrame:
    """Merge all months not merged yet, or only those of one ``country`` or ``month``; returns the whole history.

    Raises :class:`MonthOrderError` when a country has a newer month merged already.
    """
    spark = sources.spark
    merged_path, history_path = f"{history_dir.rstrip('/')}/merged_months", f"{history_dir.rstrip('/')}/ranges"
    merged = _read(spark, merged_path, MERGED_SCHEMA)
    present = sources.field_visits.select("country", "yyyymm").distinct()
    for name, value in (("country", country), ("yyyymm", month)):
        present = present if value is None else present.where(F.col(name) == value)
    # One row per country and month.
    new = materialize(present.join(merged, ["country", "yyyymm"], "left_anti"), "new-months")
    since = new.groupBy("country").agg(F.min("yyyymm").alias("since"))
    late = merged.join(since, "country").where(F.col("yyyymm") > F.col("since")).first()
    if late is not None:
        raise MonthOrderError(f"month {late.since} is older than merged month {late.yyyymm} of {late.country!r}")
    months = sorted(row.yyyymm for row in new.select("yyyymm").distinct().collect())
    if not months:
        return read_history(spark, history_dir)

    wanted = F.col("yyyymm").isin(months)
    local = local_by_month(sources.field_visits.where(wanted), sources.country_summary.where(wanted))
    ranges = validity_ranges(local, new)
    # What a stopped merge may have written of these months is undone first.
    before = read_history(spark, history_dir).join(F.broadcast(since), "country").where(
        F.col("valid_from") < F.col("since")).withColumn("valid_to", F.when(F.col("valid_to") < F.col("since"), F.col("valid_to")))
    still_open = before.where(F.col("valid_to").isNull()).select("country", "origin", F.col("valid_from").alias("opened"))
    joined = ranges.join(F.broadcast(since), "country").join(still_open, ["country", "origin"], "left").select(
        "country", "origin", F.when(F.col("valid_from") == F.col("since"), F.coalesce("opened", "valid_from"))
        .otherwise(F.col("valid_from")).alias("valid_from"), "valid_to")
    goes_on = ranges.join(F.broadcast(since), "country").where(F.col("valid_from") == F.col("since")).select(
        "country", "origin", F.lit(True).alias("goes_on"))
    ended = before.join(goes_on, ["country", "origin"], "left").where(
        F.col("valid_to").isNotNull() | F.col("goes_on").isNull()).select(
        "country", "origin", "valid_from", F.coalesce("valid_to", "since").alias("valid_to"))
    sinks.write_table(materialize(joined.unionByName(ended), "history"), history_path, ["country"], dynamic=True)
    new.select("yyyymm", "country").coalesce(1).write.mode("append").partitionBy("country").parquet(merged_path)
    return read_history(spark, history_dir)


def merge_month(sources: Sources, history_dir: str, country: str, month: str) -> DataFrame:
    """Merge ``month`` of ``country``; returns the country's history after the merge."""
    merged = _read(sources.spark, f"{history_dir.rstrip('/')}/merged_months", MERGED_SCHEMA)
    newest = merged.where(F.col("country") == country).agg(F.max("yyyymm")).first()[0]
    present = sources.field_visits.where((F.col("country") == F.lit(country)) & (F.col("yyyymm") == F.lit(month)))
    if present.first() is None:
        if newest is not None and month < newest:
            raise MonthOrderError(f"month {month} is older than merged month {newest} of {country!r}")
        raise ValueError(f"country {country!r} has no field rows in {month}")
    return merge_months(sources, history_dir, country, month).where(F.col("country") == country)
