"""Paint times over any span of months, answered from stored monthly summaries.

A summary holds two sketches of one country's local sites in one month: of their 75th
percentile paint times, and of the sites themselves.  Sketches of several months merge into
that of the span, so a question about years of history reads a few kilobytes a month.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.operators.cohorts import local_by_month
from sitelens.operators.quantiles import fraction
from sitelens.plans.ingest import merged_metrics
from sitelens.session import materialize
from sitelens.sources import sinks
from sitelens.sources.tables import Sources

STORED = "country string, readings long, times binary, sites binary, yyyymm string"
# Ranks are right to about 0.3 percent of the readings, distinct sites to about 1 percent.
TIMES_SIZE = 1000
SITES_LOG_SIZE = 14
SPAN_RANKS = [("median_ms", 49), ("p75_ms", 74), ("p95_ms", 94)]


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row per country and month; none before the first update."""
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as error:
        if not sinks.is_missing_path(error):
            raise
        return spark.createDataFrame([], STORED)


def add_new_months(sources: Sources, path: str) -> list[str]:
    """Summarize every country's months that are not stored yet; only those months are read.

    Returns the months read.  A month without readings is stored too, so it is read only once.
    """
    spark = sources.spark
    stored = read_summaries(spark, path).select("country", "yyyymm")
    present = sources.field_visits.select("country", "yyyymm").distinct()
    # One row per country and month.
    new = materialize(present.join(stored, ["country", "yyyymm"], "left_anti"), "new-months")
    months = sorted(row.yyyymm for row in new.select("yyyymm").distinct().collect())
    if not months:
        return []
    wanted = F.col("yyyymm").isin(months)
    local = local_by_month(sources.field_visits.where(wanted), sources.country_summary.where(wanted))
    times = merged_metrics(sources.metrics_summary.where(wanted)).where(F.col("p75_fcp").isNotNull())
    summaries = local.join(times, ["yyyymm", "origin"]).groupBy("country", "yyyymm").agg(
        F.count(F.lit(1)).alias("readings"),
        F.kll_sketch_agg_double(F.col("p75_fcp").cast("double"), TIMES_SIZE).alias("times"),
        F.theta_sketch_agg("origin", SITES_LOG_SIZE).alias("sites"))
    (new.join(summaries, ["country", "yyyymm"], "left").fillna(0, ["readings"]).repartition("yyyymm")
     .write.mode("append").partitionBy("yyyymm").parquet(path))
    return months


def paint_time_spans(summaries: DataFrame) -> DataFrame:
    """Readings, sites and three paint-time ranks for every span between two months of a country.

    Each first month's sketches grow month by month, so a country with m months needs m * m / 2 merges.
    """
    months = summaries.where(F.col("readings") > 0)
    firsts = months.select("country", F.col("yyyymm").alias("first_month"))
    growing = Window.partitionBy("country", "first_month").orderBy("yyyymm").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans = firsts.join(months, "country").where(F.col("first_month") <= F.col("yyyymm")).select(
        "country", "first_month", F.col("yyyymm").alias("last_month"), F.sum("readings").over(growing).alias("readings"),
        F.kll_merge_agg_double("times", TIMES_SIZE).over(growing).alias("times"),
        F.theta_union_agg("sites", SITES_LOG_SIZE).over(growing).alias("sites"))
    return spans.select(
        "country", "first_month", "last_month", "readings", F.theta_sketch_estimate("sites").alias("sites"),
        *[F.kll_sketch_get_quantile_double("times", F.lit(fraction(h))).alias(label) for label, h in SPAN_RANKS])


def paint_time_any_period(sources: Sources, out_dir: str) -> DataFrame:
    """Bring the stored summaries up to date and answer every span of months from them alone."""
    path = f"{out_dir.rstrip('/')}/paint_summaries"
    add_new_months(sources, path)
    return paint_time_spans(read_summaries(sources.spark, path))
