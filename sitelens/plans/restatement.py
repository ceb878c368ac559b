"""Published monthly lab scores, restated once late reports have arrived.

Scores are stored per country and month, as published without late reports and as they
stand now.  A restatement replaces only the months whose scores change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.catalog import CATEGORIES, MEDIAN_HUNDREDTHS
from sitelens.operators import cohorts as co
from sitelens.operators import reports as rp
from sitelens.operators.quantiles import exact_ranks
from sitelens.session import materialize
from sitelens.sources import sinks
from sitelens.sources.tables import Sources
from sitelens.streaming.jobs import on_time

MONTH = ["country", "month"]
KEYS = [*MONTH, "category"]
STORED = "category string, published double, score double, country string, month string"


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The stored scores: ``published`` without late reports, ``score`` as it stands now; none before the first run."""
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as error:
        if not sinks.is_missing_path(error):
            raise
        return spark.createDataFrame([], STORED)


def score_rows(sources: Sources) -> DataFrame:
    """Category scores of every complete report on a local site's home page, and whether it came late.

    Each country has its own local sites, those of its newest field month.
    """
    local = materialize(co.local_origins_all_countries(sources.field_visits, sources.country_summary).select(
        "country", "origin"), "local-origins")
    base = co.measure_cohort(local.select("origin").distinct())
    target = co.measure_cohort_set(local, [], base=base, keys=("country",), is_stored=True)
    rows = rp.lab_rows(sources, target, audits=False).where(F.col("home") & F.col("complete")
                                                            & F.col("crawl_date").endswith("01"))
    return co.fan_out(rows, target).select(
        "country", F.col("crawl_date").alias("month"), (~on_time("fetched_at")).alias("is_late"),
        *[label for _, label in CATEGORIES])


def _medians(rows: DataFrame, name: str) -> DataFrame:
    long = rows.unpivot(MONTH, [label for _, label in CATEGORIES], "category", "value")
    return exact_ranks(long, KEYS, "value", [("median", MEDIAN_HUNDREDTHS)], value_col=name).select(*KEYS, name)


def publish_scores(rows: DataFrame, path: str) -> None:
    """Store the scores of every country and month not stored yet, from reports that came in time."""
    stored = read_scores(rows.sparkSession, path).select(*MONTH).distinct()
    new = rows.where(~F.col("is_late")).join(stored, MONTH, "left_anti")
    scores = _medians(new, "published").withColumn("score", F.col("published"))
    scores.repartition(*MONTH).write.mode("append").partitionBy(*MONTH).parquet(path)


def restate_scores(rows: DataFrame, path: str) -> DataFrame:
    """Bring the stored scores up to date with late reports; returns what each affected month had and has.

    A month is affected when a complete report of it came late.  Partitions whose scores stay
    the same are not written, so a second restatement touches no file.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("pages"), F.count_if("is_late").alias("late"))
    affected = materialize(counts.where(F.col("late") > 0), "affected-months")
    restated = _medians(rows.join(affected, MONTH, "left_semi"), "restated")
    # Stored before the table it reads is changed.
    result = materialize(restated.join(affected, MONTH).join(read_scores(spark, path), KEYS, "left"), "restated")
    changed = result.where(~F.col("score").eqNullSafe(F.col("restated"))).select(*MONTH).distinct()
    replaced = result.join(changed, MONTH, "left_semi").select(
        "category", "published", F.col("restated").alias("score"), *MONTH)
    sinks.write_table(replaced, path, MONTH, dynamic=True)
    return result.select(*KEYS, "pages", "late", "published", "restated")


def restate_lab_scores(sources: Sources, out_dir: str) -> DataFrame:
    """Publish monthly lab scores of all countries where needed, then restate those with late reports."""
    path = f"{out_dir.rstrip('/')}/lab_scores"
    rows = materialize(score_rows(sources), "score-rows")
    publish_scores(rows, path)
    return restate_scores(rows, path)
