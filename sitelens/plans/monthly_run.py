"""The monthly refresh of all countries: cohorts, six reports over them, and published files.

A run writes everything into a folder of its own and is published last, by one entry
in a list.  Readers take the newest published run, so a stop at any step leaves them
the last full one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.catalog import BASE_COHORT, DEFAULT_TECHNOLOGIES
from sitelens.functions.naming import checked_cohort_names
from sitelens.operators import cohorts as co
from sitelens.plans.cohort_pipeline import SHAPES, frames_for
from sitelens.session import materialize
from sitelens.sources import sinks
from sitelens.sources.tables import Sources

KEYS = ("country", "cohort")
LISTED = ("country string, cohort string, report string, origins long, rows long, missing long, "
          "first_month string, last_month string")


def _report_rows(name: str, frame: DataFrame) -> DataFrame:
    """Rows, missing values and months of one report for every cohort that has rows in it."""
    shape = SHAPES[name]
    month = F.col("month") if shape.has_month else F.lit(None).cast("string")
    return frame.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(shape.value).isNull()).alias("missing"),
        F.min(month).alias("first_month"), F.max(month).alias("last_month")).withColumn("report", F.lit(name))


def _publish_report(name: str, frame: DataFrame, cohorts: list[tuple[str, str]], run_dir: str) -> None:
    """One CSV and one JSON Lines file for each cohort, in month order; files without rows keep the header."""
    shape = SHAPES[name]
    order = ["month", shape.label] if shape.has_month else [shape.label]
    # All rows of a cohort's report share one task, so they make one file.
    sorted_rows = frame.repartition(*KEYS).sortWithinPartitions(*KEYS, *order)
    sorted_rows.write.partitionBy(*KEYS).option("header", True).csv(f"{run_dir}/csv/{name}")
    sorted_rows.write.partitionBy(*KEYS).option("ignoreNullFields", False).json(f"{run_dir}/json/{name}")
    filled = {tuple(row) for row in frame.select(*KEYS).distinct().collect()}
    empty = [cohort for cohort in cohorts if cohort not in filled]
    if not empty:
        return
    # A writer makes no file without rows, so the header is written as the only row.  Parts are
    # separated by a character that no column name holds, which keeps it free of quotes.
    header = ",".join(column for column in frame.columns if column not in KEYS)
    spark = frame.sparkSession
    (spark.createDataFrame([(*cohort, header) for cohort in empty], "country string, cohort string, line string")
     .coalesce(1).write.mode("append").partitionBy(*KEYS).option("sep", "\x01").csv(f"{run_dir}/csv/{name}"))
    nothing = frame.drop(*KEYS).limit(0)
    with ThreadPoolExecutor(sinks.WRITERS) as pool:
        list(pool.map(lambda cohort: nothing.write.json(
            f"{run_dir}/json/{name}/" + "/".join(f"{key}={value}" for key, value in zip(KEYS, cohort))), empty))


def monthly_run(sources: Sources, out_dir: str, technologies: list[str] | None = None, year: int = 2019) -> DataFrame:
    """Store the cohorts of every country, publish the six reports over them and list what was published.

    Files of a run: ``cohorts``, ``csv/<report>/country=…/cohort=…``, the same under ``json``, and the
    returned list as ``published``, all in ``<out_dir>/runs/<run>``.  The list has a row for each country,
    cohort and report, also where a cohort is empty.
    """
    spark = sources.spark
    techs = technologies or DEFAULT_TECHNOLOGIES
    run = sinks.new_run_id()
    run_dir = f"{out_dir.rstrip('/')}/runs/{run}"
    members = co.cohorts_of_all_countries(sources, techs)
    members.repartition("country").write.partitionBy("country").parquet(f"{run_dir}/cohorts")

    stored = read_cohorts(spark, run_dir)
    countries = sorted(row.country for row in sources.field_visits.select("country").distinct().collect())
    names = [(country, cohort) for country in countries
             for cohort in (BASE_COHORT, *checked_cohort_names(techs).values())]
    base = co.measure_cohort(stored.where(F.col("cohort") == BASE_COHORT).select("origin").distinct())
    target = co.measure_cohort_set(stored, names, base=base, keys=KEYS, is_stored=True)
    frames = {name: materialize(frame, name) for name, frame in frames_for(sources, target, None, year).items()}

    with ThreadPoolExecutor(len(frames)) as pool:
        list(pool.map(lambda item: _publish_report(*item, names, run_dir), frames.items()))
    listed = reduce(DataFrame.unionByName, (_report_rows(name, frame) for name, frame in frames.items()))
    sizes = stored.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("origins"))
    every = spark.createDataFrame([(*cohort, name) for cohort in names for name in frames],
                                  "country string, cohort string, report string")
    columns = [field.split()[0] for field in LISTED.split(", ")]
    (every.join(sizes, list(KEYS), "left").join(listed, [*KEYS, "report"], "left")
     .fillna(0, ["origins", "rows", "missing"]).select(*columns).coalesce(1).write.parquet(f"{run_dir}/published"))
    sinks.publish(spark, out_dir, run)
    return read_published(spark, out_dir)


def read_cohorts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The cohorts of all countries that a run stored."""
    return spark.read.schema("cohort string, origin string, country string").parquet(f"{run_dir}/cohorts")


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The list of what the newest published run contains."""
    run = sinks.current_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"nothing published under {out_dir}")
    return spark.read.schema(LISTED).parquet(f"{out_dir.rstrip('/')}/runs/{run}/published")
