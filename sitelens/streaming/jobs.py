"""Structured Streaming versions of ingest and report jobs.

Every job reads a source folder of Parquet files as a stream with the declared
schema and keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off and never counts a row twice:

* appends go to Parquet file sinks, whose commit log makes them exactly-once;
* running counts are stateful aggregations in complete mode, each batch
  replacing a small result table; their state has one key per crawl, month or
  day, so it stays small however much data flows through.

``run_*`` helpers drain everything available (``availableNow``) and return the
result as a batch DataFrame.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitelens.functions.catalog import API_PATTERNS, AUDITS
from sitelens.functions.urls import strip_trailing_slashes
from sitelens.operators.cohorts import MATCH, Cohort
from sitelens.operators.crawl_analysis import LATE_AFTER_DAYS, audit_flags
from sitelens.functions import lab
from sitelens.functions.patterns import pattern_flags
from sitelens.plans.ingest import lighthouse_score_rows
from sitelens.sources.periods import crawl_midnight_seconds
from sitelens.sources.schemas import SCHEMAS


SCORES_SCHEMA = (
    "url string, fetched_at timestamp, performance double, accessibility double, "
    "best_practices double, seo double, pwa double, complete boolean, "
    "passed_audits array<string>, crawl_date string, client string")


PROFILES_SCHEMA = (
    "crawl_date string, client string, url string, pageid long, fetched_at timestamp, "
    "performance double, weight_kib double")

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# A lab report describes a page crawled at most this many days before or after it.
PAIR_WITHIN_DAYS = 30


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and writes its result."""

    checkpoint: str
    output: str


def read_stream(spark: SparkSession, folder: str, table: str, file_name: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder``, or only over its entries named like ``file_name``.

    Such an entry is one file or a table's folder of files, partitioned or not.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not file_name:
        return reader.parquet(folder)
    # The base path keeps partition values in the folders' names.  Streams take single files
    # only from a pattern, which the braces make of a plain name.
    return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{{{file_name}}}")


def on_time(time_col: str, late_after_days: int = LATE_AFTER_DAYS):
    """Rows fetched before ``late_after_days`` days after 00:00 UTC of their crawl date."""
    edge = (crawl_midnight_seconds("crawl_date") + F.lit(late_after_days * 86400)) * F.lit(1_000_000)
    return F.unix_micros(F.col(time_col)) < edge


def _cohort_side(cohort: Cohort) -> DataFrame:
    """The cohort keys, broadcast only when their measured size allows."""
    return F.broadcast(cohort.keys) if cohort.broadcastable else cohort.keys


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Let queries started inside keep their state in RocksDB, which may outgrow memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _replace_each_batch(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start_complete(agg: DataFrame, paths: StreamPaths, name: str) -> StreamingQuery:
    return (agg.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{paths.checkpoint}/{name}")
            .foreachBatch(_replace_each_batch(paths.output))
            .trigger(availableNow=True).start())


# -- ingest ----------------------------------------------------------------------------

def start_ingest_lighthouse(stream: DataFrame, paths: StreamPaths) -> list[StreamingQuery]:
    """Parse arriving reports into the score table; null or malformed ones to a quarantine."""
    good, bad = lighthouse_score_rows(stream)
    return [
        good.writeStream.format("parquet").partitionBy("crawl_date", "client")
        .option("checkpointLocation", f"{paths.checkpoint}/scores")
        .option("path", f"{paths.output}/scores").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine")
        .option("path", f"{paths.output}/quarantine").trigger(availableNow=True).start(),
    ]


def run_ingest_lighthouse(spark: SparkSession, folder: str, paths: StreamPaths,
                          file_name: str | None = None) -> DataFrame:
    for query in start_ingest_lighthouse(read_stream(spark, folder, "lighthouse", file_name), paths):
        _drain(query)
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{paths.output}/scores").select(
        "crawl_date", "client", "url", "fetched_at", "performance", "accessibility", "best_practices",
        "seo", "pwa", "complete", "passed_audits")


def start_technology_dedup(stream: DataFrame, paths: StreamPaths) -> StreamingQuery:
    """Append each distinct detection row once; later repeats add nothing."""
    cols = ["crawl_date", "client", "url", "category", "app", "info"]
    with _state_on_disk(stream.sparkSession):
        return (stream.select(*cols).dropDuplicates(cols).writeStream.format("parquet")
                .partitionBy("crawl_date", "client")
                .option("checkpointLocation", f"{paths.checkpoint}/dedup")
                .option("path", paths.output).trigger(availableNow=True).start())


def run_technology_dedup(spark: SparkSession, folder: str, paths: StreamPaths,
                         file_name: str | None = None) -> DataFrame:
    _drain(start_technology_dedup(read_stream(spark, folder, "technologies", file_name), paths))
    return spark.read.schema(SCHEMAS["technologies"]).parquet(paths.output).select(
        "crawl_date", "client", "url", "category", "app", "info")


def start_page_profiles(reports: DataFrame, pages: DataFrame, paths: StreamPaths,
                        disorder: str = "30 days") -> StreamingQuery:
    """Pair each lab report with the pages of its crawl, client and url fetched within 30 days of it.

    Either side may arrive first.  Rows wait for partners in narrow form, without the report's
    text, and are forgotten once both streams are past their 30 days.  ``disorder`` is how far
    behind the newest row of its stream a row may still arrive: older ones are left out.
    Repeated reports and retried pages each form their own pairs.
    """
    parsed = reports.where(F.col("url").isNotNull()).select(
        "crawl_date", "client", "url", "fetched_at", lab.parse_report("report", categories=["performance"]).alias("_p"))
    reports = parsed.select(
        "crawl_date", "client", "url", "fetched_at",
        lab.hundredfold(lab.category_score(F.col("_p"), "performance")).alias("performance")
    ).withWatermark("fetched_at", disorder)
    pages = pages.select(
        F.col("crawl_date").alias("_crawl"), F.col("client").alias("_client"), F.col("url").alias("_url"), "pageid",
        "started_at", (F.col("bytesTotal") / F.lit(1024.0)).alias("weight_kib")).withWatermark("started_at", disorder)
    within = F.expr(f"INTERVAL {PAIR_WITHIN_DAYS} DAYS")
    pairs = reports.join(pages, (
        (F.col("crawl_date") == F.col("_crawl")) & (F.col("client") == F.col("_client")) & (F.col("url") == F.col("_url"))
        & (F.col("started_at") >= F.col("fetched_at") - within) & (F.col("started_at") <= F.col("fetched_at") + within)))
    with _state_on_disk(reports.sparkSession):
        return (pairs.select("crawl_date", "client", "url", "pageid", "fetched_at", "performance", "weight_kib")
                .writeStream.format("parquet").partitionBy("crawl_date", "client")
                .option("checkpointLocation", f"{paths.checkpoint}/profiles")
                .option("path", paths.output).trigger(availableNow=True).start())


def run_page_profiles(spark: SparkSession, reports_folder: str, pages_folder: str, paths: StreamPaths,
                      reports_file: str | None = None, pages_file: str | None = None,
                      disorder: str = "30 days") -> DataFrame:
    _drain(start_page_profiles(read_stream(spark, reports_folder, "lighthouse", reports_file),
                               read_stream(spark, pages_folder, "summary_pages", pages_file), paths, disorder))
    return spark.read.schema(PROFILES_SCHEMA).parquet(paths.output)


# -- running counts ----------------------------------------------------------------------

def start_audit_counts(stream: DataFrame, cohort: Cohort, paths: StreamPaths) -> StreamingQuery:
    """Per-crawl audit pass counts of on-time mobile cohort rows."""
    rows = (stream.where((F.col("client") == "mobile") & on_time("fetched_at"))
            .withColumn(MATCH, strip_trailing_slashes("url"))
            .join(_cohort_side(cohort), MATCH, "left_semi"))
    parsed = rows.select("crawl_date", lab.parse_report("report", audits=lab.audit_paths()).alias("_p"))
    flags = parsed.select("crawl_date", *audit_flags(F.col("_p")))
    agg = flags.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("pages"), *[F.sum(label).alias(label) for _, label in AUDITS])
    return _start_complete(agg, paths, "audit_counts")


def run_audit_counts(spark: SparkSession, folder: str, cohort: Cohort, paths: StreamPaths,
                     file_name: str | None = None) -> DataFrame:
    _drain(start_audit_counts(read_stream(spark, folder, "lighthouse", file_name), cohort, paths))
    labels = [label for _, label in AUDITS]
    wide = spark.read.parquet(paths.output)
    return wide.unpivot(["crawl_date", "pages"], labels, "audit", "count").select(
        "crawl_date", "audit", F.col("pages").cast("long"), F.col("count").cast("long"))


def start_efconn_counts(stream: DataFrame, cohort: Cohort, country: str, paths: StreamPaths) -> StreamingQuery:
    """Monthly connection-type counts of a country's cohort rows."""
    rows = (stream.where(F.col("country") == F.lit(country))
            .withColumn(MATCH, F.col("origin"))
            .join(_cohort_side(cohort), MATCH, "left_semi")
            .select("yyyymm", F.col("effective_connection_type").getField("name").alias("name")))
    agg = rows.groupBy("yyyymm", "name").agg(F.count("name").alias("counts"))
    return _start_complete(agg, paths, "efconn_counts")


def run_efconn_counts(spark: SparkSession, folder: str, cohort: Cohort, country: str,
                      paths: StreamPaths, file_name: str | None = None) -> DataFrame:
    _drain(start_efconn_counts(read_stream(spark, folder, "field_visits", file_name), cohort, country, paths))
    return spark.read.parquet(paths.output).select(
        F.col("yyyymm").alias("month"), "name", F.col("counts").cast("long"))


def start_api_adoption(stream: DataFrame, cohort: Cohort, paths: StreamPaths) -> StreamingQuery:
    """Web-API pattern counts per crawl and client over on-time cohort bodies.

    Every crawl and client with on-time rows gets counts, zeros included, so
    cohort membership is a flag from a left join rather than a filter.
    """
    members = _cohort_side(cohort).withColumn("_member", F.lit(1))
    rows = (stream.where(on_time("fetched_at"))
            .withColumn(MATCH, strip_trailing_slashes("page"))
            .join(members, MATCH, "left")
            .select("crawl_date", "client", F.coalesce("_member", F.lit(0)).alias("_member"),
                    *pattern_flags("body")))
    agg = rows.groupBy("crawl_date", "client").agg(
        *[F.sum(F.col(label) * F.col("_member")).alias(label) for label, _ in API_PATTERNS])
    return _start_complete(agg, paths, "api_adoption")


def run_api_adoption(spark: SparkSession, folder: str, cohort: Cohort, paths: StreamPaths,
                     file_name: str | None = None) -> DataFrame:
    _drain(start_api_adoption(read_stream(spark, folder, "response_bodies", file_name), cohort, paths))
    labels = [label for label, _ in API_PATTERNS]
    return spark.read.parquet(paths.output).unpivot(
        ["crawl_date", "client"], labels, "APIs", "websites").select(
        "crawl_date", "client", "APIs", F.col("websites").cast("long"))


def start_crawl_daily(stream: DataFrame, paths: StreamPaths) -> StreamingQuery:
    """Pages and bytes per UTC day of crawl time and client; late rows still count."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("started_at")) / F.lit(86400)).cast("int"))
    agg = stream.groupBy(day.alias("day"), "client").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("bytesTotal").alias("bytes"))
    return _start_complete(agg, paths, "crawl_daily")


def run_crawl_daily(spark: SparkSession, folder: str, paths: StreamPaths,
                    file_name: str | None = None) -> DataFrame:
    _drain(start_crawl_daily(read_stream(spark, folder, "summary_pages", file_name), paths))
    return spark.read.parquet(paths.output).select(
        "day", "client", F.col("pages").cast("long"), F.col("bytes").cast("long"))
