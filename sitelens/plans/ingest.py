"""Loading raw deliveries into partitioned tables.

Every loader reads with the declared schema, splits unusable rows into a
quarantine with a reason, and writes with dynamic partition overwrite, so a
rerun replaces exactly the partitions it loads and nothing else.  Each
``*_rows`` function is the pure transformation; ``load_*`` adds the writes and
returns the stored table.  Rejected rows are kept per batch: loading a batch
again replaces its rejects, even when none are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import lab
from sitelens.functions.catalog import CATEGORIES
from sitelens.sources import sinks
from sitelens.sources.tables import Sources

_SIX_DIGITS = r"^[0-9]{6}\z"
_PARTS = ["bytesHtml", "bytesCSS", "bytesJS", "bytesImg", "bytesFont", "bytesFlash", "bytesJson", "bytesOther"]


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def _quarantine(bad: DataFrame, out_dir: str, table: str, batch: str) -> None:
    sinks.write_table(bad, f"{out_dir.rstrip('/')}/quarantine/{table}/batch={batch}")


def _store(rows: DataFrame, out_dir: str, table: str, partition_by: list[str]) -> DataFrame:
    """Replace the partitions of ``table`` that ``rows`` holds, and return the whole table."""
    path = f"{out_dir.rstrip('/')}/{table}"
    sinks.write_table(rows, path, partition_by, dynamic=True)
    # With its schema given, months in partition names stay text.
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


# -- field data ---------------------------------------------------------------------

def field_visit_reason(df: DataFrame) -> Column:
    return (F.when(F.col("country").isNull(), F.lit("null country"))
            .when(F.col("yyyymm").isNull(), F.lit("null month"))
            .when(~F.col("yyyymm").rlike(_SIX_DIGITS), F.lit("month is not six digits"))
            .when(F.col("origin").isNull(), F.lit("null origin")))


def field_visit_rows(field_visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable rows in the flat output shape, and quarantined rows with a reason."""
    good, bad = _split(field_visits, field_visit_reason(field_visits))
    good = good.select(
        "country", "yyyymm", "origin",
        F.col("effective_connection_type").getField("name").alias("connection"),
        F.col("form_factor").getField("name").alias("form_factor"),
        "first_contentful_paint")
    return good, bad


def load_field_visits(sources: Sources, out_dir: str, batch: str) -> DataFrame:
    good, bad = field_visit_rows(sources.field_visits)
    _quarantine(bad, out_dir, "field_visits", batch)
    return _store(good, out_dir, "field_visits", ["country", "yyyymm"])


def country_summary_rows(country_summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows kept unchanged (repeats and null countries included), and quarantined rows."""
    reason = (F.when(F.col("yyyymm").isNull() | ~F.col("yyyymm").rlike(_SIX_DIGITS),
                     F.lit("month is not six digits"))
              .when(F.col("origin").isNull(), F.lit("null origin")))
    return _split(country_summary, reason)


def load_country_summary(sources: Sources, out_dir: str, batch: str) -> DataFrame:
    good, bad = country_summary_rows(sources.country_summary)
    _quarantine(bad, out_dir, "country_summary", batch)
    return _store(good, out_dir, "country_summary", ["yyyymm"])


def merged_metrics(metrics_summary: DataFrame) -> DataFrame:
    """One row per month and origin: shares summed, greatest p75, source row count."""
    shares = ["fast_fcp", "avg_fcp", "slow_fcp", "fast_fid", "avg_fid", "slow_fid"]
    return metrics_summary.groupBy("yyyymm", "origin").agg(
        *[F.sum(c).alias(c) for c in shares],
        F.max("p75_fcp").alias("p75_fcp"), F.count(F.lit(1)).alias("source_rows"))


def merge_metrics(metrics_summary: DataFrame, out_dir: str) -> DataFrame:
    """Upsert by month: each delivered month replaces its partition; other months stay."""
    return _store(merged_metrics(metrics_summary), out_dir, "metrics_summary", ["yyyymm"])


# -- crawl data -----------------------------------------------------------------------

def lighthouse_score_rows(lighthouse: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed scores and passed audits per report, and null or malformed reports."""
    parsed = lab.parse_report("report", categories=lab.category_paths(), all_audits=True)
    rows = lighthouse.select("crawl_date", "client", "url", "fetched_at", "report", parsed.alias("_p"))
    reason = (F.when(F.col("report").isNull(), F.lit("null report"))
              .when(~lab.parsed_ok(F.col("_p")), F.lit("report is not a JSON object")))
    good, bad = _split(rows, reason)
    p = F.col("_p")
    passed = F.map_keys(F.map_filter(lab.audit_scores(p), lambda _k, v: lab.passes(v)))
    good = good.select(
        "crawl_date", "client", "url", "fetched_at",
        *[lab.number_or_null(lab.category_score(p, cid)).alias(cid.replace("-", "_"))
          for cid, _ in CATEGORIES],
        lab.complete(p).alias("complete"),
        F.coalesce(F.array_sort(passed), F.array().cast("array<string>")).alias("passed_audits"))
    return good, bad.select("crawl_date", "client", "url", "fetched_at", "report", "reason")


def load_lighthouse_scores(sources: Sources, out_dir: str, batch: str) -> DataFrame:
    good, bad = lighthouse_score_rows(sources.lighthouse)
    _quarantine(bad, out_dir, "lighthouse", batch)
    return _store(good, out_dir, "lighthouse_scores", ["crawl_date", "client"])


def summary_page_rows(summary_pages: DataFrame) -> DataFrame:
    """Page summaries with ``weight_ok``: does the total equal the sum of its eight parts."""
    parts = [F.col(c) for c in _PARTS]
    all_present = F.col("bytesTotal").isNotNull()
    for c in parts:
        all_present = all_present & c.isNotNull()
    total = parts[0]
    for c in parts[1:]:
        total = total + c
    return summary_pages.withColumn("weight_ok", F.when(all_present, F.col("bytesTotal") == total))


def load_summary_pages(sources: Sources, out_dir: str) -> DataFrame:
    return _store(summary_page_rows(sources.summary_pages), out_dir, "summary_pages", ["crawl_date", "client"])


def technology_rows(technologies: DataFrame) -> DataFrame:
    """Detections exactly as delivered: repeats, case and spaces kept."""
    return technologies.select("crawl_date", "client", "url", "category", "app", "info")


def load_technologies(sources: Sources, out_dir: str) -> DataFrame:
    return _store(technology_rows(sources.technologies), out_dir, "technologies", ["crawl_date", "client"])


def response_body_rows(response_bodies: DataFrame) -> DataFrame:
    """Bodies unchanged, with their length in Unicode characters."""
    return response_bodies.withColumn("body_length", F.length("body").cast("int"))


def load_response_bodies(sources: Sources, out_dir: str) -> DataFrame:
    return _store(response_body_rows(sources.response_bodies), out_dir, "response_bodies", ["crawl_date", "client"])
