"""The eight cohort reports.

Every report takes the sources and a target, which is either one measured
:class:`Cohort` or a :class:`CohortSet`.  With a set, rows are first restricted
to the base cohort (every technology cohort is a subset of it), narrowed to the
report's measures, and only then fanned out to the cohorts; the result gains the
columns that name a cohort in front.  So one scan serves all cohorts.

Reports over the same crawl table can also share one scan and one parse:
:func:`lab_rows` and :func:`home_pages` store what they need of it, to be passed as ``stored``.

Counting reports pre-aggregate per matched origin before any shuffle, so a hot
origin (a national portal) never becomes one huge partition.
"""

from __future__ import annotations

from typing import Callable, Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions import lab
from sitelens.functions.catalog import (
    BASE_COHORT,
    AUDITS,
    CATEGORIES,
    MEDIAN_HUNDREDTHS,
    RESOURCES,
    WEIGHT_PERCENTILES,
    API_PATTERNS,
)
from sitelens.functions.patterns import pattern_flags
from sitelens.functions.urls import home_page_of, origin_of_home_page, strip_trailing_slashes
from sitelens.operators.cohorts import MATCH, Cohort, CohortSet, fan_out, restrict
from sitelens.operators.quantiles import approx_ranks, exact_ranks, fraction
from sitelens.session import materialize
from sitelens.sources.periods import first_of_month, latest_crawl_date, latest_date
from sitelens.sources.tables import Sources

Target = Union[Cohort, CohortSet]


def _select(fact: DataFrame, key: Column, target: Target,
            prepare: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, list[str]]:
    """Restrict ``fact`` to the target; returns rows and the cohort grouping keys."""
    return _spread(restrict(fact, key, _base(target), prepare), target)


def _base(target: Target) -> Cohort:
    return target.base() if isinstance(target, CohortSet) else target


def _spread(rows: DataFrame, target: Target) -> tuple[DataFrame, list[str]]:
    """Rows of the base cohort dealt to the target's cohorts; returns them and the cohort grouping keys."""
    if isinstance(target, CohortSet):
        return fan_out(rows, target), list(target.keys)
    return rows, []


def with_all_cohorts(result: DataFrame, target: Target, keys: list[str],
                      spark: SparkSession) -> DataFrame:
    """For reports without a grouping key: keep every configured cohort, even empty ones."""
    if not keys:
        return result
    names = spark.createDataFrame([n if isinstance(n, tuple) else (n,) for n in target.names],
                                  ", ".join(f"{key} string" for key in keys))
    return names.join(result, keys, "left")


def resource_bytes(columns: list[str]) -> Column:
    total = None
    for c in columns:
        total = F.col(c) if total is None else total + F.col(c)
    return total


# ---------------------------------------------------------------------------
# Lab reports
# ---------------------------------------------------------------------------

def _scores(parsed: Column) -> list[Column]:
    return [lab.complete(parsed).alias("complete"),
            *[lab.hundredfold(lab.category_score(parsed, cid)).alias(label) for cid, label in CATEGORIES]]


def lab_rows(sources: Sources, target: Target, audits: bool = True) -> DataFrame:
    """What the two lab reports need of ``lighthouse``, stored after one scan and one parse.

    Mobile rows of the target's origins, slashes stripped, from first-of-month crawls and the
    newest one.  Only ``home`` rows are exact home pages; ``newest`` marks the newest crawl.
    Without ``audits``, only the category scores are kept.
    """
    newest = latest_date(sources.lighthouse, "mobile")
    lh = sources.lighthouse.where((F.col("client") == "mobile") & (first_of_month() | (F.col("crawl_date") == newest)))
    wanted = AUDITS if audits else []

    def prepare(d: DataFrame) -> DataFrame:
        parsed = lab.parse_report("report", categories=lab.category_paths(), audits=[aid for aid, _ in wanted])
        p = d.select(MATCH, "crawl_date", (F.col("url") == home_page_of(MATCH)).alias("home"),
                     (F.col("crawl_date") == newest).alias("newest"), "fetched_at", parsed.alias("_p"))
        return p.select(MATCH, "crawl_date", "home", "newest", "fetched_at", *_scores(F.col("_p")),
                        *[lab.passes(lab.audit_score(F.col("_p"), aid)).alias(label) for aid, label in wanted])

    return materialize(restrict(lh, strip_trailing_slashes("url"), _base(target), prepare), "lab-rows")


def _category_rows(sources: Sources, target: Target, crawl_filter: Column, stored: DataFrame | None):
    if stored is not None:
        return _spread(stored.where(F.col("home") & crawl_filter), target)
    lh = sources.lighthouse.where((F.col("client") == "mobile") & crawl_filter)

    def prepare(d: DataFrame) -> DataFrame:
        parsed = lab.parse_report("report", categories=lab.category_paths())
        return d.select(MATCH, "crawl_date", parsed.alias("_p")).select(MATCH, "crawl_date", *_scores(F.col("_p")))

    return _select(lh, origin_of_home_page("url"), target, prepare)


def lighthouse_monthly(sources: Sources, target: Target, exact: bool = False,
                       stored: DataFrame | None = None) -> DataFrame:
    """Monthly median (rank 0.49) of the five category scores times 100.

    Rows: mobile first-of-month crawls of the cohort's home pages; only
    complete reports count.  Columns ``month, category, score``.
    """
    rows, keys = _category_rows(sources, target, first_of_month(), stored)
    rows = rows.withColumnRenamed("crawl_date", "month")
    labels = [label for _, label in CATEGORIES]
    if exact:
        long = rows.select(*keys, "month", "complete", F.explode(F.array(*[
            F.struct(F.lit(label).alias("category"), F.col(label).alias("score")) for label in labels
        ])).alias("_s")).select(*keys, "month", "complete", "_s.category", "_s.score")
        return exact_ranks(long, [*keys, "month", "category"], "score", [("score", MEDIAN_HUNDREDTHS)],
                           label_col="_unused", value_col="score", include="complete").drop("_unused")
    # Completeness is applied inside the aggregate so the JSON parse stays
    # above the cohort join; months without a complete row are dropped after.
    wide = rows.groupBy(*keys, "month").agg(
        F.count_if("complete").alias("_complete"),
        *[F.percentile_approx(F.when(F.col("complete"), F.col(label)), fraction(MEDIAN_HUNDREDTHS))
          .alias(label) for label in labels])
    wide = wide.where(F.col("_complete") > 0).drop("_complete")
    return wide.unpivot([*keys, "month"], labels, "category", "score").select(
        *keys, "month", "category", F.col("score").cast("double").alias("score"))


def lighthouse_audits(sources: Sources, target: Target, crawl_date: str | None = None,
                      stored: DataFrame | None = None) -> DataFrame:
    """Pages of the newest mobile crawl passing each of the 33 audits; always 33 rows."""
    labels = [label for _, label in AUDITS]

    def passed(flags: DataFrame) -> DataFrame:
        return flags.groupBy(MATCH).agg(*[F.count_if(label).alias(label) for label in labels])

    def prepare(d: DataFrame) -> DataFrame:
        p = d.select(MATCH, lab.parse_report("report", audits=lab.audit_paths()).alias("_p"))
        return passed(p.select(MATCH, *[lab.passes(lab.audit_score(F.col("_p"), aid)).alias(label)
                                        for aid, label in AUDITS]))

    if stored is not None:
        rows, keys = _spread(passed(stored.where("newest")), target)
    else:
        crawl_date = crawl_date or latest_date(sources.lighthouse, "mobile")
        lh = sources.lighthouse.where((F.col("client") == "mobile") & (F.col("crawl_date") == crawl_date))
        rows, keys = _select(lh, strip_trailing_slashes("url"), target, prepare)
    wide = rows.groupBy(*keys).agg(*[F.sum(label).alias(label) for label in labels])
    wide = with_all_cohorts(wide, target, keys, sources.spark)
    long = wide.unpivot(keys, labels, "audit", "count")
    return long.select(*keys, "audit", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


# ---------------------------------------------------------------------------
# Field reports
# ---------------------------------------------------------------------------

def fcp_monthly(sources: Sources, target: Target, metric: str = "fcp") -> DataFrame:
    """Monthly fast/avg/slow shares: sums over cohort rows / distinct origins.

    ``metric`` picks the paint (``fcp``) or input-delay (``fid``) shares of the
    metrics summary; the output columns are ``month, <metric>, pct``.
    """
    shares = [f"fast_{metric}", f"avg_{metric}", f"slow_{metric}"]
    ms = sources.metrics_summary.select("yyyymm", "origin", *shares)

    def prepare(d: DataFrame) -> DataFrame:
        return d.groupBy("yyyymm", MATCH).agg(
            *[F.sum(col).alias(label) for col, label in zip(shares, ("fast", "avg", "slow"))])

    rows, keys = _select(ms, F.col("origin"), target, prepare)
    wide = rows.groupBy(*keys, "yyyymm").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(c) for c in ("fast", "avg", "slow")])
    wide = wide.select(*keys, F.col("yyyymm").alias("month"),
                       *[(F.col(c) / F.col("_n")).alias(c) for c in ("fast", "avg", "slow")])
    return wide.unpivot([*keys, "month"], ["fast", "avg", "slow"], metric, "pct").select(
        *keys, "month", metric, F.col("pct").cast("double").alias("pct"))


def _named_counts(sources: Sources, target: Target, country: str | None, struct_col: str) -> DataFrame:
    name = F.col(struct_col).getField("name").alias("name")
    fv = sources.field_visits.select(F.col("country").alias("seen_in"), "yyyymm", "origin", name)
    if country is not None:
        fv = fv.where(F.col("seen_in") == F.lit(country))

    def prepare(d: DataFrame) -> DataFrame:
        return d.groupBy(MATCH, "seen_in", "yyyymm", "name").agg(F.count("name").alias("counts"))

    rows, keys = _select(fv, F.col("origin"), target, prepare)
    if country is None:
        rows = rows.where(F.col("seen_in") == F.col("country"))
    return rows.groupBy(*keys, "yyyymm", "name").agg(F.sum("counts").alias("counts")).select(
        *keys, F.col("yyyymm").alias("month"), "name", F.col("counts").cast("long").alias("counts"))


def efconn_monthly(sources: Sources, target: Target, country: str | None) -> DataFrame:
    """Monthly row counts per effective connection type; the null group counts 0.

    Without a ``country``, each cohort counts the field rows of the country it is keyed by.
    """
    return _named_counts(sources, target, country, "effective_connection_type")


def form_factor_monthly(sources: Sources, target: Target, country: str) -> DataFrame:
    """Monthly row counts per device form factor; the null group counts 0."""
    return _named_counts(sources, target, country, "form_factor")


# ---------------------------------------------------------------------------
# Page weight reports
# ---------------------------------------------------------------------------

def home_pages(sources: Sources, target: Target) -> DataFrame:
    """The target's home pages in first-of-month mobile crawls with their bytes, stored after one scan."""
    columns = sorted({"bytesTotal", *[c for _, group in RESOURCES for c in group]})
    sp = sources.summary_pages.where((F.col("client") == "mobile") & first_of_month())
    rows = restrict(sp.select("crawl_date", "url", *columns), origin_of_home_page("url"), _base(target))
    return materialize(rows.drop("url"), "home-pages")


def _home_page_weights(sources: Sources, target: Target, crawl_filter: Column, columns: list[str],
                       stored: DataFrame | None = None):
    if stored is not None:
        return _spread(stored.where(crawl_filter).select(MATCH, "crawl_date", *columns), target)
    sp = sources.summary_pages.where((F.col("client") == "mobile") & first_of_month() & crawl_filter)
    sp = sp.select("crawl_date", "url", *columns)
    return _select(sp, origin_of_home_page("url"), target)


def page_weight_monthly(sources: Sources, target: Target, year: int = 2019,
                        exact: bool = False, stored: DataFrame | None = None) -> DataFrame:
    """Five percentiles of home-page weight in KiB per first-of-month mobile crawl of a year."""
    prefix = f"{year}_"
    rows, keys = _home_page_weights(sources, target, F.col("crawl_date").startswith(prefix),
                                    ["bytesTotal"], stored)
    rows = rows.select(*keys, F.substring("crawl_date", len(prefix) + 1, 100).alias("_d"),
                       (F.col("bytesTotal") / F.lit(1024.0)).alias("kib"))
    rows = rows.withColumn("month", F.concat(F.col("_d"), F.lit("_mobile"))).drop("_d")
    ranker = exact_ranks if exact else approx_ranks
    return ranker(rows, [*keys, "month"], "kib", WEIGHT_PERCENTILES,
                  label_col="percentile", value_col="weight")


def page_weight_by_technology(sources: Sources, target: Target) -> DataFrame:
    """Pages and exact median home-page weight in KiB per technology cohort and first-of-month mobile crawl."""
    rows, _ = _home_page_weights(sources, target, F.lit(True), ["bytesTotal"])
    rows = materialize(rows.where(F.col("cohort") != BASE_COHORT).select(
        "cohort", F.concat("crawl_date", F.lit("_mobile")).alias("month"),
        (F.col("bytesTotal") / F.lit(1024.0)).alias("kib")), "home-page-weights")
    keys = ["cohort", "month"]
    medians = exact_ranks(rows, keys, "kib", [("median", MEDIAN_HUNDREDTHS)], value_col="weight")
    pages = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("pages"))
    return pages.join(medians, keys).select(*keys, "pages", "weight")


def page_weight_med_monthly(sources: Sources, target: Target, exact: bool = False,
                            stored: DataFrame | None = None) -> DataFrame:
    """Monthly median KiB of six resource types per first-of-month mobile crawl."""
    cols = sorted({c for _, group in RESOURCES for c in group})
    rows, keys = _home_page_weights(sources, target, F.lit(True), cols, stored)
    labels = [label for label, _ in RESOURCES]
    rows = rows.select(*keys, F.concat("crawl_date", F.lit("_mobile")).alias("month"),
                       *[(resource_bytes(group) / F.lit(1024.0)).alias(label)
                         for label, group in RESOURCES])
    if exact:
        long = rows.unpivot([*keys, "month"], labels, "resources", "kib")
        return exact_ranks(long, [*keys, "month", "resources"], "kib", [("w", MEDIAN_HUNDREDTHS)],
                           label_col="_unused", value_col="weight").drop("_unused")
    wide = rows.groupBy(*keys, "month").agg(*[
        F.percentile_approx(label, fraction(MEDIAN_HUNDREDTHS)).alias(label) for label in labels])
    return wide.unpivot([*keys, "month"], labels, "resources", "weight").select(
        *keys, "month", "resources", F.col("weight").cast("double").alias("weight"))


# ---------------------------------------------------------------------------
# Crawl detections and response bodies
# ---------------------------------------------------------------------------

def cdn_share_monthly(sources: Sources, target: Target) -> DataFrame:
    """Share of cohort home pages served through each CDN, per first-of-month mobile crawl.

    Pages without a detected CDN count under ``cdn = null``.  Retried pages count
    as separate pages.
    """
    rows, keys = _home_page_weights(sources, target, F.lit(True), ["cdn"])
    counts = rows.groupBy(*keys, "crawl_date", "cdn").agg(F.count(F.lit(1)).alias("pages"))
    totals = counts.groupBy(*keys, "crawl_date").agg(F.sum("pages").alias("_all"))
    return counts.join(totals, [*keys, "crawl_date"]).select(
        *keys, F.col("crawl_date").alias("month"), "cdn", F.col("pages").cast("long"),
        (F.col("pages") / F.col("_all")).alias("share"))


def tech_used(sources: Sources, target: Target, crawl_date: str | None = None) -> DataFrame:
    """Detections per app on cohort pages in one mobile crawl (rows, not sites)."""
    crawl_date = crawl_date or latest_crawl_date(sources.lighthouse)
    tech = sources.technologies.where((F.col("crawl_date") == crawl_date) & (F.col("client") == "mobile"))

    def prepare(d: DataFrame) -> DataFrame:
        return d.groupBy(MATCH, "app").agg(F.count(F.lit(1)).alias("websites"))

    rows, keys = _select(tech.select("url", "app"), strip_trailing_slashes("url"), target, prepare)
    return rows.groupBy(*keys, "app").agg(F.sum("websites").cast("long").alias("websites")).select(
        *keys, "websites", "app")


def _api_flags(d: DataFrame, extra: list[str]) -> DataFrame:
    flagged = d.select(MATCH, *extra, *pattern_flags("body"))
    return flagged.groupBy(MATCH, *extra).agg(*[F.sum(label).alias(label) for label, _ in API_PATTERNS])


def api_adopted(sources: Sources, target: Target, crawl_date: str | None = None) -> DataFrame:
    """Response bodies of the newest mobile crawl matching each of 11 patterns; always 11 rows."""
    crawl_date = crawl_date or latest_date(sources.response_bodies, "mobile")
    rb = sources.response_bodies.where(
        (F.col("client") == "mobile") & (F.col("crawl_date") == crawl_date)).select("page", "body")
    rows, keys = _select(rb, strip_trailing_slashes("page"), target, lambda d: _api_flags(d, []))
    labels = [label for label, _ in API_PATTERNS]
    wide = rows.groupBy(*keys).agg(*[F.sum(label).alias(label) for label in labels])
    wide = with_all_cohorts(wide, target, keys, sources.spark)
    long = wide.unpivot(keys, labels, "APIs", "websites")
    return long.select(*keys, "APIs", F.coalesce("websites", F.lit(0)).cast("long").alias("websites"))


def api_adoption_monthly(sources: Sources, target: Cohort) -> DataFrame:
    """The 11 pattern counts for every crawl and client with response bodies."""
    rb = sources.response_bodies.select("crawl_date", "client", "page", "body")
    crawls = rb.select("crawl_date", "client").distinct()
    rows = restrict(rb, strip_trailing_slashes("page"), target,
                    lambda d: _api_flags(d, ["crawl_date", "client"]))
    labels = [label for label, _ in API_PATTERNS]
    wide = rows.groupBy("crawl_date", "client").agg(*[F.sum(label).alias(label) for label in labels])
    wide = crawls.join(wide, ["crawl_date", "client"], "left")
    long = wide.unpivot(["crawl_date", "client"], labels, "APIs", "websites")
    return long.select("crawl_date", "client", "APIs",
                       F.coalesce("websites", F.lit(0)).cast("long").alias("websites"))
