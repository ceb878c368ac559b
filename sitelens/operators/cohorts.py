"""Local origins and technology cohorts, and restricting facts to a cohort.

An origin is *local* to country P in month M when P's field data lists it in M
and the country-origin list of M has exactly one row for it with a non-null
country.  Rows are counted, not countries, so a repeated row makes a site
non-local.  The *base cohort* ``origins`` holds P's local origins in its newest
field month; a *technology cohort* holds the base-cohort origins whose home
page shows that technology in the newest crawl.

Cohorts are small next to the facts they select from, but their size is not
bounded in advance, so :func:`measure_cohort` materializes a cohort and
measures it.  :func:`restrict` then broadcasts it only under the byte limit;
beyond it, the fact is narrowed to the needed measures first and joined by a
shuffle, so documents never cross the network.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.catalog import BASE_COHORT
from sitelens.functions.naming import checked_cohort_names, cohort_name_col
from sitelens.functions.urls import strip_trailing_slashes
from sitelens.session import materialize
from sitelens.sources.periods import latest_crawl_date, latest_field_month
from sitelens.sources.sinks import current_run, new_run_id, publish
from sitelens.sources.tables import Sources

# Broadcast a cohort only when its measured size stays under this many bytes.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48

MATCH = "match_origin"


# ---------------------------------------------------------------------------
# Appearances and local origins
# ---------------------------------------------------------------------------

def appearances_in(country_summary: DataFrame, month: str) -> DataFrame:
    """``(origin, appearances)`` for one month: rows with a non-null country."""
    return (country_summary.where(F.col("yyyymm") == F.lit(month))
            .groupBy("origin").agg(F.count("country").alias("appearances")))


def origin_appearances(field_visits: DataFrame, country_summary: DataFrame,
                       country: str, month: str | None = None) -> DataFrame:
    """How often each origin is listed across countries in P's newest field month."""
    month = month or latest_field_month(field_visits, country)
    return appearances_in(country_summary, month)


def local_origins(field_visits: DataFrame, country_summary: DataFrame, country: str,
                  month: str | None = None) -> DataFrame:
    """Distinct origins of P's field rows in month M that appear exactly once in M."""
    month = month or latest_field_month(field_visits, country)
    single = appearances_in(country_summary, month).where(F.col("appearances") == 1)
    seen = (field_visits.where((F.col("country") == F.lit(country)) & (F.col("yyyymm") == F.lit(month)))
            .select("origin").distinct())
    return seen.join(single, "origin", "left_semi")


def local_by_month(field_visits: DataFrame, country_summary: DataFrame,
                   countries: list[str] | None = None) -> DataFrame:
    """``(country, yyyymm, origin)``: local origins of every country and month.

    One pass over each source: appearances for every month at once, then a
    join on ``(yyyymm, origin)``.
    """
    field = field_visits
    if countries is not None:
        field = field.where(F.col("country").isin(countries))
    seen = field.select("country", "yyyymm", "origin").distinct()
    single = (country_summary.groupBy("yyyymm", "origin")
              .agg(F.count("country").alias("appearances"))
              .where(F.col("appearances") == 1).select("yyyymm", "origin"))
    return seen.join(single, ["yyyymm", "origin"], "left_semi")


def latest_months(field_visits: DataFrame) -> DataFrame:
    """``(country, yyyymm)``: each country's newest field month."""
    return field_visits.groupBy("country").agg(F.max("yyyymm").alias("yyyymm"))


def local_origins_all_countries(field_visits: DataFrame, country_summary: DataFrame) -> DataFrame:
    """``(country, yyyymm, origin)``: every country's base cohort in its own newest month."""
    newest = latest_months(field_visits)
    # One row per country: a bounded, tiny side.
    field = field_visits.join(F.broadcast(newest), ["country", "yyyymm"], "left_semi")
    months = newest.select("yyyymm").distinct()
    listed = country_summary.join(F.broadcast(months), "yyyymm", "left_semi")
    seen = field.select("country", "yyyymm", "origin").distinct()
    single = (listed.groupBy("yyyymm", "origin").agg(F.count("country").alias("appearances"))
              .where(F.col("appearances") == 1).select("yyyymm", "origin"))
    return seen.join(single, ["yyyymm", "origin"], "left_semi").select("country", "yyyymm", "origin")


def technology_matches(technologies: DataFrame, crawl_date: str,
                       technologies_wanted: list[str]) -> DataFrame:
    """``(app, match_origin)`` detections of the wanted apps in one crawl, any client."""
    return (technologies.where((F.col("crawl_date") == F.lit(crawl_date))
                               & F.col("app").isin(technologies_wanted))
            .select("app", strip_trailing_slashes("url").alias(MATCH)))


def technology_origins(base: DataFrame, technologies: DataFrame, crawl_date: str,
                       technologies_wanted: list[str]) -> DataFrame:
    """``(app, cohort, origin)``: base-cohort origins whose home page shows each app."""
    checked_cohort_names(technologies_wanted)
    hits = technology_matches(technologies, crawl_date, technologies_wanted)
    return (hits.join(base.select(F.col("origin").alias(MATCH)), MATCH, "left_semi")
            .select("app", cohort_name_col("app").alias("cohort"), F.col(MATCH).alias("origin"))
            .distinct())


def cohorts_of_all_countries(sources: Sources, technologies_wanted: list[str]) -> DataFrame:
    """``(country, cohort, origin)``: the base and technology cohorts of every country with field data."""
    checked_cohort_names(technologies_wanted)
    base = local_origins_all_countries(sources.field_visits, sources.country_summary).select("country", "origin")
    hits = technology_matches(sources.technologies, latest_crawl_date(sources.lighthouse), technologies_wanted)
    by_technology = base.join(hits.distinct().withColumnRenamed(MATCH, "origin"), "origin").select(
        "country", cohort_name_col("app").alias("cohort"), "origin")
    return base.select("country", F.lit(BASE_COHORT).alias("cohort"), "origin").unionByName(by_technology)


# ---------------------------------------------------------------------------
# Measured cohorts and restriction
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Cohort:
    """A materialized set of origins with a measured size."""

    origins: DataFrame
    size: int
    approx_bytes: int
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES

    @property
    def broadcastable(self) -> bool:
        return self.approx_bytes <= self.max_broadcast_bytes

    @property
    def keys(self) -> DataFrame:
        return self.origins.select(F.col("origin").alias(MATCH))


@dataclass(frozen=True)
class CohortSet:
    """Several cohorts: ``members`` has the ``keys`` that name a cohort, and ``origin``.

    ``names`` lists the keys' values of every cohort, also of those without members.
    """

    members: DataFrame
    names: list[str] | list[tuple[str, ...]]
    size: int
    approx_bytes: int
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
    base_cohort: Cohort | None = None
    keys: tuple[str, ...] = ("cohort",)

    @property
    def broadcastable(self) -> bool:
        return self.approx_bytes <= self.max_broadcast_bytes

    def base(self) -> Cohort:
        """The base cohort; every technology cohort is a subset of it."""
        if self.base_cohort is not None:
            return self.base_cohort
        # Bounded by the whole set's measured size.
        origins = self.members.where(F.col("cohort") == BASE_COHORT).select("origin")
        return Cohort(origins, self.size, self.approx_bytes, self.max_broadcast_bytes)


def _measure(df: DataFrame, text_cols: list[str], is_stored: bool = False) -> tuple[DataFrame, int, int]:
    """Store ``df`` unless it reads a stored table, then count the stored rows and text bytes."""
    stored = df if is_stored else materialize(df, "cohort")
    size_expr = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in text_cols), F.lit(0))
    row = stored.agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum(size_expr), F.lit(0)).alias("b")).first()
    n, b = int(row["n"]), int(row["b"])
    return stored, n, b + n * _ROW_OVERHEAD_BYTES


def measure_cohort(origins: DataFrame,
                   max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> Cohort:
    """Store a one-column ``origin`` frame and measure it."""
    stored, n, b = _measure(origins.select("origin"), ["origin"])
    return Cohort(stored, n, b, max_broadcast_bytes)


def measure_cohort_set(members: DataFrame, names: list[str] | list[tuple[str, ...]],
                       max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                       base: Cohort | None = None, keys: tuple[str, ...] = ("cohort",),
                       is_stored: bool = False) -> CohortSet:
    columns = [*keys, "origin"]
    stored, n, b = _measure(members.select(*columns), columns, is_stored)
    return CohortSet(stored, names, n, b, max_broadcast_bytes, base, keys)


def stored_cohort(spark: SparkSession, path: str, build: Callable[[], Cohort]) -> Cohort:
    """The cohort kept under ``path``; built and kept there first if none was completed."""
    kept = current_run(spark, path)
    if kept is None:
        kept = new_run_id()
        build().origins.write.parquet(f"{path}/{kept}")
        publish(spark, path, kept)
    return measure_cohort(spark.read.schema("origin string").parquet(f"{path}/{kept}"))


def restrict(fact: DataFrame, key: Column, cohort: Cohort,
             prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Keep fact rows whose ``key`` equals a cohort origin; adds ``match_origin``.

    ``prepare`` narrows the rows to the measures a report needs (for example,
    parses a JSON report).  With a broadcast cohort it runs after the join, so
    only cohort rows are parsed; otherwise it runs before the shuffle, so only
    narrow columns move.  It must keep ``match_origin``.
    """
    keyed = fact.withColumn(MATCH, key)
    prep = prepare or (lambda d: d)
    if cohort.broadcastable:
        return prep(keyed.join(F.broadcast(cohort.keys), MATCH, "left_semi"))
    return prep(keyed.where(F.col(MATCH).isNotNull())).join(cohort.keys, MATCH, "left_semi")


def fan_out(rows: DataFrame, cohorts: CohortSet) -> DataFrame:
    """Attach the cohort's keys to rows carrying ``match_origin``, one copy per cohort."""
    members = cohorts.members.select(*cohorts.keys, F.col("origin").alias(MATCH))
    if cohorts.broadcastable:
        members = F.broadcast(members)
    return rows.join(members, MATCH)


# ---------------------------------------------------------------------------
# Building the cohorts of one country
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class CohortPlan:
    """The periods and cohorts of one country."""

    country: str
    field_month: str
    crawl_date: str
    base: Cohort
    cohorts: CohortSet


def base_cohort(sources: Sources, country: str, month: str | None = None,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> Cohort:
    """The measured base cohort of ``country``."""
    return measure_cohort(
        local_origins(sources.field_visits, sources.country_summary, country, month),
        max_broadcast_bytes)


def cohort_members(base: DataFrame, technologies: DataFrame, crawl_date: str,
                   technologies_wanted: list[str]) -> DataFrame:
    """``(cohort, origin)`` for the base cohort and every technology cohort."""
    tech = technology_origins(base, technologies, crawl_date, technologies_wanted)
    return (base.select(F.lit(BASE_COHORT).alias("cohort"), "origin")
            .unionByName(tech.select("cohort", "origin")))


def plan_cohorts(sources: Sources, country: str, technologies_wanted: list[str],
                 max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> CohortPlan:
    """Find the periods, then build and measure all cohorts of ``country``."""
    names = checked_cohort_names(technologies_wanted)
    month = latest_field_month(sources.field_visits, country)
    crawl = latest_crawl_date(sources.lighthouse)
    base = base_cohort(sources, country, month, max_broadcast_bytes)
    members = cohort_members(base.origins, sources.technologies, crawl, technologies_wanted)
    cohorts = measure_cohort_set(members, [BASE_COHORT, *names.values()], max_broadcast_bytes, base)
    return CohortPlan(country, month, crawl, base, cohorts)

