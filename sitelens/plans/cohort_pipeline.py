"""The two multi-cohort jobs: building cohorts and exporting cohort reports.

``build_cohorts`` finds a country's newest field month and crawl, stores the
appearance counts and one ``cohorts`` partition per country.
``cohort_reports`` runs six reports once each over all cohorts of a country
(one scan per report, grouped by cohort) and can export every report and
cohort as CSV and JSON Lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.catalog import BASE_COHORT, DEFAULT_TECHNOLOGIES
from sitelens.functions.naming import checked_cohort_names
from sitelens.operators import cohorts as co
from sitelens.operators import reports as rp
from sitelens.session import materialize
from sitelens.sources import sinks
from sitelens.sources.tables import Sources


def build_cohorts(sources: Sources, country: str, technologies: list[str] | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """``(country, cohort, origin)`` for the base cohort and each technology cohort.

    With ``out_dir``, also stores ``origin_appearances`` for the month used and
    replaces the ``cohorts/country=<P>`` partition, so cohorts that became
    empty disappear.  Raises when the country has no field rows or two cohort
    names coincide.
    """
    techs = technologies or DEFAULT_TECHNOLOGIES
    plan = co.plan_cohorts(sources, country, techs)
    members = plan.cohorts.members.select(F.lit(country).alias("country"), "cohort", "origin")
    if out_dir:
        base = out_dir.rstrip("/")
        appearances = co.appearances_in(sources.country_summary, plan.field_month)
        sinks.write_table(appearances, f"{base}/origin_appearances")
        sinks.write_table(members.drop("country"), f"{base}/cohorts/country={country}")
    return members


def read_cohorts(spark, out_dir: str, country: str) -> DataFrame:
    """The stored cohorts of one country."""
    return (spark.read.parquet(f"{out_dir.rstrip('/')}/cohorts")
            .where(F.col("country") == country).select("country", "cohort", "origin"))


@dataclass(frozen=True)
class ReportShape:
    """A report's own output columns."""

    label: str
    value: str
    has_month: bool = True


SHAPES: dict[str, ReportShape] = {
    "lighthouse_monthly": ReportShape("category", "score"),
    "efconn_monthly": ReportShape("name", "counts"),
    "fcp_monthly": ReportShape("fcp", "pct"),
    "page_weight_monthly": ReportShape("percentile", "weight"),
    "page_weight_med_monthly": ReportShape("resources", "weight"),
    "lighthouse_audits": ReportShape("audit", "count", has_month=False),
}


def frames_for(sources: Sources, target: co.CohortSet, country: str | None, year: int) -> dict[str, DataFrame]:
    """The six reports for every cohort of ``target``; each crawl table is scanned and parsed once."""
    lab_rows, pages = rp.lab_rows(sources, target), rp.home_pages(sources, target)
    return {
        "lighthouse_monthly": rp.lighthouse_monthly(sources, target, stored=lab_rows),
        "efconn_monthly": rp.efconn_monthly(sources, target, country),
        "fcp_monthly": rp.fcp_monthly(sources, target),
        "page_weight_monthly": rp.page_weight_monthly(sources, target, year, stored=pages),
        "page_weight_med_monthly": rp.page_weight_med_monthly(sources, target, stored=pages),
        "lighthouse_audits": rp.lighthouse_audits(sources, target, stored=lab_rows),
    }


def report_frames(sources: Sources, country: str, technologies: list[str] | None = None,
                  year: int = 2019) -> dict[str, DataFrame]:
    """Each of the six reports computed for every cohort of a country at once (leading ``cohort`` column)."""
    plan = co.plan_cohorts(sources, country, technologies or DEFAULT_TECHNOLOGIES)
    return frames_for(sources, plan.cohorts, country, year)


def stack_reports(frames: dict[str, DataFrame]) -> DataFrame:
    """One long frame ``(report, cohort, month, label, value)``."""
    parts = []
    for name, frame in frames.items():
        shape = SHAPES[name]
        month = F.col("month") if shape.has_month else F.lit(None).cast("string")
        parts.append(frame.select(
            F.lit(name).alias("report"), "cohort", month.alias("month"),
            F.col(shape.label).cast("string").alias("label"),
            F.col(shape.value).cast("double").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cohort_reports(sources: Sources, country: str, technologies: list[str] | None = None,
                   year: int = 2019, out_dir: str | None = None) -> DataFrame:
    """All six reports for every cohort of a country, stacked; exports them with ``out_dir``."""
    frames = report_frames(sources, country, technologies, year)
    if out_dir:
        frames = {name: materialize(frame, name) for name, frame in frames.items()}
        export_reports(frames, technologies, out_dir)
    return stack_reports(frames)


def export_name(report: str, cohort: str) -> str:
    return report if cohort == BASE_COHORT else f"{report}_{cohort}"


def export_cohort_reports(sources: Sources, country: str, out_dir: str,
                          technologies: list[str] | None = None, year: int = 2019) -> str:
    """Compute each report once and export it per cohort; returns the published run id."""
    frames = {name: materialize(frame, name) for name, frame in
              report_frames(sources, country, technologies, year).items()}
    return export_reports(frames, technologies, out_dir)


def export_reports(frames: dict[str, DataFrame], technologies: list[str] | None, out_dir: str) -> str:
    """Export one CSV and one JSON Lines output per report and cohort; returns the published run id."""
    names = [BASE_COHORT, *checked_cohort_names(technologies or DEFAULT_TECHNOLOGIES).values()]
    exports: dict[str, DataFrame] = {}
    for report, frame in frames.items():
        for cohort in names:
            exports[export_name(report, cohort)] = frame.where(F.col("cohort") == cohort).drop("cohort")
    return sinks.export_frames(exports, out_dir)
