"""Runnable jobs: each takes a session and the folder holding the source tables.

Every function here reads ``<base_dir>/<table>.parquet`` through
:class:`~sitelens.sources.tables.Sources` and returns a lazy DataFrame; only
period lookups and cohort materialization run eagerly.  Parameters default to
the sample configuration (country ``id`` and six technologies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.functions.catalog import DEFAULT_COUNTRY, DEFAULT_TECHNOLOGIES
from sitelens.operators import clustering, graph, learning
from sitelens.operators import cohorts as co
from sitelens.operators import crawl_analysis as ca
from sitelens.operators import field_analysis as fa
from sitelens.operators import reports as rp
from sitelens.operators import scorecards as sc
from sitelens.operators import technology_history as th
from sitelens.plans import cohort_pipeline, history, ingest, paint_summaries, restatement
from sitelens.plans import monthly_run as monthly
from sitelens.session import scratch_path
from sitelens.sources import periods, sinks
from sitelens.sources.tables import Sources
from sitelens.streaming import jobs as sj
from sitelens.streaming.jobs import StreamPaths


def _sources(spark: SparkSession, base_dir: str) -> Sources:
    return Sources.from_dir(spark, base_dir)


def _base(src: Sources, country: str) -> co.Cohort:
    return co.base_cohort(src, country)


# -- periods and cohorts ----------------------------------------------------

def latest_field_month(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Newest month with field data for a country."""
    return periods.latest_field_month_frame(_sources(spark, base_dir).field_visits, country)


def latest_crawl_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest lab crawl date over all clients."""
    return periods.latest_crawl_date_frame(_sources(spark, base_dir).lighthouse)


def origin_appearances(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per origin, rows with a country in the country-origin list of P's newest field month."""
    src = _sources(spark, base_dir)
    return co.origin_appearances(src.field_visits, src.country_summary, country)


def local_origins(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The base cohort: P's origins listed in exactly one country in its newest month."""
    src = _sources(spark, base_dir)
    return co.local_origins(src.field_visits, src.country_summary, country)


def technology_origins(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                       technologies: list[str] | None = None) -> DataFrame:
    """Base-cohort origins per technology detected on their home page in the newest crawl."""
    src = _sources(spark, base_dir)
    base = _base(src, country)
    crawl = periods.latest_crawl_date(src.lighthouse)
    return co.technology_origins(base.origins, src.technologies, crawl,
                                 technologies or DEFAULT_TECHNOLOGIES)


def local_origins_all_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every country's base cohort, each in its own newest field month."""
    src = _sources(spark, base_dir)
    return co.local_origins_all_countries(src.field_visits, src.country_summary)


# -- the eight reports --------------------------------------------------------

def lighthouse_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly median lab category scores x100 over mobile first-of-month crawls of the base cohort's home pages."""
    src = _sources(spark, base_dir)
    return rp.lighthouse_monthly(src, _base(src, country))


def lighthouse_monthly_exact(spark: SparkSession, base_dir: str,
                             country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The monthly median category scores at their exact rank, for reproducible comparisons."""
    src = _sources(spark, base_dir)
    return rp.lighthouse_monthly(src, _base(src, country), exact=True)


def lighthouse_audits(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Base-cohort pages passing each of the 33 lab audits in the newest mobile crawl."""
    src = _sources(spark, base_dir)
    return rp.lighthouse_audits(src, _base(src, country))


def fcp_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly fast, average and slow first-contentful-paint shares over the base cohort's origins."""
    src = _sources(spark, base_dir)
    return rp.fcp_monthly(src, _base(src, country))


def efconn_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly field rows of the base cohort per effective connection type in the country."""
    src = _sources(spark, base_dir)
    return rp.efconn_monthly(src, _base(src, country), country)


def form_factor_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly field rows of the base cohort per device form factor in the country."""
    src = _sources(spark, base_dir)
    return rp.form_factor_monthly(src, _base(src, country), country)


def page_weight_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                        year: int = 2019) -> DataFrame:
    """Five percentiles of the base cohort's home-page weight in KiB per first-of-month mobile crawl of a year."""
    src = _sources(spark, base_dir)
    return rp.page_weight_monthly(src, _base(src, country), year)


def page_weight_monthly_exact(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                              year: int = 2019) -> DataFrame:
    """The five page-weight percentiles at their exact ranks, for reproducible comparisons."""
    src = _sources(spark, base_dir)
    return rp.page_weight_monthly(src, _base(src, country), year, exact=True)


def page_weight_med_monthly(spark: SparkSession, base_dir: str,
                            country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly median KiB of six resource types on the base cohort's home pages."""
    src = _sources(spark, base_dir)
    return rp.page_weight_med_monthly(src, _base(src, country))


def tech_used(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
              crawl_date: str | None = None) -> DataFrame:
    """Detections per technology on the base cohort's pages in one mobile crawl (newest by default)."""
    src = _sources(spark, base_dir)
    return rp.tech_used(src, _base(src, country), crawl_date)


def api_adopted(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Base-cohort response bodies of the newest mobile crawl matching each of 11 web-API patterns."""
    src = _sources(spark, base_dir)
    return rp.api_adopted(src, _base(src, country))


def api_adoption_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The 11 web-API pattern counts of the base cohort for every crawl and client with bodies."""
    src = _sources(spark, base_dir)
    return rp.api_adoption_monthly(src, _base(src, country))


# -- multi-cohort jobs ----------------------------------------------------------

def build_cohorts(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                  technologies: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the base and technology cohorts and return them as ``(country, cohort, origin)``."""
    out_dir = out_dir or scratch_path(spark, "cohorts")
    cohort_pipeline.build_cohorts(_sources(spark, base_dir), country, technologies, out_dir)
    return cohort_pipeline.read_cohorts(spark, out_dir, country)


def cohort_reports(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                   technologies: list[str] | None = None, year: int = 2019,
                   out_dir: str | None = None) -> DataFrame:
    """Export the six monthly reports of every cohort; returns ``(report, cohort, month, label, value)``."""
    return cohort_pipeline.cohort_reports(_sources(spark, base_dir), country, technologies, year,
                                          out_dir or scratch_path(spark, "exports"))


def monthly_run(spark: SparkSession, base_dir: str, technologies: list[str] | None = None, year: int = 2019,
                out_dir: str | None = None) -> DataFrame:
    """Store every country's cohorts, publish the six reports over them and list what was published."""
    return monthly.monthly_run(_sources(spark, base_dir), out_dir or scratch_path(spark, "monthly"), technologies, year)


def restate_lab_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly lab scores that late reports change: as published without them, and restated."""
    return restatement.restate_lab_scores(_sources(spark, base_dir), out_dir or scratch_path(spark, "scores"))


def api_adoption_by_technology(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                               technologies: list[str] | None = None) -> DataFrame:
    """The 11 web-API pattern counts for the base cohort and every technology cohort."""
    src = _sources(spark, base_dir)
    plan = co.plan_cohorts(src, country, technologies or DEFAULT_TECHNOLOGIES)
    return rp.api_adopted(src, plan.cohorts)


# -- field data and the country-origin list -------------------------------------

def origin_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last month, months seen and rows of every origin in every country's field data."""
    return fa.origin_lifetime(_sources(spark, base_dir).field_visits)


def top_origins_by_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten origins with most field rows per country and month."""
    return fa.top_origins_by_rows(_sources(spark, base_dir).field_visits)


def approx_distinct_origins_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct origins per country and month (HyperLogLog++)."""
    return fa.approx_distinct_origins_monthly(_sources(spark, base_dir).field_visits)


def fcp_p75_from_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated 75th-percentile paint time per country, month and origin from the field histograms."""
    return fa.fcp_p75_from_histogram(_sources(spark, base_dir).field_visits)


def connection_fcp_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fast and slow paint shares per country, month and connection type."""
    return fa.connection_fcp_profile(_sources(spark, base_dir).field_visits)


def device_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listed origins and mean device shares per month and country."""
    return fa.device_mix_monthly(_sources(spark, base_dir).country_summary)


def rank_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listed origins per popularity bucket, country and month."""
    return fa.rank_distribution(_sources(spark, base_dir).country_summary)


def origin_reach_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many origins are listed in 0, 1, 2, ... countries in the newest listed month."""
    return fa.origin_reach_histogram(_sources(spark, base_dir).country_summary)


def country_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origins shared by each pair of countries in the newest listed month."""
    return fa.country_overlap(_sources(spark, base_dir).country_summary)


def local_origin_churn(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per month, origins entering, leaving and staying in the country's set of local origins."""
    src = _sources(spark, base_dir)
    return fa.local_origin_churn(src.field_visits, src.country_summary, country)


def stable_local_origins(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Origins local to the country in each of its three newest field months."""
    src = _sources(spark, base_dir)
    return fa.stable_local_origins(src.field_visits, src.country_summary, country)


def local_origin_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validity ranges of every country's local origins, after merging the months the stored history lacks."""
    return history.merge_months(_sources(spark, base_dir), out_dir or scratch_path(spark, "history"))


def paint_time_any_period(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Paint times of every country's local sites over any span of months, from stored monthly summaries."""
    return paint_summaries.paint_time_any_period(_sources(spark, base_dir), out_dir or scratch_path(spark, "summaries"))


def efconn_share_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly share of each named connection type among the base cohort's field rows."""
    src = _sources(spark, base_dir)
    return sc.efconn_share_monthly(rp.efconn_monthly(src, _base(src, country), country))


def fcp_monthly_all_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly paint shares of every country's own base cohort in one pass."""
    src = _sources(spark, base_dir)
    local = co.local_origins_all_countries(src.field_visits, src.country_summary)
    return sc.fcp_monthly_all_countries(src, local)


def cohort_sizes(spark: SparkSession, base_dir: str, technologies: list[str] | None = None) -> DataFrame:
    """Base and technology cohort sizes of every country with field data."""
    src = _sources(spark, base_dir)
    return sc.cohort_sizes(src, technologies or DEFAULT_TECHNOLOGIES,
                           periods.latest_crawl_date(src.lighthouse))


# -- crawl data ---------------------------------------------------------------------

def audit_pass_rate_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Share of base-cohort home pages passing each audit per first-of-month mobile crawl."""
    src = _sources(spark, base_dir)
    return ca.audit_pass_rate_monthly(src, _base(src, country))


def lighthouse_score_buckets(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Base-cohort pages per ten-point score bucket, category and first-of-month mobile crawl."""
    src = _sources(spark, base_dir)
    return ca.lighthouse_score_buckets(src, _base(src, country))


def audit_key_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every audit id in the newest mobile crawl's reports with how often it is scored and passed."""
    return ca.audit_key_inventory(_sources(spark, base_dir).lighthouse)


def report_parse_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, malformed, incomplete and non-numeric lab reports per crawl and client."""
    return ca.report_parse_quality(_sources(spark, base_dir).lighthouse)


def url_match_gap(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Lab rows matching the base cohort under the home-page rule and the slash-stripping rule."""
    src = _sources(spark, base_dir)
    return ca.url_match_gap(src, _base(src, country))


def crawl_coverage(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """How many base-cohort origins each crawl source covers in the newest crawl."""
    src = _sources(spark, base_dir)
    return ca.crawl_coverage(src, _base(src, country), periods.latest_crawl_date(src.lighthouse))


def _two_newest_lab_crawls(src: Sources) -> tuple[str, str]:
    dates = periods.newest_first_of_month_dates(src.lighthouse, 2, "mobile")
    if len(dates) < 2:
        raise periods.EmptySourceError("fewer than two first-of-month mobile lab crawls")
    return dates[1], dates[0]


def audit_regressions(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Base-cohort origins that passed an audit in the previous lab crawl and fail it in the newest."""
    src = _sources(spark, base_dir)
    before, after = _two_newest_lab_crawls(src)
    return ca.audit_regressions(src, _base(src, country), before, after)


def performance_change_by_origin(spark: SparkSession, base_dir: str,
                                 country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Change of each base-cohort origin's lab performance between the two newest crawls."""
    src = _sources(spark, base_dir)
    before, after = _two_newest_lab_crawls(src)
    return ca.performance_change_by_origin(src, _base(src, country), before, after)


def heaviest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten heaviest pages per crawl and client."""
    return ca.heaviest_pages(_sources(spark, base_dir).summary_pages)


def resource_share_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Share of total bytes per resource type on base-cohort home pages per crawl."""
    src = _sources(spark, base_dir)
    return ca.resource_share_monthly(src, _base(src, country))


def page_weight_yoy(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Year-over-year change of the base cohort's median home-page weight per calendar month."""
    src = _sources(spark, base_dir)
    return ca.page_weight_yoy(src, _base(src, country))


def late_row_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawl rows arriving early, late or on time per table, crawl and client."""
    return ca.late_row_summary(_sources(spark, base_dir))


def tech_adoption_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Share of crawled base-cohort origins using each technology per mobile crawl."""
    src = _sources(spark, base_dir)
    return ca.tech_adoption_monthly(src, _base(src, country))


def tech_co_occurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages on which each pair of technologies is detected together in the newest mobile crawl."""
    return ca.tech_co_occurrence(_sources(spark, base_dir).technologies)


def tech_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct technologies and pages per technology category, crawl and client."""
    return ca.tech_category_counts(_sources(spark, base_dir).technologies)


def approx_distinct_pages_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct pages per technology and crawl (HyperLogLog++)."""
    return ca.approx_distinct_pages_by_app(_sources(spark, base_dir).technologies)


def third_party_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page of the newest mobile crawl, the share of responses served by another host."""
    return ca.third_party_share(_sources(spark, base_dir).response_bodies)


def shared_response_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response texts served identically on at least two pages."""
    return ca.shared_response_bodies(_sources(spark, base_dir).response_bodies)


# -- profiles ------------------------------------------------------------------------

def _newest_lab_first_of_month(src: Sources) -> str:
    dates = periods.newest_first_of_month_dates(src.lighthouse, 1, "mobile")
    if not dates:
        raise periods.EmptySourceError("no first-of-month mobile lab crawl")
    return dates[0]


def origin_scorecard(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One profile row per base-cohort origin: paint shares, lab performance, weight, technologies."""
    src = _sources(spark, base_dir)
    month = periods.latest_field_month(src.field_visits, country)
    return sc.origin_scorecard(src, co.base_cohort(src, country, month), month,
                               _newest_lab_first_of_month(src))


def field_lab_correlation(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly correlation of field fast-paint share and lab performance across base-cohort origins."""
    src = _sources(spark, base_dir)
    return sc.field_lab_correlation(src, _base(src, country))


def technology_scorecard(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                         technologies: list[str] | None = None) -> DataFrame:
    """Size, median performance, median weight and fast-paint share of every configured cohort."""
    src = _sources(spark, base_dir)
    plan = co.plan_cohorts(src, country, technologies or DEFAULT_TECHNOLOGIES)
    return sc.technology_scorecard(src, plan.cohorts, plan.field_month, _newest_lab_first_of_month(src))


# -- ingest ----------------------------------------------------------------------------
#
# Each job stores its table under ``out_dir`` (a fresh folder under the checkpoint
# folder by default) and returns it.  ``batch`` names the delivery in the quarantine.

def ingest_field_visits(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        batch: str | None = None) -> DataFrame:
    """Load field rows in the flat load shape; rows without country, month or origin are quarantined."""
    return ingest.load_field_visits(_sources(spark, base_dir), out_dir or scratch_path(spark, "tables"),
                                    batch or sinks.new_run_id())


def ingest_country_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           batch: str | None = None) -> DataFrame:
    """Load country-origin listings as delivered; rows with a bad month or no origin are quarantined."""
    return ingest.load_country_summary(_sources(spark, base_dir), out_dir or scratch_path(spark, "tables"),
                                       batch or sinks.new_run_id())


def merge_metrics_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge metrics into one row per month and origin, restated and repeated rows summed."""
    return ingest.merge_metrics(_sources(spark, base_dir).metrics_summary,
                                out_dir or scratch_path(spark, "tables"))


def ingest_lighthouse_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             batch: str | None = None) -> DataFrame:
    """Load typed scores and passed audits of every lab report; malformed reports are quarantined."""
    return ingest.load_lighthouse_scores(_sources(spark, base_dir), out_dir or scratch_path(spark, "tables"),
                                         batch or sinks.new_run_id())


def ingest_summary_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load page summaries with a flag telling whether the total weight equals its parts."""
    return ingest.load_summary_pages(_sources(spark, base_dir), out_dir or scratch_path(spark, "tables"))


def ingest_technologies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load technology detections exactly as delivered."""
    return ingest.load_technologies(_sources(spark, base_dir), out_dir or scratch_path(spark, "tables"))


def ingest_response_bodies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load response bodies with their length in characters."""
    return ingest.load_response_bodies(_sources(spark, base_dir), out_dir or scratch_path(spark, "tables"))


# -- streaming ---------------------------------------------------------------------------
#
# Each job keeps its progress and result under ``state_dir`` (a fresh folder under the
# checkpoint folder by default).  Called again with the same folder, it goes on where it
# stopped and takes only what has arrived since.

def _stream_paths(spark: SparkSession, name: str, state_dir: str | None) -> StreamPaths:
    root = (state_dir or scratch_path(spark, name)).rstrip("/")
    return StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def _stream_cohort(spark: SparkSession, base_dir: str, country: str, paths: StreamPaths) -> co.Cohort:
    """The base cohort as it was when the stream first ran, so that all its counts share one cohort."""
    return co.stored_cohort(spark, f"{paths.checkpoint}/cohort", lambda: _base(_sources(spark, base_dir), country))


def stream_ingest_lighthouse(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the lab reports of ``base_dir`` into the score table and return it."""
    return sj.run_ingest_lighthouse(spark, base_dir, _stream_paths(spark, "stream-lighthouse", state_dir),
                                    "lighthouse*.parquet")


def stream_audit_counts(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                        state_dir: str | None = None) -> DataFrame:
    """Streamed per-crawl audit pass counts of the base cohort, leaving out late reports."""
    paths = _stream_paths(spark, "stream-audits", state_dir)
    return sj.run_audit_counts(spark, base_dir, _stream_cohort(spark, base_dir, country, paths), paths,
                               "lighthouse*.parquet")


def stream_efconn_counts(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                         state_dir: str | None = None) -> DataFrame:
    """Streamed monthly connection-type counts of the base cohort."""
    paths = _stream_paths(spark, "stream-efconn", state_dir)
    return sj.run_efconn_counts(spark, base_dir, _stream_cohort(spark, base_dir, country, paths), country, paths,
                                "field_visits*.parquet")


def stream_api_adoption(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                        state_dir: str | None = None) -> DataFrame:
    """Streamed web-API pattern counts per crawl and client, leaving out late responses."""
    paths = _stream_paths(spark, "stream-api", state_dir)
    return sj.run_api_adoption(spark, base_dir, _stream_cohort(spark, base_dir, country, paths), paths,
                               "response_bodies*.parquet")


def stream_technology_dedup(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streamed technology detections kept once per distinct row."""
    return sj.run_technology_dedup(spark, base_dir, _stream_paths(spark, "stream-tech", state_dir),
                                   "technologies*.parquet")


def stream_crawl_daily(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streamed daily crawled pages and bytes per client by crawl time."""
    return sj.run_crawl_daily(spark, base_dir, _stream_paths(spark, "stream-daily", state_dir),
                              "summary_pages*.parquet")


def stream_page_profiles(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streamed pairs of a lab report and the weight of the page it describes."""
    return sj.run_page_profiles(spark, base_dir, base_dir, _stream_paths(spark, "stream-profiles", state_dir),
                                "lighthouse*.parquet", "summary_pages*.parquet")


# -- learning ------------------------------------------------------------------------------

def fast_site_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out origins with the predicted probability that most real users get a fast paint."""
    return learning.fast_site_classifier(_sources(spark, base_dir))


def performance_score_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted lab performance of the test crawl's pages from their weight summaries."""
    return learning.performance_score_regression(_sources(spark, base_dir))


# -- clustering and graphs -------------------------------------------------------------------

def fcp_profile_clusters(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                         k: int = 4) -> DataFrame:
    """Base-cohort origins grouped into ``k`` paint-speed profiles of their newest month."""
    src = _sources(spark, base_dir)
    month = periods.latest_field_month(src.field_visits, country)
    cohort = co.base_cohort(src, country, month)
    return clustering.fcp_profile_clusters(clustering.profile_points(src, cohort, month), k)


def tech_stack_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of technologies that are detected together on pages of the newest crawl."""
    src = _sources(spark, base_dir)
    crawl = periods.latest_date(src.technologies, "mobile")
    return graph.tech_stack_communities(src.technologies, crawl)


def duplicate_row_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each of the seven source tables."""
    return ca.duplicate_row_summary(_sources(spark, base_dir))


# -- further reports ---------------------------------------------------------------------

def fid_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly fast, average and slow first-input-delay shares over the base cohort's origins."""
    src = _sources(spark, base_dir)
    return rp.fcp_monthly(src, _base(src, country), metric="fid")


def cdn_share_monthly(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Share of the base cohort's mobile home pages served through each CDN, per first-of-month crawl."""
    src = _sources(spark, base_dir)
    return rp.cdn_share_monthly(src, _base(src, country))


def page_weight_by_technology(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                              technologies: list[str] | None = None) -> DataFrame:
    """Median home-page weight of each technology cohort for every first-of-month mobile crawl."""
    src = _sources(spark, base_dir)
    plan = co.plan_cohorts(src, country, technologies or DEFAULT_TECHNOLOGIES)
    return rp.page_weight_by_technology(src, plan.cohorts)


def slowdown_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites and months with far fewer fast paints than the site's own history suggests."""
    return fa.slowdown_alerts(ingest.merged_metrics(_sources(spark, base_dir).metrics_summary))


def listing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the country-origin list and the field data, per month and country."""
    src = _sources(spark, base_dir)
    return fa.listing_reconciliation(src.field_visits, src.country_summary)


def technology_switch_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fast-paint shares before and after sites adopt, drop, keep or do without each technology."""
    return th.technology_switch_effect(_sources(spark, base_dir))


def outdated_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's local sites below the newest version of a technology seen in the newest crawl."""
    return th.outdated_technology(_sources(spark, base_dir))
