"""Analyses of the crawl tables: lab reports, page summaries, detections, bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions import lab
from sitelens.functions.catalog import AUDITS, CATEGORIES, MEDIAN_HUNDREDTHS, RESOURCES
from sitelens.functions.urls import host_of, origin_of_home_page, strip_trailing_slashes
from sitelens.operators.cohorts import MATCH, Cohort, restrict
from sitelens.operators.field_analysis import item_sets, pair_counts
from sitelens.operators.quantiles import exact_ranks
from sitelens.operators.reports import resource_bytes
from sitelens.session import materialize, small_tasks
from sitelens.sources.periods import crawl_midnight_seconds, first_of_month, latest_date
from sitelens.sources.schemas import CRAWL_TIME_COLUMN
from sitelens.sources.tables import Sources

LATE_AFTER_DAYS = 30


# -- lab reports ------------------------------------------------------------------

def audit_flags(parsed: Column) -> list[Column]:
    return [lab.passes(lab.audit_score(parsed, aid)).cast("long").alias(label) for aid, label in AUDITS]


def audit_pass_rate_monthly(sources: Sources, cohort: Cohort) -> DataFrame:
    """Share of cohort home pages passing each audit, per first-of-month mobile crawl."""
    lh = sources.lighthouse.where((F.col("client") == "mobile") & first_of_month())
    labels = [label for _, label in AUDITS]

    def prepare(d: DataFrame) -> DataFrame:
        p = d.select(MATCH, "crawl_date", lab.parse_report("report", audits=lab.audit_paths()).alias("_p"))
        p = p.select(MATCH, "crawl_date", *audit_flags(F.col("_p")))
        return p.groupBy(MATCH, "crawl_date").agg(
            F.count(F.lit(1)).alias("pages"), *[F.sum(label).alias(label) for label in labels])

    rows = restrict(lh, strip_trailing_slashes("url"), cohort, prepare)
    wide = rows.groupBy("crawl_date").agg(
        F.sum("pages").alias("pages"), *[F.sum(label).alias(label) for label in labels])
    long = wide.unpivot(["crawl_date", "pages"], labels, "audit", "passed")
    return long.where(F.col("pages") > 0).select(
        F.col("crawl_date").alias("month"), "audit", F.col("pages").cast("long"),
        F.col("passed").cast("long"), (F.col("passed") / F.col("pages")).alias("rate"))


def _complete_scores(sources: Sources, cohort: Cohort, crawl_filter: Column,
                     categories: list[tuple[str, str]] = CATEGORIES) -> DataFrame:
    """Cohort home-page rows of mobile crawls: ``complete`` and each category's decimal score."""
    lh = sources.lighthouse.where((F.col("client") == "mobile") & crawl_filter)
    cats = lab.category_paths()

    def prepare(d: DataFrame) -> DataFrame:
        p = d.select(MATCH, "crawl_date", lab.parse_report("report", categories=cats).alias("_p"))
        return p.select(MATCH, "crawl_date", lab.complete(F.col("_p")).alias("complete"),
                        *[lab.hundredfold(lab.category_score(F.col("_p"), cid)).alias(label)
                          for cid, label in categories])

    return restrict(lh, origin_of_home_page("url"), cohort, prepare)


def lighthouse_score_buckets(sources: Sources, cohort: Cohort) -> DataFrame:
    """Pages per ten-point score bucket, category and first-of-month mobile crawl."""
    rows = _complete_scores(sources, cohort, first_of_month())
    labels = [label for _, label in CATEGORIES]
    long = rows.select("crawl_date", "complete", F.explode(F.array(*[
        F.struct(F.lit(label).alias("category"), F.col(label).alias("score100")) for label in labels
    ])).alias("s")).select("crawl_date", "complete", "s.category", "s.score100")
    # score100 is exact (100 x the decimal score), so the bucket edges are exact.
    bucket = F.when(F.col("score100") == 100, F.lit(90)).otherwise(
        F.floor(F.col("score100") / 10) * 10).cast("int")
    counted = long.groupBy("crawl_date", "category", bucket.alias("bucket")).agg(
        F.count_if(F.col("complete") & F.col("score100").isNotNull()).alias("pages"))
    return counted.where(F.col("pages") > 0).select(
        F.col("crawl_date").alias("month"), "category", "bucket", F.col("pages").cast("long"))


def audit_key_inventory(lighthouse: DataFrame, crawl_date: str | None = None) -> DataFrame:
    """Every audit id in the newest mobile crawl's reports, with scored and passed counts."""
    crawl_date = crawl_date or latest_date(lighthouse, "mobile")
    lh = lighthouse.where((F.col("client") == "mobile") & (F.col("crawl_date") == crawl_date))
    parsed = lh.select(lab.parse_report("report", all_audits=True).alias("_p"))
    entries = parsed.where(lab.parsed_ok(F.col("_p"))).select(
        F.explode(F.map_entries(lab.audit_scores(F.col("_p")))).alias("e"))
    score = F.col("e.value")
    return entries.groupBy(F.col("e.key").alias("audit_id")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(lab.is_json_number(score)).alias("scored"),
        F.count_if(lab.passes(score)).alias("passed"))


def report_parse_quality(lighthouse: DataFrame) -> DataFrame:
    """Null, malformed, incomplete and non-numeric reports per crawl and client."""
    cats = lab.category_paths()
    p = F.col("_p")
    parsed_ok = lab.parsed_ok(p)
    present = [lab.is_present(lab.category_score(p, c)) for c in cats]
    non_number = [pr & ~lab.is_json_number(lab.category_score(p, c)) for pr, c in zip(present, cats)]
    any_missing = F.lit(False)
    for pr in present:
        any_missing = any_missing | ~pr
    any_text = F.lit(False)
    for nn in non_number:
        any_text = any_text | nn
    rows = lighthouse.select("crawl_date", "client", "report",
                             lab.parse_report("report", categories=cats).alias("_p"))
    return rows.groupBy("crawl_date", "client").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("report").isNull()).alias("null_reports"),
        F.count_if(F.col("report").isNotNull() & ~parsed_ok).alias("malformed"),
        F.count_if(parsed_ok & any_missing).alias("incomplete"),
        F.count_if(parsed_ok & any_text).alias("non_numeric"))


def url_match_gap(sources: Sources, cohort: Cohort) -> DataFrame:
    """Per crawl and client: lab rows matching the cohort by the home-page and stripped rules."""
    lh = sources.lighthouse.select("crawl_date", "client", "url")
    crawls = lh.select("crawl_date", "client").distinct()

    def matched(key: Column, name: str) -> DataFrame:
        keyed = lh.select("crawl_date", "client", key.alias(MATCH)).where(F.col(MATCH).isNotNull())
        per_key = keyed.groupBy("crawl_date", "client", MATCH).agg(F.count(F.lit(1)).alias("n"))
        hits = restrict(per_key, F.col(MATCH), cohort)
        return hits.groupBy("crawl_date", "client").agg(F.sum("n").alias(name))

    exact = matched(origin_of_home_page("url"), "exact")
    stripped = matched(strip_trailing_slashes("url"), "stripped")
    return (crawls.join(exact, ["crawl_date", "client"], "left")
            .join(stripped, ["crawl_date", "client"], "left")
            .select("crawl_date", "client",
                    F.coalesce("exact", F.lit(0)).cast("long").alias("exact"),
                    F.coalesce("stripped", F.lit(0)).cast("long").alias("stripped")))


def crawl_coverage(sources: Sources, cohort: Cohort, crawl_date: str) -> DataFrame:
    """Distinct cohort origins seen in the newest crawl of each crawl source."""
    def seen(df: DataFrame, url_col: str, label: str) -> DataFrame:
        rows = df.where((F.col("client") == "mobile") & (F.col("crawl_date") == crawl_date))
        keys = rows.select(strip_trailing_slashes(url_col).alias(MATCH)).distinct()
        return restrict(keys, F.col(MATCH), cohort).select(F.lit(label).alias("src"), MATCH)

    parts = [
        seen(sources.lighthouse, "url", "with_lighthouse"),
        seen(sources.summary_pages, "url", "with_summary"),
        seen(sources.technologies, "url", "with_technologies"),
        seen(sources.response_bodies, "page", "with_bodies"),
    ]
    hits = parts[0]
    for part in parts[1:]:
        hits = hits.unionByName(part)
    labels = ["with_lighthouse", "with_summary", "with_technologies", "with_bodies"]
    return hits.agg(*[F.count_if(F.col("src") == label).alias(label) for label in labels]).select(
        F.lit(cohort.size).cast("long").alias("cohort_origins"),
        *[F.col(label).cast("long") for label in labels])


# -- performance over time ---------------------------------------------------------

def performance_by_origin(sources: Sources, cohort: Cohort, crawl_dates: list[str]) -> DataFrame:
    """``(crawl_date, origin, perf)``: mean 100 x numeric performance of complete home-page rows."""
    rows = _complete_scores(sources, cohort, F.col("crawl_date").isin(crawl_dates),
                            categories=CATEGORIES)
    return rows.groupBy("crawl_date", F.col(MATCH).alias("origin")).agg(
        F.avg(F.when(F.col("complete"), F.col("Performance"))).alias("perf"))


def performance_change_by_origin(sources: Sources, cohort: Cohort, before: str, after: str) -> DataFrame:
    """Change of each cohort origin's mean performance score between two crawls."""
    perf = performance_by_origin(sources, cohort, [before, after])
    wide = perf.groupBy("origin").agg(
        F.max(F.when(F.col("crawl_date") == before, F.col("perf"))).alias("before"),
        F.max(F.when(F.col("crawl_date") == after, F.col("perf"))).alias("after"))
    return (wide.where(F.col("before").isNotNull() & F.col("after").isNotNull())
            .select("origin", "before", "after", (F.col("after") - F.col("before")).alias("change")))


def audit_regressions(sources: Sources, cohort: Cohort, before: str, after: str) -> DataFrame:
    """Cohort origins passing an audit in ``before`` that have rows but fail it in ``after``."""
    lh = sources.lighthouse.where((F.col("client") == "mobile") & F.col("crawl_date").isin([before, after]))
    labels = [label for _, label in AUDITS]

    def prepare(d: DataFrame) -> DataFrame:
        p = d.select(MATCH, "crawl_date", lab.parse_report("report", audits=lab.audit_paths()).alias("_p"))
        p = p.select(MATCH, "crawl_date", *audit_flags(F.col("_p")))
        return p.groupBy(MATCH, "crawl_date").agg(*[F.max(label).alias(label) for label in labels])

    rows = restrict(lh, strip_trailing_slashes("url"), cohort, prepare)
    wide = rows.groupBy(MATCH).agg(
        F.count_if(F.col("crawl_date") == after).alias("_after_rows"),
        *[F.max(F.when(F.col("crawl_date") == before, F.col(label))).alias(f"b_{label}") for label in labels],
        *[F.max(F.when(F.col("crawl_date") == after, F.col(label))).alias(f"a_{label}") for label in labels])
    regress = F.array(*[F.when((F.col(f"b_{label}") == 1) & (F.col("_after_rows") > 0)
                               & (F.coalesce(F.col(f"a_{label}"), F.lit(0)) == 0), F.lit(label))
                        for label in labels])
    return (wide.select(F.col(MATCH).alias("origin"), F.explode(regress).alias("audit"))
            .where(F.col("audit").isNotNull()))


# -- page weight ----------------------------------------------------------------------

def heaviest_pages(summary_pages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest pages per crawl and client (ties by page id)."""
    rows = summary_pages.where(F.col("bytesTotal").isNotNull()).select(
        "crawl_date", "client", "pageid", "url", "bytesTotal")
    order = Window.partitionBy("crawl_date", "client").orderBy(F.desc("bytesTotal"), F.asc("pageid"))
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("crawl_date", "client", F.col("rank").cast("int"), "pageid", "url", "bytesTotal"))


def _home_pages(sources: Sources, cohort: Cohort, crawl_filter: Column, columns: list[str]) -> DataFrame:
    sp = sources.summary_pages.where((F.col("client") == "mobile") & first_of_month() & crawl_filter)
    return restrict(sp.select("crawl_date", "url", *columns), origin_of_home_page("url"), cohort)


def resource_share_monthly(sources: Sources, cohort: Cohort) -> DataFrame:
    """Share of total bytes per resource type on cohort home pages, per crawl."""
    cols = sorted({"bytesTotal", *[c for _, group in RESOURCES for c in group]})
    rows = _home_pages(sources, cohort, F.lit(True), cols)
    aggs = []
    for label, group in RESOURCES:
        res = resource_bytes(group)
        both = res.isNotNull() & F.col("bytesTotal").isNotNull()
        aggs += [F.sum(F.when(both, res)).alias(f"r_{label}"),
                 F.sum(F.when(both, F.col("bytesTotal"))).alias(f"t_{label}")]
    wide = rows.groupBy("crawl_date").agg(*aggs)
    shares = [F.when(F.col(f"t_{label}") != 0, F.col(f"r_{label}") / F.col(f"t_{label}")).alias(label)
              for label, _ in RESOURCES]
    wide = wide.select(F.concat("crawl_date", F.lit("_mobile")).alias("month"), *shares)
    return wide.unpivot(["month"], [label for label, _ in RESOURCES], "resources", "share").select(
        "month", "resources", F.col("share").cast("double"))


def page_weight_yoy(sources: Sources, cohort: Cohort, first_year: int = 2018,
                    second_year: int = 2019) -> DataFrame:
    """Exact median home-page weight per calendar month in two years, and its growth."""
    years = (F.col("crawl_date").startswith(f"{first_year}_")
             | F.col("crawl_date").startswith(f"{second_year}_"))
    rows = _home_pages(sources, cohort, years, ["bytesTotal"]).select(
        "crawl_date", (F.col("bytesTotal") / F.lit(1024.0)).alias("kib"))
    medians = exact_ranks(rows, ["crawl_date"], "kib", [("median", MEDIAN_HUNDREDTHS)],
                          label_col="_l", value_col="median")
    medians = medians.select(F.substring("crawl_date", 1, 4).alias("year"),
                             F.substring("crawl_date", 6, 2).alias("month"), "median")
    wide = medians.groupBy("month").agg(
        F.count_if(F.col("year") == str(first_year)).alias("_a"),
        F.count_if(F.col("year") == str(second_year)).alias("_b"),
        F.max(F.when(F.col("year") == str(first_year), F.col("median"))).alias("median_2018"),
        F.max(F.when(F.col("year") == str(second_year), F.col("median"))).alias("median_2019"))
    wide = wide.where((F.col("_a") > 0) & (F.col("_b") > 0))
    return wide.select("month", "median_2018", "median_2019",
                       F.when(F.col("median_2018") != 0,
                              F.col("median_2019") / F.col("median_2018")).alias("growth"))


# -- arrival times --------------------------------------------------------------------

def late_row_summary(sources: Sources, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows arriving early, late or on time per crawl table, crawl and client."""
    parts = []
    for table, time_col in CRAWL_TIME_COLUMN.items():
        df = sources.table(table)
        t = F.unix_micros(F.col(time_col))
        midnight = crawl_midnight_seconds("crawl_date") * F.lit(1_000_000)
        late_edge = midnight + F.lit(late_after_days * 86400 * 1_000_000)
        parts.append(df.groupBy("crawl_date", "client").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(t < midnight).alias("early"),
            F.count_if(t >= late_edge).alias("late")).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "crawl_date", "client", "rows", "early", "late",
                      (F.col("rows") - F.col("early") - F.col("late")).alias("on_time"))


# -- technologies ----------------------------------------------------------------------

def tech_adoption_monthly(sources: Sources, cohort: Cohort) -> DataFrame:
    """Share of crawled cohort origins using each app, per mobile crawl."""
    tech = sources.technologies.where(F.col("client") == "mobile").select("crawl_date", "url", "app")
    keyed = tech.select("crawl_date", "app", strip_trailing_slashes("url").alias(MATCH)).distinct()
    rows = restrict(keyed, F.col(MATCH), cohort)
    crawled = rows.select("crawl_date", MATCH).distinct().groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("crawled"))
    per_app = rows.groupBy("crawl_date", "app").agg(F.count(F.lit(1)).alias("origins"))
    return per_app.join(crawled, "crawl_date").select(
        "crawl_date", "app", F.col("origins").cast("long"), F.col("crawled").cast("long"),
        (F.col("origins") / F.col("crawled")).alias("share"))


def tech_co_occurrence(technologies: DataFrame, crawl_date: str | None = None) -> DataFrame:
    """Pages on which each pair of apps is detected together, newest mobile crawl."""
    crawl_date = crawl_date or technologies.agg(F.max("crawl_date")).first()[0]
    rows = technologies.where((F.col("crawl_date") == crawl_date) & (F.col("client") == "mobile"))
    sets = item_sets(rows, "url", "app")
    return pair_counts(sets, "items", "groups", "app_a", "app_b", "pages")


def tech_category_counts(technologies: DataFrame) -> DataFrame:
    """Distinct apps and pages per category, crawl and client."""
    rows = technologies.where(F.col("category").isNotNull())
    keys = ["crawl_date", "client", "category"]
    apps = rows.select(*keys, "app").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("apps"))
    pages = rows.select(*keys, "url").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("pages"))
    return apps.join(pages, keys).select(*keys, F.col("apps").cast("long"), F.col("pages").cast("long"))


def approx_distinct_pages_by_app(technologies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pages per crawl and app, both clients."""
    return technologies.groupBy("crawl_date", "app").agg(
        F.approx_count_distinct("url", rsd).cast("long").alias("pages"))


# -- response bodies --------------------------------------------------------------------

def third_party_share(response_bodies: DataFrame, crawl_date: str | None = None) -> DataFrame:
    """Per page of the newest mobile crawl: responses served from another host."""
    crawl_date = crawl_date or latest_date(response_bodies, "mobile")
    rows = response_bodies.where((F.col("client") == "mobile") & (F.col("crawl_date") == crawl_date))
    third = F.coalesce(host_of("url") != host_of("page"), F.lit(False))
    agg = rows.groupBy("page").agg(F.count(F.lit(1)).alias("responses"),
                                   F.count_if(third).alias("third_party"))
    return agg.select("page", "responses", "third_party",
                      (F.col("third_party") / F.col("responses")).alias("share"))


def shared_response_bodies(response_bodies: DataFrame) -> DataFrame:
    """Bodies served identically on at least two distinct pages.

    Bodies are counted by their SHA-256 digest, so the text of a body on one page
    is never shuffled for it.  The text of each shared body is then fetched from one
    of its responses.
    """
    rows = response_bodies.where(F.length("body") > 0).select("requestid", "page", "body")
    digest = F.sha2("body", 256).alias("digest")
    per_page = rows.select("requestid", "page", digest).groupBy("digest", "page").agg(
        F.count(F.lit(1)).alias("responses"), F.min("requestid").alias("requestid"))
    shared = materialize(per_page.groupBy("digest").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("responses").alias("responses"),
        F.min("requestid").alias("requestid")).where("pages >= 2"), "shared-bodies")
    # A repeated request id can bring the same text twice.
    return rows.select("requestid", "body", digest).join(shared, ["requestid", "digest"]).dropDuplicates(
        ["digest"]).select("body", F.length("body").cast("long").alias("length"), "pages", "responses")


# -- data quality ------------------------------------------------------------------------

# Text columns that can be very long; rows are compared by their digests.
LONG_TEXT_COLUMNS = {"lighthouse": ["report"], "response_bodies": ["body"]}


def distinct_rows(df: DataFrame, long_text: list[str]) -> DataFrame:
    """One-row frame with ``rows`` and ``distinct_rows`` over all columns (nulls equal nulls).

    Long text columns are replaced by their SHA-256 digest, so no text is shuffled.
    """
    keys = [F.sha2(c, 256).alias(c) if c in long_text else F.col(c) for c in df.columns]
    return df.select(*keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def duplicate_row_summary(sources: Sources) -> DataFrame:
    """Rows, distinct rows and exact repeats of each source table."""
    from sitelens.sources.schemas import SCHEMAS

    parts = []
    for name in SCHEMAS:
        counts = distinct_rows(sources.table(name), LONG_TEXT_COLUMNS.get(name, []))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("rows").cast("long"),
                                   F.col("distinct_rows").cast("long")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    out = out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    with small_tasks(sources.spark, max(sources.table(name).count() for name in SCHEMAS)):
        return materialize(out, "duplicate-rows")
