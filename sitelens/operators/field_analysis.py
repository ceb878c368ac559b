"""Analyses of the field data and the country-origin list.

All of these aggregate with partial (map-side) aggregation first, so an origin
holding a large share of rows is collapsed before any shuffle.  Per-group
top-k uses a ranking filter that Spark turns into a partial per-task limit
ahead of the exchange, so no task ever sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.catalog import FCP_BIN_STARTS
from sitelens.operators.cohorts import local_by_month
from sitelens.session import materialize, small_tasks


def origin_lifetime(field_visits: DataFrame) -> DataFrame:
    """First and last month, months seen and rows per country and origin."""
    per_month = field_visits.groupBy("country", "origin", "yyyymm").agg(F.count(F.lit(1)).alias("n"))
    return per_month.groupBy("country", "origin").agg(
        F.min("yyyymm").alias("first_month"), F.max("yyyymm").alias("last_month"),
        F.count(F.lit(1)).alias("months"), F.sum("n").cast("long").alias("rows"))


def top_origins_by_rows(field_visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` origins with most field rows per country and month."""
    counts = field_visits.groupBy("country", "yyyymm", "origin").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("country", "yyyymm").orderBy(F.desc("rows"), F.asc("origin"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("country", "yyyymm", F.col("rank").cast("int"), "origin", "rows"))


def approx_distinct_origins_monthly(field_visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct origins per country and month."""
    return field_visits.groupBy("country", "yyyymm").agg(
        F.approx_count_distinct("origin", rsd).cast("long").alias("origins"))


# -- paint histograms -----------------------------------------------------------

def _bin_density(hist: Column, start: int) -> Column:
    """Sum of densities of the bins that start at ``start`` (null when absent)."""
    hits = F.filter(hist, _starts_at(start))
    return F.when(F.size(hits) > 0, F.aggregate(
        hits, F.lit(0.0), lambda acc, b: acc + F.coalesce(b.getField("density"), F.lit(0.0))))


def _starts_at(start: int):
    return lambda b: b.getField("start") == F.lit(start)


def _usable(hist: Column) -> Column:
    """The histogram holds all four bins."""
    cond = hist.isNotNull()
    for start in FCP_BIN_STARTS:
        cond = cond & F.exists(hist, _starts_at(start))
    return F.coalesce(cond, F.lit(False))


def histogram_bins(field_visits: DataFrame, *keys: str) -> DataFrame:
    """Per row: the key columns, ``usable`` and the four bin densities ``d0..d3``."""
    hist = F.col("first_contentful_paint")
    return field_visits.select(*keys, _usable(hist).alias("usable"),
                               *[_bin_density(hist, s).alias(f"d{i}") for i, s in enumerate(FCP_BIN_STARTS)])


def p75_from_shares(q0: Column, q1: Column, q2: Column) -> Column:
    """Time where the cumulative share reaches 0.75, spreading share evenly in each closed bin."""
    c1 = q0 + q1
    c2 = c1 + q2
    return (F.when(q0 >= 0.75, F.lit(1000.0) * (F.lit(0.75) / q0))
            .when(c1 >= 0.75, F.lit(1000.0) + F.lit(2000.0) * ((F.lit(0.75) - q0) / q1))
            .when(c2 >= 0.75, F.lit(3000.0) + F.lit(3000.0) * ((F.lit(0.75) - c1) / q2))
            .otherwise(F.lit(6000.0)))


def fcp_p75_from_histogram(field_visits: DataFrame) -> DataFrame:
    """Estimated 75th percentile paint time per country, month and origin."""
    keys = ["country", "yyyymm", "origin"]
    bins = histogram_bins(field_visits, *keys)
    agg = bins.groupBy(*keys).agg(
        F.count_if("usable").alias("rows"),
        *[F.avg(F.when(F.col("usable"), F.col(f"d{i}"))).alias(f"m{i}") for i in range(4)])
    agg = agg.where(F.col("rows") > 0)
    total = F.col("m0") + F.col("m1") + F.col("m2") + F.col("m3")
    q = [F.col(f"m{i}") / total for i in range(3)]
    return agg.select(*keys, F.col("rows").cast("long"),
                      F.when(total > 0, p75_from_shares(*q)).alias("p75_ms"))


def connection_fcp_profile(field_visits: DataFrame) -> DataFrame:
    """Fast and slow paint shares per country, month and connection type."""
    rows = field_visits.withColumn("name", F.col("effective_connection_type").getField("name"))
    bins = histogram_bins(rows, "country", "yyyymm", "name")
    agg = bins.groupBy("country", "yyyymm", "name").agg(
        F.count_if("usable").alias("rows"),
        F.avg(F.when(F.col("usable"), F.col("d0"))).alias("fast_share"),
        F.avg(F.when(F.col("usable"), F.col("d3"))).alias("slow_share"))
    return agg.where(F.col("rows") > 0).select(
        "country", "yyyymm", "name", F.col("rows").cast("long"), "fast_share", "slow_share")


# -- the country-origin list ------------------------------------------------------

def device_mix_monthly(country_summary: DataFrame) -> DataFrame:
    """Distinct origins and mean device densities per month and country."""
    listed = country_summary.where(F.col("country").isNotNull())
    means = listed.groupBy("yyyymm", "country").agg(
        F.avg("desktop_density").alias("desktop"), F.avg("phone_density").alias("phone"),
        F.avg("tablet_density").alias("tablet"))
    origins = (listed.select("yyyymm", "country", "origin").distinct()
               .groupBy("yyyymm", "country").agg(F.count(F.lit(1)).alias("origins")))
    return origins.join(means, ["yyyymm", "country"]).select(
        "yyyymm", "country", "origins", "desktop", "phone", "tablet")


def rank_distribution(country_summary: DataFrame) -> DataFrame:
    """Distinct origins per month, country and popularity bucket."""
    return (country_summary.where(F.col("country").isNotNull())
            .select("yyyymm", "country", "rank", "origin").distinct()
            .groupBy("yyyymm", "country", "rank").agg(F.count(F.lit(1)).alias("origins")))


def _newest_listing(country_summary: DataFrame) -> DataFrame:
    newest = country_summary.agg(F.max("yyyymm").alias("yyyymm"))
    # A single-row side: its size is fixed.
    return country_summary.join(F.broadcast(newest), "yyyymm", "left_semi")


def origin_reach_histogram(country_summary: DataFrame) -> DataFrame:
    """How many origins reach 0, 1, 2, ... countries in the newest listed month."""
    rows = _newest_listing(country_summary).select("origin", "country").distinct()
    reach = rows.groupBy("origin").agg(F.count("country").alias("countries"))
    return reach.groupBy("countries").agg(F.count(F.lit(1)).alias("origins")).select(
        F.col("countries").cast("long"), F.col("origins").cast("long"))


def pair_counts(sets: DataFrame, items_col: str, weight_col: str, left: str, right: str,
                count_col: str) -> DataFrame:
    """Count pairs ``a < b`` inside sorted distinct item sets, weighted by set frequency.

    ``sets`` holds one row per distinct item set with the number of groups
    having exactly that set; pairs are formed once per distinct set, never
    once per group.
    """
    arr = F.col(items_col)
    pairs = F.flatten(F.transform(arr, lambda a, i: F.transform(
        F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return (sets.select(F.explode(pairs).alias("p"), weight_col)
            .groupBy(F.col("p.a").alias(left), F.col("p.b").alias(right))
            .agg(F.sum(weight_col).cast("long").alias(count_col)))


def item_sets(pairs_df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """``(items, groups)``: each distinct sorted item set and how many groups have it."""
    per_group = (pairs_df.select(group_col, item_col).distinct()
                 .groupBy(group_col).agg(F.array_sort(F.collect_list(item_col)).alias("items")))
    return (per_group.where(F.size("items") >= 2)
            .groupBy("items").agg(F.count(F.lit(1)).alias("groups")))


def country_overlap(country_summary: DataFrame) -> DataFrame:
    """Distinct origins shared by each pair of countries in the newest listed month."""
    rows = _newest_listing(country_summary).where(F.col("country").isNotNull())
    sets = item_sets(rows, "origin", "country")
    return pair_counts(sets, "items", "groups", "country_a", "country_b", "shared")


# -- local origins over time ------------------------------------------------------

def local_sets(field_visits: DataFrame, country_summary: DataFrame,
               country: str) -> tuple[DataFrame, DataFrame]:
    """P's local origins ``(yyyymm, origin, idx)`` and its present months ``(yyyymm, idx)``.

    Present months are numbered from 0 in ascending order.
    """
    fv = field_visits.where(F.col("country") == F.lit(country))
    # One row per present month of one country: bounded by the calendar.
    months = (fv.select("country", "yyyymm").distinct()
              .withColumn("idx", F.row_number().over(Window.partitionBy("country").orderBy("yyyymm")) - 1)
              .drop("country"))
    cs = country_summary.join(F.broadcast(months.select("yyyymm")), "yyyymm", "left_semi")
    local = local_by_month(fv, cs).select("yyyymm", "origin")
    return local.join(F.broadcast(months), "yyyymm"), months


def local_origin_churn(field_visits: DataFrame, country_summary: DataFrame, country: str) -> DataFrame:
    """Per present month after the first: origins entering, exiting and staying local."""
    local, months = local_sets(field_visits, country_summary, country)
    by_origin = Window.partitionBy("origin").orderBy("idx")
    marked = (local.withColumn("prev_idx", F.lag("idx").over(by_origin))
              .withColumn("next_idx", F.lead("idx").over(by_origin)))
    stayed_or_entered = marked.where(F.col("idx") > 0).select(
        F.col("idx"),
        F.when(F.col("prev_idx") == F.col("idx") - 1, 1).otherwise(0).alias("stayed"),
        F.when(F.col("prev_idx") == F.col("idx") - 1, 0).otherwise(1).alias("entered"),
        F.lit(0).alias("exited"))
    exits = marked.where(F.col("next_idx").isNull() | (F.col("next_idx") != F.col("idx") + 1)).select(
        (F.col("idx") + 1).alias("idx"), F.lit(0).alias("stayed"), F.lit(0).alias("entered"),
        F.lit(1).alias("exited"))
    events = stayed_or_entered.unionByName(exits)
    totals = events.groupBy("idx").agg(*[F.sum(c).alias(c) for c in ("entered", "exited", "stayed")])
    return (months.where(F.col("idx") > 0).join(totals, "idx", "left")
            .select(F.col("yyyymm").alias("month"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("entered", "exited", "stayed")]))


def stable_local_origins(field_visits: DataFrame, country_summary: DataFrame, country: str,
                         span: int = 3) -> DataFrame:
    """Origins local to P in each of its ``span`` newest present months."""
    fv = field_visits.where(F.col("country") == F.lit(country))
    newest = fv.select("yyyymm").distinct().orderBy(F.desc("yyyymm")).limit(span)
    # At most ``span`` rows.
    fv_recent = fv.join(F.broadcast(newest), "yyyymm", "left_semi")
    cs_recent = country_summary.join(F.broadcast(newest), "yyyymm", "left_semi")
    local = local_by_month(fv_recent, cs_recent).select("yyyymm", "origin")
    considered = newest.agg(F.count(F.lit(1)).alias("months"))
    per_origin = local.groupBy("origin").agg(F.count(F.lit(1)).alias("seen"))
    return (per_origin.join(F.broadcast(considered), F.col("seen") == F.col("months"))
            .select("origin", F.col("months").cast("long")))


def local_origin_history(field_visits: DataFrame, country_summary: DataFrame) -> DataFrame:
    """Validity ranges of every country's local origins over its present months."""
    return validity_ranges(local_by_month(field_visits, country_summary),
                           field_visits.select("country", "yyyymm").distinct())


def validity_ranges(local: DataFrame, months: DataFrame) -> DataFrame:
    """Ranges of ``local`` ``(country, yyyymm, origin)`` over the ``(country, yyyymm)`` of ``months``.

    A range is a maximal run of consecutive present months; ``valid_to`` is
    the first present month after the run, null when the run is still open.
    """
    months = months.withColumn(
        "idx", F.row_number().over(Window.partitionBy("country").orderBy("yyyymm")) - 1)
    local = local.join(months, ["country", "yyyymm"])
    run = Window.partitionBy("country", "origin").orderBy("idx")
    islands = local.withColumn("grp", F.col("idx") - F.row_number().over(run))
    ranges = islands.groupBy("country", "origin", "grp").agg(
        F.min("yyyymm").alias("valid_from"), F.max("idx").alias("last_idx"))
    after = months.select("country", F.col("idx").alias("next_idx"), F.col("yyyymm").alias("valid_to"))
    return (ranges.withColumn("next_idx", F.col("last_idx") + 1)
            .join(after, ["country", "next_idx"], "left")
            .select("country", "origin", "valid_from", "valid_to"))


def slowdown_alerts(metrics: DataFrame, least_months: int = 6, spreads: float = 2.0) -> DataFrame:
    """Sites and months whose fast-paint share lies far below the mean of all earlier months.

    ``metrics`` has one row per month and origin.  An alert needs ``least_months`` earlier months
    that are not all alike, and a share more than ``spreads`` sample deviations below their mean.
    Months without a share are left out; gaps and earlier alerts don't matter.
    """
    earlier = Window.partitionBy("origin").orderBy("yyyymm").rowsBetween(Window.unboundedPreceding, -1)
    series = metrics.where(F.col("fast_fcp").isNotNull()).select(
        "yyyymm", "origin", "fast_fcp", F.avg("fast_fcp").over(earlier).alias("usual"),
        F.stddev_samp("fast_fcp").over(earlier).alias("spread"), F.count("fast_fcp").over(earlier).alias("months"),
        (F.min("fast_fcp").over(earlier) < F.max("fast_fcp").over(earlier)).alias("varies"))
    return series.where((F.col("months") >= least_months) & F.col("varies")
                        & (F.col("fast_fcp") < F.col("usual") - spreads * F.col("spread"))).drop("varies")


def listing_reconciliation(field_visits: DataFrame, country_summary: DataFrame) -> DataFrame:
    """How the country-origin list and the field data differ, per month and country.

    Both sources are reduced to one row per month, origin and country before they meet.  An
    origin then has at most as many rows as there are countries.  Columns: origins ``listed`` and
    ``seen``, those in one source only, and the seen origins that the list's errors keep out of
    (``missed_local``) or put into (``false_local``) the country's local sites.
    """
    seen = field_visits.select("yyyymm", "country", "origin").distinct().select(
        "*", F.lit(1).alias("seen"), F.lit(0).cast("long").alias("listings"))
    listed = country_summary.where(F.col("country").isNotNull()).groupBy("yyyymm", "country", "origin").agg(
        F.lit(0).alias("seen"), F.count(F.lit(1)).alias("listings"))
    both = seen.unionByName(listed).groupBy("yyyymm", "origin", "country").agg(
        F.max("seen").alias("seen"), F.sum("listings").alias("listings"))
    of_origin = Window.partitionBy("yyyymm", "origin")
    facts = both.select(
        "yyyymm", "country", (F.col("seen") == 1).alias("seen"), (F.col("listings") > 0).alias("listed"),
        (F.sum("seen").over(of_origin) == 1).alias("only_here"), (F.sum("listings").over(of_origin) == 1).alias("listed_once"))
    is_seen = F.col("seen")
    counts = facts.groupBy("yyyymm", "country").agg(
        F.count_if("listed").alias("listed"), F.count_if(is_seen).alias("seen"),
        F.count_if(F.col("listed") & ~is_seen).alias("only_listed"), F.count_if(is_seen & ~F.col("listed")).alias("only_seen"),
        F.count_if(is_seen & F.col("only_here") & ~F.col("listed_once")).alias("missed_local"),
        F.count_if(is_seen & ~F.col("only_here") & F.col("listed_once")).alias("false_local"))
    with small_tasks(field_visits.sparkSession, field_visits.count() + country_summary.count()):
        return materialize(counts, "listing-reconciliation")
