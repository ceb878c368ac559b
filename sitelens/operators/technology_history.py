"""Technologies over time and by version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.urls import strip_trailing_slashes
from sitelens.operators.cohorts import local_origins_all_countries
from sitelens.plans.ingest import merged_metrics
from sitelens.sources.periods import first_of_month, latest_date
from sitelens.sources.tables import Sources

VERSION = r"^[0-9]+(\.[0-9]+)*\z"


def version_key(version: Column | str) -> Column:
    """Text that sorts as its version does: number by number, missing numbers counting as 0; null if it is none.

    Each number is led by its count of digits, so numbers of any length compare by value.
    """
    text = F.col(version) if isinstance(version, str) else version
    short = F.regexp_replace(F.regexp_replace(text, r"(^|\.)0+(?=[0-9])", "$1"), r"(\.0)+\z", "")
    numbers = F.transform(F.split(short, r"\."), lambda n: F.concat(F.lpad(F.length(n).cast("string"), 9, "0"), n))
    return F.when(text.rlike(VERSION), F.array_join(numbers, ""))


def outdated_technology(sources: Sources) -> DataFrame:
    """Local sites of each country with a version of each technology, and those below the newest one seen.

    A site that shows several versions counts with its greatest.  Columns ``country, app, newest,
    origins, outdated``.
    """
    crawl = latest_date(sources.technologies, client=None)
    found = (sources.technologies.where(F.col("crawl_date") == crawl)
             .select("app", "info", strip_trailing_slashes("url").alias("origin"), version_key("info").alias("version"))
             .where(F.col("version").isNotNull()))
    newest = found.groupBy("app", "version").agg(F.min("info").alias("info")).groupBy("app").agg(
        F.max(F.struct("version", "info")).alias("newest"))
    local = local_origins_all_countries(sources.field_visits, sources.country_summary).select("country", "origin")
    of_site = found.where(F.col("origin").isNotNull()).groupBy("app", "origin").agg(F.max("version").alias("version"))
    return (of_site.join(local, "origin").groupBy("country", "app", "version").count().join(newest, "app")
            .groupBy("country", "app", F.col("newest.info").alias("newest"))
            .agg(F.sum("count").alias("origins"),
                 F.sum(F.when(F.col("version") < F.col("newest.version"), F.col("count")).otherwise(0)).alias("outdated")))


def technology_switch_effect(sources: Sources) -> DataFrame:
    """Mean fast-paint share before and after sites adopt, drop, keep or do without each technology.

    A step leads from one first-of-month mobile crawl of a site to its next, where both months
    have a share.  A technology is absent in all steps in which it isn't found, so those are counted
    as the rest of all steps and never listed.  Columns ``app, status, steps, before, after``.
    """
    seen = (sources.technologies.where((F.col("client") == "mobile") & first_of_month())
            .select(strip_trailing_slashes("url").alias("site"), "crawl_date", "app").distinct())
    share = merged_metrics(sources.metrics_summary).select(
        F.col("origin").alias("site"), "yyyymm", F.col("fast_fcp").cast("decimal(28,14)").alias("share"))
    crawls = seen.select("site", "crawl_date").distinct().withColumn(
        "yyyymm", F.replace(F.substring("crawl_date", 1, 7), F.lit("_"), F.lit(""))).join(share, ["site", "yyyymm"], "left")
    order = Window.partitionBy("site").orderBy("crawl_date")
    steps = crawls.select(
        "site", F.col("crawl_date").alias("step"), F.lag("crawl_date").over(order).alias("earlier"),
        F.lag("share").over(order).alias("before"), F.col("share").alias("after")).where(
        F.col("before").isNotNull() & F.col("after").isNotNull())

    sums = [F.count(F.lit(1)).alias("steps"), F.sum("before").alias("before"), F.sum("after").alias("after")]
    ends = F.explode(F.array(F.struct(F.col("earlier").alias("crawl_date"), F.lit(False).alias("is_after")),
                             F.struct(F.col("step").alias("crawl_date"), F.lit(True).alias("is_after"))))
    found = (steps.select("*", ends.alias("end")).select("*", "end.crawl_date", "end.is_after")
             .join(seen, ["site", "crawl_date"]).groupBy("site", "step", "app")
             .agg(F.bool_or("is_after").alias("now"), F.bool_and("is_after").alias("new"),
                  F.first("before").alias("before"), F.first("after").alias("after")))
    status = F.when(~F.col("now"), "dropped").when(F.col("new"), "adopted").otherwise("kept")
    present = found.groupBy("app", status.alias("status")).agg(*sums)
    rest = present.groupBy("app").agg(*[F.sum(c).alias(f"_{c}") for c in ("steps", "before", "after")])
    # One row of totals.
    absent = (seen.select("app").distinct().join(rest, "app", "left").crossJoin(F.broadcast(steps.agg(*sums)))
              .select("app", F.lit("absent").alias("status"),
                      *[(F.col(c) - F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("steps", "before", "after")])
              .where(F.col("steps") > 0))
    return present.unionByName(absent).select(
        "app", "status", F.col("steps").cast("long").alias("steps"),
        *[(F.col(c).cast("double") / F.col("steps")).alias(c) for c in ("before", "after")])
