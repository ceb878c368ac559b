"""Finding the newest periods of the field and crawl data.

Reports filter their sources on these periods, so the lookups return plain
values: a literal in a filter prunes partitions and reaches the Parquet scan.
Each lookup is one aggregate over a single column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class EmptySourceError(RuntimeError):
    """A lookup found no rows to take a period from."""


def _scalar(df: DataFrame, message: str) -> str:
    row = df.first()
    value = row[0] if row is not None else None
    if value is None:
        raise EmptySourceError(message)
    return value


def latest_field_month_frame(field_visits: DataFrame, country: str) -> DataFrame:
    """One row ``(country, yyyymm)`` with the newest month of ``country``.

    Evaluating it fails with a clear error when the country has no rows.
    """
    newest = F.max("yyyymm")
    return (
        field_visits.where(F.col("country") == F.lit(country))
        .agg(newest.alias("yyyymm"))
        .select(
            F.lit(country).alias("country"),
            F.when(F.col("yyyymm").isNull(),
                   F.raise_error(F.lit(f"no field data for country {country!r}")))
            .otherwise(F.col("yyyymm")).cast("string").alias("yyyymm"),
        )
    )


def latest_field_month(field_visits: DataFrame, country: str) -> str:
    """The newest ``yyyymm`` with field rows for ``country``."""
    return _scalar(
        field_visits.where(F.col("country") == F.lit(country)).agg(F.max("yyyymm")),
        f"no field data for country {country!r}")


def latest_crawl_date_frame(lighthouse: DataFrame) -> DataFrame:
    """One row ``(crawl_date)``: the newest lab crawl over all clients."""
    return lighthouse.agg(F.max("crawl_date").alias("crawl_date")).select(
        F.when(F.col("crawl_date").isNull(), F.raise_error(F.lit("lighthouse has no rows")))
        .otherwise(F.col("crawl_date")).cast("string").alias("crawl_date"))


def latest_crawl_date(lighthouse: DataFrame) -> str:
    """The newest lab crawl date over all clients."""
    return _scalar(lighthouse.agg(F.max("crawl_date")), "lighthouse has no rows")


def latest_date(crawl_table: DataFrame, client: str | None = "mobile") -> str:
    """The newest ``crawl_date`` of a crawl table, for one client or all."""
    rows = crawl_table if client is None else crawl_table.where(F.col("client") == client)
    return _scalar(rows.agg(F.max("crawl_date")), f"no crawl rows for client {client!r}")


def first_of_month(crawl_date: Column | str = "crawl_date") -> Column:
    """Crawls on the first day of a month."""
    col = F.col(crawl_date) if isinstance(crawl_date, str) else crawl_date
    return col.endswith("01")


def newest_first_of_month_dates(crawl_table: DataFrame, count: int = 2,
                                client: str = "mobile") -> list[str]:
    """The ``count`` newest first-of-month crawl dates of one client, newest first."""
    rows = (crawl_table.where((F.col("client") == client) & first_of_month())
            .select("crawl_date").distinct()
            .orderBy(F.desc("crawl_date")).limit(count).collect())
    return [r[0] for r in rows]


def crawl_midnight_seconds(crawl_date: Column | str = "crawl_date") -> Column:
    """Seconds since the epoch of 00:00 UTC on a ``YYYY_MM_DD`` crawl date."""
    col = F.col(crawl_date) if isinstance(crawl_date, str) else crawl_date
    return F.unix_date(F.to_date(col, "yyyy_MM_dd")).cast("long") * F.lit(86400)
