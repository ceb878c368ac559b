"""Declared schemas of the seven source tables.

Nothing is inferred on read: periods stay text (``yyyymm`` like ``201907``,
``crawl_date`` like ``2019_07_01``), so text order is time order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*specs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in specs])


NAMED = _fields(("name", StringType()))

HISTOGRAM_BIN = _fields(("start", LongType()), ("end", LongType()), ("density", DoubleType()))

FIELD_VISITS = _fields(
    ("country", StringType()),
    ("yyyymm", StringType()),
    ("origin", StringType()),
    ("effective_connection_type", NAMED),
    ("form_factor", NAMED),
    ("first_contentful_paint", ArrayType(HISTOGRAM_BIN, True)),
)

COUNTRY_SUMMARY = _fields(
    ("yyyymm", StringType()),
    ("country", StringType()),
    ("origin", StringType()),
    ("rank", LongType()),
    ("desktop_density", DoubleType()),
    ("phone_density", DoubleType()),
    ("tablet_density", DoubleType()),
)

METRICS_SUMMARY = _fields(
    ("yyyymm", StringType()),
    ("origin", StringType()),
    ("fast_fcp", DoubleType()),
    ("avg_fcp", DoubleType()),
    ("slow_fcp", DoubleType()),
    ("fast_fid", DoubleType()),
    ("avg_fid", DoubleType()),
    ("slow_fid", DoubleType()),
    ("p75_fcp", LongType()),
)

LIGHTHOUSE = _fields(
    ("crawl_date", StringType()),
    ("client", StringType()),
    ("url", StringType()),
    ("report", StringType()),
    ("fetched_at", TimestampType()),
)

BYTE_COLUMNS = [
    "bytesTotal", "bytesHtml", "bytesCSS", "bytesJS", "bytesImg", "bytesFont",
    "bytesHtmlDoc", "bytesFlash", "bytesJson", "bytesOther",
]

SUMMARY_PAGES = _fields(
    ("pageid", LongType()),
    ("crawl_date", StringType()),
    ("client", StringType()),
    ("url", StringType()),
    ("started_at", TimestampType()),
    ("reqTotal", LongType()),
    *[(name, LongType()) for name in BYTE_COLUMNS],
    ("cdn", StringType()),
)

TECHNOLOGIES = _fields(
    ("crawl_date", StringType()),
    ("client", StringType()),
    ("url", StringType()),
    ("category", StringType()),
    ("app", StringType()),
    ("info", StringType()),
)

RESPONSE_BODIES = _fields(
    ("requestid", LongType()),
    ("crawl_date", StringType()),
    ("client", StringType()),
    ("page", StringType()),
    ("url", StringType()),
    ("body", StringType()),
    ("truncated", BooleanType()),
    ("fetched_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "field_visits": FIELD_VISITS,
    "country_summary": COUNTRY_SUMMARY,
    "metrics_summary": METRICS_SUMMARY,
    "lighthouse": LIGHTHOUSE,
    "summary_pages": SUMMARY_PAGES,
    "technologies": TECHNOLOGIES,
    "response_bodies": RESPONSE_BODIES,
}

# The column that carries each crawl table's fetch or crawl time.
CRAWL_TIME_COLUMN = {
    "lighthouse": "fetched_at",
    "summary_pages": "started_at",
    "response_bodies": "fetched_at",
}
