"""Small source tables built by tests, written as Parquet with the declared schemas."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from sitelens.sources.schemas import SCHEMAS
from sitelens.sources.tables import Sources

A = "https://a.example"


def write_tables(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Write each named table (rows as dicts; absent columns are null) and return Sources.

    Tables not given are written empty.
    """
    base = tempfile.mkdtemp(prefix="sitelens-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        ordered = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(ordered, schema).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return Sources.from_dir(spark, base)


def named(value):
    return None if value is None else {"name": value}


def field(country, yyyymm, origin, connection=None, form_factor=None, hist=None):
    return {"country": country, "yyyymm": yyyymm, "origin": origin,
            "effective_connection_type": named(connection) if connection != "__null_struct__" else None,
            "form_factor": named(form_factor), "first_contentful_paint": hist}


def listed(yyyymm, country, origin, rank=1000):
    return {"yyyymm": yyyymm, "country": country, "origin": origin, "rank": rank}
