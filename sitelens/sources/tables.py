"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sitelens.sources.schemas import SCHEMAS


@dataclass
class Sources:
    """Where the seven source tables live.

    ``paths`` maps a table name to a Parquet file or folder.  A folder may be
    partitioned (for example by ``country``/``yyyymm`` or
    ``crawl_date``/``client``); the declared schema keeps partition values as
    text, and filters on them prune whole folders.
    """

    spark: SparkSession
    paths: dict[str, str]
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, suffix: str = ".parquet") -> "Sources":
        """Tables stored side by side as ``<base_dir>/<name><suffix>``."""
        base = base_dir.rstrip("/")
        return cls(spark, {name: f"{base}/{name}{suffix}" for name in SCHEMAS})

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        if name not in self._cache:
            self._cache[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.paths[name])
        return self._cache[name]

    @property
    def field_visits(self) -> DataFrame:
        return self.table("field_visits")

    @property
    def country_summary(self) -> DataFrame:
        return self.table("country_summary")

    @property
    def metrics_summary(self) -> DataFrame:
        return self.table("metrics_summary")

    @property
    def lighthouse(self) -> DataFrame:
        return self.table("lighthouse")

    @property
    def summary_pages(self) -> DataFrame:
        return self.table("summary_pages")

    @property
    def technologies(self) -> DataFrame:
        return self.table("technologies")

    @property
    def response_bodies(self) -> DataFrame:
        return self.table("response_bodies")


def sources_at(spark: SparkSession, base_dir: str) -> Sources:
    """Sources stored as ``<base_dir>/<table>.parquet``."""
    return Sources.from_dir(spark, base_dir)
