"""Ad-hoc SQL over the published layers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def query_marts(spark: SparkSession, sql: str, args: dict | None = None, cache: bool = False) -> DataFrame:
    """Run ``sql`` against the published tables (``raw.prices``, ``staging.clean_bars``,
    ``marts.*``) with bound parameters (``:name`` markers), optionally kept cached.

    Values are passed as parameters, never pasted into the SQL text, so any ticker text is safe.
    """
    result = spark.sql(sql, args=args or {})
    return result.persist(StorageLevel.MEMORY_AND_DISK) if cache else result


def refresh_published(spark: SparkSession, tables: list[str]) -> None:
    """Drop cached data and file listings of ``tables`` after a publish replaced them."""
    for name in tables:
        spark.catalog.refreshTable(name)
