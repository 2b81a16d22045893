"""Copy price tables to and from a relational database over JDBC.

Writing replaces the database table's contents. Reading splits the table into ranges of
``trade_date`` so that several executors read in parallel, one range each; the bounds only shape
the ranges, rows outside them are still read by the first and last range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eodlake.schema import RAW_COLUMNS


def write_prices(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df`` (raw price columns)."""
    (
        df.select(RAW_COLUMNS)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_prices(
    spark: SparkSession,
    url: str,
    table: str,
    first_date: dt.date,
    last_date: dt.date,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` back in ``partitions`` parallel ranges of trade_date."""
    return (
        spark.read.option("partitionColumn", "trade_date")
        .option("lowerBound", first_date.isoformat())
        .option("upperBound", (last_date + dt.timedelta(days=1)).isoformat())
        .option("numPartitions", str(partitions))
        .jdbc(url, table, properties=properties or {})
        .select(RAW_COLUMNS)
    )
