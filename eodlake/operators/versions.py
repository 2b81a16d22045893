"""Every version of every stored bar, with the time it held.

The raw table keeps only the latest delivery of a bar. The history of its values is kept here, so that the table can
be read as it stood at any past moment, and so that anything derived from it can be judged without hindsight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators.feed import FOLDED_RAW_CTE, accepted_deliveries
from eodlake.schema import PRICE_KEY

VALUES = ["open", "high", "low", "close", "volume"]


def bar_versions(feed: DataFrame) -> DataFrame:
    """One row per version of a (ticker, trade_date): its number, its values, and from when until when it held.

    A delivery starts a version if it changes a value; nulls are equal. Copies of a delivery change nothing, so
    replays need no removal before the one shuffle by key, which spreads a ticker with many deliveries over its dates.
    """
    by_key = Window.partitionBy(*PRICE_KEY).orderBy("delivered_at")
    values = F.struct(*VALUES)
    changed = (F.row_number().over(by_key) == 1) | ~values.eqNullSafe(F.lag(values).over(by_key))
    started = accepted_deliveries(feed).withColumn("_changed", changed).where("_changed")
    return started.select(
        *PRICE_KEY,
        F.row_number().over(by_key).alias("version"),
        *VALUES,
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(by_key).alias("valid_to"),
    )


def holds_at(moment: Column) -> Column:
    """Whether a version held at a moment: from its start until just before the next one's."""
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def bars_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The stored bars as they stood at a moment."""
    return versions.where(holds_at(F.lit(moment).cast("timestamp"))).select(*PRICE_KEY, *VALUES)


# Reference SQL (DuckDB) of the versions.
BAR_VERSIONS_SQL = f"""WITH {FOLDED_RAW_CTE},
changes AS (
    SELECT ticker, trade_date, delivered_at, open, high, low, close, volume,
           row(open, high, low, close, volume) IS DISTINCT FROM lag(row(open, high, low, close, volume)) OVER w
           OR row_number() OVER w = 1 AS changed
    FROM deliveries WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY delivered_at)
)
SELECT ticker, trade_date, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume,
       delivered_at AS valid_from, lead(delivered_at) OVER w AS valid_to
FROM changes WHERE changed
WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY delivered_at)"""
