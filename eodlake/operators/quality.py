"""Data-quality checks over the staging layer and the marts.

A check yields violating rows (or a violation count) and passes when there are none. The gate runs
all 27 checks and allows publishing only when every count is zero. New layers are counted while they are
written; over existing tables, one aggregation per table serves all its columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from eodlake.schema import BENCHMARK_TICKER, PRICE_KEY

# Columns that must never be null, per layer table: the staging layer's seven bar columns, the key
# of every mart, and the close of the returns mart and of the feature table.
NOT_NULL_CHECKS: dict[str, list[str]] = {
    "clean_bars": ["ticker", "trade_date", "open", "high", "low", "close", "volume"],
    "daily_returns": ["ticker", "trade_date", "close"],
    "moving_averages": ["ticker", "trade_date"],
    "volatility_20d": ["ticker", "trade_date"],
    "rsi_14d": ["ticker", "trade_date"],
    "atr_14d": ["ticker", "trade_date"],
    "volume_ratio": ["ticker", "trade_date"],
    "relative_strength": ["ticker", "trade_date"],
    "daily_features": ["ticker", "trade_date", "close"],
}

DUPLICATE_CHECK = "no_duplicate_ticker_trade_date"
OHLCV_CHECK = "invalid_ohlcv_values"


def null_counts(table: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """table_name, column_name, violations = rows where the column is null, zero counts included."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "violations").select(
        F.lit(table_name).alias("table_name"), "column_name", "violations"
    )


def check_not_null(layers: Mapping[str, DataFrame], checks: Mapping[str, Sequence[str]] = NOT_NULL_CHECKS) -> DataFrame:
    """The not-null checks over the staging layer and the marts, one row per checked column."""
    parts = [null_counts(layers[name], name, cols) for name, cols in checks.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: Sequence[str] = tuple(PRICE_KEY)) -> DataFrame:
    """Keys occurring more than once, with their ``row_count``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def repeats_first_time() -> Column:
    """True on the second row of every key, for counting repeated keys where bars lie in each ticker's order anyway."""
    bars = Window.partitionBy("ticker").orderBy("trade_date")
    one, two = (F.coalesce(F.lag("trade_date", n).over(bars) == F.col("trade_date"), F.lit(False)) for n in (1, 2))
    return one & ~two


def impossible_values(benchmark: str = BENCHMARK_TICKER) -> Column:
    """A stock bar with a non-positive price, negative volume or a high below the low."""
    c = F.col
    bad = (c("close") <= 0) | (c("open") <= 0) | (c("high") <= 0) | (c("low") <= 0) | (c("volume") < 0) | (c("high") < c("low"))
    return (c("ticker") != F.lit(benchmark)) & bad


def invalid_ohlcv(clean: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Stock bars with a non-positive price, negative volume or a high below the low.

    A null value alone never triggers it, and open or close outside [low, high] is not checked.
    The benchmark is exempt.
    """
    return clean.where(impossible_values(benchmark))


def write_counting(table: DataFrame, table_name: str, path: str, benchmark: str = BENCHMARK_TICKER) -> dict[str, int]:
    """Write a layer table and return its row count and the violations of its row checks, counted on the way.

    The result has ``rows``, one entry per column of NOT_NULL_CHECKS, and OHLCV_CHECK for the staging layer.
    """
    counts = [F.count(F.lit(1)).alias("rows")]
    counts += [F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_CHECKS[table_name]]
    if table_name == "clean_bars":
        counts.append(F.count_if(impossible_values(benchmark)).alias(OHLCV_CHECK))
    seen = Observation(table_name)
    table.observe(seen, *counts).write.option("compression", "zstd").parquet(path)
    return seen.get


def gate_from_counts(clean: DataFrame, counts: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """The 27 checks from the counts of ``write_counting`` per table.

    Repeated keys are looked for in ``clean`` unless the counts of the staging layer have them.
    """
    found = [(f"not_null_{name}_{column}", counts[name][column]) for name, columns in NOT_NULL_CHECKS.items() for column in columns]
    found.append((OHLCV_CHECK, counts["clean_bars"][OHLCV_CHECK]))
    repeated = counts["clean_bars"].get(DUPLICATE_CHECK)
    if repeated is not None:
        found.append((DUPLICATE_CHECK, repeated))
    counted = clean.sparkSession.createDataFrame(found, "check_name string, violations bigint")
    if repeated is None:
        counted = counted.unionByName(_repeated_keys(clean))
    return counted.withColumn("passed", F.col("violations") == 0)


def _repeated_keys(clean: DataFrame) -> DataFrame:
    return duplicate_keys(clean).agg(F.count(F.lit(1)).alias("violations")).select(F.lit(DUPLICATE_CHECK).alias("check_name"), "violations")


def quality_gate(layers: Mapping[str, DataFrame], benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """All 27 checks over existing tables as rows of check_name, violations, passed."""
    not_null = check_not_null(layers).select(
        F.concat(F.lit("not_null_"), F.col("table_name"), F.lit("_"), F.col("column_name")).alias("check_name"),
        "violations",
    )
    clean = layers["clean_bars"]
    ohlcv = invalid_ohlcv(clean, benchmark).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(OHLCV_CHECK).alias("check_name"), "violations"
    )
    return not_null.unionByName(_repeated_keys(clean)).unionByName(ohlcv).withColumn("passed", F.col("violations") == 0)


# Reference SQL (DuckDB) of the OHLCV check, over a ``clean`` relation defined by the caller.
INVALID_OHLCV_SELECT = """
SELECT * FROM clean
WHERE ticker <> 'MKT COMPOSITE'
  AND (close <= 0 OR open <= 0 OR high <= 0 OR low <= 0 OR volume < 0 OR high < low)"""
