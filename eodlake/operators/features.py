"""Relative strength against the benchmark and the wide daily feature table.

The feature table is logically six left joins of single-indicator marts on (ticker, trade_date).
Because every mart is a window over the same per-ticker ordering, it is built here as one windowed
pass over the clean panel; the only join left is attaching the benchmark's 20-bar return by date.
That side has at most one row per trading day, so it is broadcast after a row-count check, and the
panel is never shuffled by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.operators.indicators import indicator_panel
from eodlake.schema import BENCHMARK_TICKER, FEATURE_COLUMNS


def benchmark_series(panel: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """The benchmark's 20-bar return per trade date, ready to broadcast (one row per date)."""
    series = panel.where(F.col("ticker") == F.lit(benchmark)).select(
        "trade_date", F.col("period_return_20d").alias("benchmark_20d_return")
    )
    return broadcast_if_bounded(series)


def with_relative_strength(panel: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Attach stock, benchmark and relative 20-bar returns; all three are null on benchmark rows.

    The benchmark value is taken on exactly the same date; a date without a benchmark bar gives
    nulls and nothing is filled forward.
    """
    joined = panel.join(benchmark_series(panel, benchmark), "trade_date", "left")
    is_stock = F.col("ticker") != F.lit(benchmark)
    stock = F.when(is_stock, F.col("period_return_20d"))
    bench = F.when(is_stock, F.col("benchmark_20d_return"))
    return joined.withColumns(
        {
            "stock_20d_return": stock,
            "benchmark_20d_return": bench,
            "relative_strength_20d": stock - bench,
        }
    )


def relative_strength(clean: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Each stock's 20-bar return minus the benchmark's on the same date, in percentage points."""
    return (
        with_relative_strength(indicator_panel(clean), benchmark)
        .where(F.col("ticker") != F.lit(benchmark))
        .select("ticker", "trade_date", "stock_20d_return", "benchmark_20d_return", "relative_strength_20d")
    )


def daily_features(clean: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """One row per clean bar, benchmark included, with all fifteen feature columns."""
    return with_relative_strength(indicator_panel(clean), benchmark).select(FEATURE_COLUMNS)


def benchmark_gaps(clean: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Dates with clean stock bars but no clean benchmark bar, with the number of stock bars.

    On these dates relative strength is null for every stock. One aggregation by date, partially
    combined before the shuffle.
    """
    is_bench = F.col("ticker") == F.lit(benchmark)
    per_date = clean.groupBy("trade_date").agg(
        F.count_if(~is_bench).alias("stock_bars"),
        F.count_if(is_bench).alias("bench_bars"),
    )
    return per_date.where((F.col("stock_bars") > 0) & (F.col("bench_bars") == 0)).select("trade_date", "stock_bars")


# The eight marts built from the staging layer, in build order.
MART_NAMES = [
    "daily_returns",
    "moving_averages",
    "volatility_20d",
    "rsi_14d",
    "atr_14d",
    "volume_ratio",
    "relative_strength",
    "daily_features",
]


def layer_tables(clean: DataFrame, benchmark: str = BENCHMARK_TICKER, panel: DataFrame | None = None) -> dict[str, DataFrame]:
    """The staging layer and the eight marts, each as its own table would hold it.

    All marts are projections of one panel (``panel``, when the caller has already materialized
    it, else computed from ``clean``), so writing them or checking them scans one dataset. A panel without
    relative strength gets it only for the two marts that hold it, which spares the others the join.
    """
    if panel is None:
        panel = feature_panel(clean, benchmark)
    compared = panel if "relative_strength_20d" in panel.columns else with_relative_strength(panel, benchmark)
    stock = F.col("ticker") != F.lit(benchmark)
    return {
        "clean_bars": clean,
        "daily_returns": panel.select("ticker", "trade_date", "close", "prev_close", "daily_return_pct"),
        "moving_averages": panel.select("ticker", "trade_date", "close", "ma_20d", "ma_50d"),
        "volatility_20d": panel.select("ticker", "trade_date", "daily_return_pct", "vol_20d"),
        "rsi_14d": panel.select("ticker", "trade_date", "rsi_14d"),
        "atr_14d": panel.where(~F.col("is_first_bar")).select("ticker", "trade_date", "true_range", "atr_14d"),
        "volume_ratio": panel.select(
            "ticker", "trade_date", "volume", "avg_vol_20d", "vol_ratio", "high_52w", "pct_of_52w_high"
        ),
        "relative_strength": compared.where(stock).select(
            "ticker", "trade_date", "stock_20d_return", "benchmark_20d_return", "relative_strength_20d"
        ),
        "daily_features": compared.select(FEATURE_COLUMNS),
    }


def feature_panel(clean: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Every indicator column plus relative strength, before projection to the marts."""
    return with_relative_strength(indicator_panel(clean), benchmark)


# Reference SQL (DuckDB) of the benchmark gaps, over a ``clean`` relation defined by the caller.
BENCHMARK_GAPS_SELECT = """
SELECT trade_date, count(*) FILTER (WHERE ticker <> 'MKT COMPOSITE') AS stock_bars
FROM clean GROUP BY trade_date
HAVING count(*) FILTER (WHERE ticker <> 'MKT COMPOSITE') > 0
   AND count(*) FILTER (WHERE ticker = 'MKT COMPOSITE') = 0"""
