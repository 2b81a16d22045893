"""The multi-factor stock screener over the daily feature table.

A *snapshot* is the feature rows of one date without the benchmark. A screen keeps rows whose
return, RSI, 52-bar-high proximity, volatility and volume ratio lie inside inclusive bounds; a null in
any of the five drops the row. Bounds left at their defaults are the snapshot's observed extremes,
which any non-null value satisfies, so a default bound reduces to a not-null test and needs no
per-date statistics. Screens are evaluated for one date or for every date at once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded_by
from eodlake.operators.market import as_of
from eodlake.operators.ranking import rank_tickers_within, rank_within
from eodlake.schema import BENCHMARK_TICKER, FEATURE_COLUMNS, LEVEL
from eodlake.session import materialize

# Smallest upper end of the volume-ratio slider.
VOL_RATIO_FLOOR = 5
# Row bound for broadcasting the saved screens to every task.
SAVED_SCREENS_MAX = 1_000_000

@dataclass(frozen=True)
class ScreenBounds:
    """Inclusive bounds of one screen; ``None`` means the slider's default."""

    return_min: float | None = None
    return_max: float | None = None
    rsi_min: float | None = None
    rsi_max: float | None = None
    min_pct_of_high: float = 0.0
    max_volatility: float | None = None
    min_vol_ratio: float = 0.0
    outperformers_only: bool = False


# The saved "sweep setup": moderate RSI, rising volume, near the high, beating the benchmark.
SWEEP_PRESET = ScreenBounds(rsi_min=0, rsi_max=60, min_pct_of_high=85, min_vol_ratio=1, outperformers_only=True)


def stocks(features: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    return features.where(F.col("ticker") != F.lit(benchmark))


def snapshot(features: DataFrame, date: dt.date | str | None = None, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Feature rows of one date without the benchmark; the default date is the table's latest,
    taken before the benchmark is removed."""
    return stocks(features, benchmark).where(F.col("trade_date") == as_of(features, date))


def by_strength() -> list[Column]:
    """Screen order: relative strength descending, nulls last, ties by ticker."""
    return [F.col("relative_strength_20d").desc_nulls_last(), F.col("ticker").asc()]


def _at_least(name: str, bound: float | None) -> Column:
    col = F.col(name)
    return col.isNotNull() if bound is None else col >= F.lit(bound)


def _at_most(name: str, bound: float | None) -> Column:
    col = F.col(name)
    return col.isNotNull() if bound is None else col <= F.lit(bound)


def screen_condition(bounds: ScreenBounds) -> Column:
    """Row filter of a screen whose default bounds are the snapshot's own extremes."""
    cond = (
        _at_least("daily_return_pct", bounds.return_min)
        & _at_most("daily_return_pct", bounds.return_max)
        & _at_least("rsi_14d", bounds.rsi_min)
        & _at_most("rsi_14d", bounds.rsi_max)
        & (F.col("pct_of_52w_high") >= F.lit(bounds.min_pct_of_high))
        & _at_most("vol_20d", bounds.max_volatility)
        & (F.col("vol_ratio") >= F.lit(bounds.min_vol_ratio))
    )
    if bounds.outperformers_only:
        cond = cond & outperforming()
    return cond


def outperforming() -> Column:
    return F.col("relative_strength_20d").isNotNull() & (F.col("relative_strength_20d") > 0)


def feature_snapshot(features: DataFrame, date: dt.date | str | None = None, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """One date's features for the screener, ranked by return descending with nulls first."""
    order = [F.col("daily_return_pct").desc_nulls_first(), F.col("ticker").asc()]
    return rank_within(snapshot(features, date, benchmark), [], order).select(*FEATURE_COLUMNS, "rank")


def screen_bounds(features: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Per date, the observed extremes the screener's sliders default to (nulls ignored)."""
    return stocks(features, benchmark).groupBy("trade_date").agg(
        F.min("daily_return_pct").alias("return_min"),
        F.max("daily_return_pct").alias("return_max"),
        F.min("rsi_14d").alias("rsi_min"),
        F.max("rsi_14d").alias("rsi_max"),
        F.max("vol_20d").alias("vol_max"),
        F.greatest(F.lit(VOL_RATIO_FLOOR).cast(LEVEL), F.max("vol_ratio")).cast(LEVEL).alias("vol_ratio_cap"),
    )


def run_screen(
    features: DataFrame,
    bounds: ScreenBounds = ScreenBounds(),
    date: dt.date | str | None = None,
    benchmark: str = BENCHMARK_TICKER,
) -> DataFrame:
    """One date's screen (default the latest), ranked by relative strength."""
    kept = snapshot(features, date, benchmark).where(screen_condition(bounds))
    return rank_within(kept, [], by_strength()).select(*FEATURE_COLUMNS, "rank")


def default_screen(features: DataFrame, date: dt.date | str | None = None, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Every filter at its default on one date, ranked by relative strength."""
    return run_screen(features, ScreenBounds(), date, benchmark)


def outperformers(features: DataFrame, date: dt.date | str | None = None, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Stocks with positive 20-bar relative strength on one date, ranked by it."""
    kept = snapshot(features, date, benchmark).where(outperforming())
    return rank_within(kept, [], by_strength()).select(*FEATURE_COLUMNS, "rank")


def sweep_preset(features: DataFrame, date: dt.date | str | None = None, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """The sweep-setup preset on one date, ranked by relative strength."""
    return run_screen(features, SWEEP_PRESET, date, benchmark)


def screen_all_dates(features: DataFrame, bounds: ScreenBounds = ScreenBounds(), benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """A screen evaluated on every date with each date's own defaults (no ranking)."""
    return stocks(features, benchmark).where(screen_condition(bounds)).select(*FEATURE_COLUMNS)


def default_screen_all_dates(features: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Default screen membership on every date, ranked by relative strength within each date."""
    kept = screen_all_dates(features, ScreenBounds(), benchmark)
    return rank_tickers_within(kept, ["trade_date"], by_strength())


def sweep_preset_all_dates(features: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Back-test of the sweep preset: every (ticker, date) that matched it."""
    return screen_all_dates(features, SWEEP_PRESET, benchmark)


def screen_summary(features: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Per date: how many stocks the default screen keeps, and the benchmark's 20-bar return.

    The benchmark return is the same on every snapshot row of a date, so ``max`` returns the
    first non-null one.
    """
    return stocks(features, benchmark).groupBy("trade_date").agg(
        F.count_if(screen_condition(ScreenBounds())).alias("matches"),
        F.max("benchmark_20d_return").alias("benchmark_20d_return"),
    )


SCREENED_COLUMNS = [
    "ticker",
    "trade_date",
    "daily_return_pct",
    "vol_20d",
    "rsi_14d",
    "vol_ratio",
    "pct_of_52w_high",
    "relative_strength_20d",
]


def saved_screen_results(features: DataFrame, screens: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Run every saved screen against its date's snapshot and rank the matching stocks.

    A screen's date is its as-of date or the table's latest. Null bounds take that snapshot's
    observed extremes (min/max return and RSI, max volatility) or 0 (high proximity, volume ratio).
    Screens and per-date extremes are small and broadcast after a size check; the snapshot rows
    are joined to the screens of their date and filtered, then ranked within each screen.
    """
    # The latest date, the extremes and the candidate rows all read one written copy.
    features = materialize(features.select(*SCREENED_COLUMNS), "screened-features")
    latest = as_of(features, None)
    wanted = screens.select(
        "screen_id",
        F.coalesce(F.col("as_of_date"), latest).alias("trade_date"),
        "return_min",
        "return_max",
        "rsi_min",
        "rsi_max",
        "min_pct_of_high",
        "max_volatility",
        "min_vol_ratio",
        "outperformers_only",
    )
    extremes = screen_bounds(features, benchmark).select("trade_date", "return_min", "return_max", "rsi_min", "rsi_max", "vol_max")
    e = {c: F.col(f"e.{c}").cast("double") for c in ["return_min", "return_max", "rsi_min", "rsi_max", "vol_max"]}
    resolved = wanted.alias("s").join(extremes.alias("e"), "trade_date", "left").select(
        "s.screen_id",
        "trade_date",
        F.coalesce("s.return_min", e["return_min"]).alias("lo_return"),
        F.coalesce("s.return_max", e["return_max"]).alias("hi_return"),
        F.coalesce("s.rsi_min", e["rsi_min"]).alias("lo_rsi"),
        F.coalesce("s.rsi_max", e["rsi_max"]).alias("hi_rsi"),
        F.coalesce("s.min_pct_of_high", F.lit(0.0)).alias("lo_pct_high"),
        F.coalesce("s.max_volatility", e["vol_max"]).alias("hi_vol"),
        F.coalesce("s.min_vol_ratio", F.lit(0.0)).alias("lo_vol_ratio"),
        "s.outperformers_only",
    )
    # One row per screen: the left join to one-row-per-date extremes adds none.
    pairs = stocks(features, benchmark).join(broadcast_if_bounded_by(resolved, screens, SAVED_SCREENS_MAX), "trade_date")
    col = F.col
    kept = pairs.where(
        col("daily_return_pct").between(col("lo_return"), col("hi_return"))
        & col("rsi_14d").between(col("lo_rsi"), col("hi_rsi"))
        & (col("pct_of_52w_high") >= col("lo_pct_high"))
        & (col("vol_20d") <= col("hi_vol"))
        & (col("vol_ratio") >= col("lo_vol_ratio"))
        & (~col("outperformers_only") | outperforming())
    )
    found = kept.select("screen_id", "trade_date", "ticker", "relative_strength_20d")
    return rank_tickers_within(found, ["screen_id"], by_strength())


# Display labels of the on-screen screener table, in display order (the benchmark's return is
# shown apart, as a metric, not as a column).
SCREEN_REPORT_LABELS = {
    "ticker": "Ticker",
    "trade_date": "Date",
    "close": "Close",
    "daily_return_pct": "Return %",
    "ma_20d": "MA 20D",
    "ma_50d": "MA 50D",
    "vol_20d": "Volatility 20D",
    "rsi_14d": "RSI 14D",
    "atr_14d": "ATR 14D",
    "vol_ratio": "Volume Ratio",
    "high_52w": "52W High",
    "pct_of_52w_high": "% of 52W High",
    "stock_20d_return": "Stock 20D Return %",
    "relative_strength_20d": "Relative Strength 20D",
}


def screen_report(screened: DataFrame) -> DataFrame:
    """The on-screen table of a ranked screen: numbers rounded half to even to 2 places after
    filtering and ranking, display labels, rank kept for ordering."""
    two = "decimal(18,2)"
    cols = [
        (F.col(c) if c in ("ticker", "trade_date") else F.bround(F.col(c), 2).cast(two)).alias(label)
        for c, label in SCREEN_REPORT_LABELS.items()
    ]
    return screened.select(*cols, "rank")
