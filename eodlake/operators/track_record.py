"""What a screen would have found on each past day with the data of that day, and what came of it.

Rebuilding the features once per day would cost days times bars. Most bars never change after their own day, so
the days of a ticker fall into *spells* within which nothing late arrived: all days of a spell see the same history,
only cut off at themselves. The windowed pass over the features runs once per spell, over its days and the few bars
before them that most indicators read. Only the 252-bar high reaches further back; it takes the highest of those older bars
as a value. So the work is that of one rebuild plus 49 bars per late arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators import features as ft
from eodlake.operators import indicators as ind
from eodlake.operators import screener as sc
from eodlake.operators.feed import staging_eligible
from eodlake.operators.versions import VALUES
from eodlake.schema import BENCHMARK_TICKER, FEATURE_COLUMNS, PRICE_KEY

# Bars after a match over which it is judged.
HORIZON = 20

# Before and after every day of the tables.
_FIRST_DAY, _LAST_DAY = dt.date(1600, 1, 1), dt.date(9999, 12, 31)


def _utc_day(moment: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def closing_versions(versions: DataFrame) -> DataFrame:
    """The versions that held at the end (UTC) of some day from their trade date on: from day ``known`` until before ``replaced``."""
    known = F.greatest(_utc_day("valid_from"), F.col("trade_date"))
    return versions.select(
        *PRICE_KEY, *VALUES, known.alias("known"), F.coalesce(_utc_day("valid_to"), F.lit(_LAST_DAY)).alias("replaced")
    ).where("known < replaced")


def _late_days(bars: Column) -> Column:
    """The days on which a ticker's past changed, in order, after a first day before all others."""
    came = F.transform(F.filter(bars, lambda bar: bar["known"] > bar["trade_date"]), lambda bar: bar["known"])
    gone = F.transform(F.filter(bars, lambda bar: bar["replaced"] < F.lit(_LAST_DAY)), lambda bar: bar["replaced"])
    return F.sort_array(F.array_distinct(F.concat(F.array(F.lit(_FIRST_DAY)), came, gone)))


def _peaks(bars: Column) -> Column:
    """The running maxima of ``high``: for each new one, after how many bars it is reached."""
    none = F.struct(F.lit(0).alias("n"), F.array().cast("array<struct<n:int,high:decimal(12,4)>>").alias("peaks"))

    def add(so_far: Column, bar: Column) -> Column:
        n, peaks = so_far["n"] + 1, so_far["peaks"]
        is_peak = bar["high"] > F.coalesce(F.get(peaks, F.size(peaks) - 1)["high"], bar["high"] - 1)
        return F.struct(n.alias("n"), F.when(is_peak, F.array_append(peaks, F.struct(n.alias("n"), bar["high"].alias("high")))).otherwise(peaks).alias("peaks"))

    return F.aggregate(bars, none, add, lambda found: found["peaks"])


def histories(closing: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """The bars that each spell of a ticker saw: its own days and as many earlier ones as most indicators read.

    ``ticker`` is (ticker, begins, ends). ``earlier_high`` is the highest price of the older bars that the 252-bar high of
    a row still covers. A ticker's versions are brought together in one row, which the trading calendar bounds.
    """
    bar = F.struct("trade_date", "known", "replaced", "high", "low", "close", "volume")
    latest_first = F.sort_array(F.collect_list(bar), asc=False)
    tickers = closing.where(staging_eligible(closing, benchmark)).groupBy("ticker").agg(latest_first.alias("_all"))
    # The arrays are never empty; plain ``posexplode`` would compute them a second time to test that.
    days = tickers.withColumn("_late", _late_days(F.col("_all"))).select("*", F.posexplode_outer("_late").alias("_n", "begins"))
    begins, ends = F.col("begins"), F.coalesce(F.get("_late", F.col("_n") + 1), F.lit(_LAST_DAY))
    spells = days.select("ticker", "begins", ends.alias("ends"), "_all")
    seen = spells.withColumn("_all", F.filter("_all", lambda b: (b["known"] < F.col("ends")) & (b["replaced"] > begins)))
    own = F.size(F.filter("_all", lambda b: b["trade_date"] >= begins))
    counted = seen.select(F.struct("ticker", "begins", "ends").alias("ticker"), "_all", own.alias("_own"))
    kept = F.col("_own") + ind.SHORT_LOOKBACK
    older = F.slice("_all", kept + 1, F.lit(ind.MAX_LOOKBACK - ind.SHORT_LOOKBACK))
    bars = F.when(F.col("_own") > 0, F.slice("_all", F.lit(1), kept))
    cut = counted.select("ticker", F.least(F.size("_all"), kept).alias("_size"), _peaks(older).alias("_peaks"), bars.alias("_bars"))
    rows = cut.select("ticker", "_size", "_peaks", F.posexplode_outer("_bars").alias("_n", "_bar")).where("_bar is not null")
    # A row's high covers itself, the rows before it, and as many older bars as are left of its period.
    left = F.lit(ind.HIGH_PERIOD) - (F.col("_size") - F.col("_n"))
    highest = F.try_element_at(F.filter("_peaks", lambda peak: peak["n"] <= left), F.lit(-1))["high"]
    return rows.select("ticker", "_bar.*", highest.alias("earlier_high")).drop("known", "replaced")


def features_as_known(versions: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """The feature rows of every date as a rebuild at the end of that date would have given them."""
    # One history per ticker and spell takes the place of a ticker in the indicators' windows.
    panel = ind.indicator_panel(histories(closing_versions(versions), benchmark))
    own_days = panel.where(F.col("trade_date") >= F.col("ticker.begins"))
    return ft.with_relative_strength(own_days.withColumn("ticker", F.col("ticker.ticker")), benchmark).select(FEATURE_COLUMNS)


def outcomes(matches: DataFrame, features: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The matches with the returns of their ticker's row ``horizon`` rows after their date, null while there is none.

    A match may have lost its own row since; rows are counted from its date, not from its row.
    """
    found = F.struct(
        F.col("trade_date").alias("exit_date"),
        F.col("stock_20d_return").alias("next_20d_return"),
        F.col("benchmark_20d_return").alias("benchmark_next_20d_return"),
        F.col("relative_strength_20d").alias("next_20d_excess"),
    )
    both = features.select(*PRICE_KEY, found.alias("_exit")).unionByName(
        matches.select(*PRICE_KEY, F.struct(*matches.columns).alias("_match")), allowMissingColumns=True
    )
    up_to_date = Window.partitionBy("ticker").orderBy("trade_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = both.withColumn("_row", F.count("_exit").over(up_to_date))
    rows_later = Window.partitionBy("ticker").orderBy("_row").rangeBetween(horizon, horizon)
    return counted.withColumn("_exit", F.max("_exit").over(rows_later)).where("_match is not null").select("_match.*", "_exit.*")


def preset_track_record(versions: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Every match of the sweep preset as its own day saw it, with the return over the next 20 bars as known now."""
    matches = sc.sweep_preset_all_dates(features_as_known(versions, benchmark), benchmark)
    current = versions.where("valid_to is null")
    features = ft.daily_features(current.where(staging_eligible(current, benchmark)), benchmark)
    return outcomes(matches.select(*PRICE_KEY, "close", "rsi_14d", "atr_14d", "relative_strength_20d"), features)
