"""Paper trades: every match of the sweep preset followed from its entry to its stop or target.

A signal asks to buy at the low of the bar before it, once the next bar comes down to that price. The stop and the
target lie equally far below and above, at a multiple of the average true range. Outcomes are counted in R, the
distance from entry to stop, so that trades of different sizes add up.

Bars with impossible prices are no part of a trade: nothing could have been bought or sold at them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.functions.numeric import half_up, ratio_half_up
from eodlake.operators.indicators import by_ticker
from eodlake.operators.quality import impossible_values
from eodlake.schema import BENCHMARK_TICKER, LEVEL, PRICE_KEY
from eodlake.session import materialize

# Distance of stop and target from the entry, in average true ranges.
STOP_RANGES = Decimal("1.75")
# Bars whose lowest low and highest high are kept together, to pass over them at once.
BLOCK = 32
# Row bound for broadcasting the symbols of the universe.
UNIVERSE_MAX = 1_000_000

TRADE_COLUMNS = [
    *PRICE_KEY, "rsi_at_signal", "atr_at_signal", "in_original_universe", "entry_ref", "sl", "tp",
    "entry_date", "exit_date", "exit_price", "r_multiple", "total_r",
]
_TOTAL = DecimalType(28, 4)


def numbered_bars(clean: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """The clean bars with ``bar``, the number of tradable bars of the ticker up to here, and the tradable low before."""
    tradable = ~F.coalesce(impossible_values(benchmark), F.lit(False))
    earlier = by_ticker().rowsBetween(Window.unboundedPreceding, -1)
    return (
        clean.select(*PRICE_KEY, "open", "high", "low", tradable.alias("tradable"))
        .withColumns(
            {
                "bar": F.count_if("tradable").over(by_ticker()),
                # As a struct, so that a bar without a low is not passed over for an older one.
                "before": F.last(F.when(F.col("tradable"), F.struct("low")), ignorenulls=True).over(earlier),
            }
        )
        .withColumn("block", F.floor(F.col("bar") / BLOCK))
    )


def place_orders(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """The signals with their prices, and the entry where the next bar comes down to it."""
    entry = F.col("before.low")
    distance = F.lit(STOP_RANGES) * F.col("atr_at_signal")
    orders = signals.join(bars.select(*PRICE_KEY, "bar", "before"), PRICE_KEY).select(
        *signals.columns,
        (F.col("bar") + 1).alias("bar"),
        entry.alias("entry_ref"),
        half_up(entry - distance, 4, LEVEL).alias("sl"),
        half_up(entry + distance, 4, LEVEL).alias("tp"),
    )
    following = bars.where("tradable").select("ticker", "bar", F.col("trade_date").alias("_next"), F.col("low").alias("_low"))
    return (
        orders.join(following, ["ticker", "bar"], "left")
        .withColumn("entry_date", F.when(F.col("_low") <= F.col("entry_ref"), F.col("_next")))
        .drop("_next", "_low")
    )


def _touched(low: str, high: str) -> Column:
    return (F.col(low) <= F.col("sl")) | (F.col(high) >= F.col("tp"))


def find_exits(orders: DataFrame, bars: DataFrame) -> DataFrame:
    """(ticker, trade_date, exit_date, exit_price) of the trades that reached their stop or target.

    The first bar to do so is in the entry's own block or in the first later block whose extremes reach either price,
    so only these two are searched bar by bar, however long a trade stays open.
    """
    bars = bars.where("tradable")
    extremes = bars.groupBy("ticker", "block").agg(F.min("low").alias("lowest"), F.max("high").alias("highest"))
    trades = orders.where("entry_date is not null").select(*PRICE_KEY, "sl", "tp", "bar", F.floor(F.col("bar") / BLOCK).alias("own"))
    later = F.col("block") > F.col("own")
    searched = (
        trades.join(extremes, "ticker")
        .where((F.col("block") == F.col("own")) | (later & _touched("lowest", "highest")))
        .groupBy(*trades.columns)
        .agg(F.min(F.when(later, F.col("block"))).alias("next"))
        .withColumn("block", F.explode(F.array("own", "next")))
        .withColumnRenamed("bar", "entry_bar")
    )
    reached = searched.join(bars.withColumnRenamed("trade_date", "exit_date"), ["ticker", "block"]).where(
        (F.col("bar") > F.col("entry_bar")) & _touched("low", "high")
    )
    # With both prices inside one bar, the stop is taken to come first; a gap beyond a price trades at the open.
    price = F.when(F.col("low") <= F.col("sl"), F.least("sl", "open")).otherwise(F.greatest("tp", "open")).cast(LEVEL)
    first = F.min(F.struct("exit_date", price.alias("exit_price"))).alias("exit")
    return reached.groupBy(*PRICE_KEY).agg(first).select(*PRICE_KEY, "exit.*")


def with_totals(trades: DataFrame) -> DataFrame:
    """The trades with the sum of all results up to the day of their exit."""
    per_day = trades.where("exit_date is not null").groupBy("exit_date").agg(F.sum("r_multiple").alias("_r"))
    # One row per trading day at this point.
    so_far = F.sum("_r").over(Window.orderBy("exit_date")).cast(_TOTAL)
    return trades.join(broadcast_if_bounded(per_day.select("exit_date", so_far.alias("total_r"))), "exit_date", "left")


def paper_trades(matches: DataFrame, clean: DataFrame, symbols: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """One row per match: its order, what became of it, and the running total; what has not happened is null.

    ``matches`` are feature rows, ``clean`` the bars they were computed from, and ``symbols`` the distinct symbols of
    the universe.
    """
    bars = materialize(numbered_bars(clean, benchmark), "numbered-bars")
    listed = broadcast_if_bounded(symbols.select(F.col("symbol").alias("ticker"), F.lit(True).alias("_listed")), UNIVERSE_MAX)
    signals = matches.join(listed, "ticker", "left").select(
        *PRICE_KEY,
        F.col("rsi_14d").alias("rsi_at_signal"),
        F.col("atr_14d").alias("atr_at_signal"),
        F.coalesce("_listed", F.lit(False)).alias("in_original_universe"),
    )
    orders = materialize(place_orders(signals, bars), "paper-orders")
    gain, risk = F.col("exit_price") - F.col("entry_ref"), F.col("entry_ref") - F.col("sl")
    closed = orders.join(find_exits(orders, bars), PRICE_KEY, "left").withColumn("r_multiple", ratio_half_up(gain, risk, 4, LEVEL))
    return with_totals(materialize(closed, "paper-results")).select(TRADE_COLUMNS)
