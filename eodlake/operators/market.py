"""Market-wide views over the daily returns: dates, tickers, breadth, movers and heatmap cells.

The benchmark counts as a stock in all of these. Every per-date view is computed for all dates at
once with a ``groupBy("trade_date")`` (partially aggregated before the shuffle) or a top-k window
(limited per task before the shuffle); filtering the result on one date gives the single-day page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from eodlake.functions.numeric import half_even, hundred
from eodlake.operators.ranking import rank_within, top_k_within
from eodlake.schema import PERCENT2, RETURN
from eodlake.session import materialize

TOP_MOVERS = 10
# Colour scale of the return heatmap saturates at plus or minus this many percent.
HEATMAP_LIMIT = 5
# Display marks of the breadth categories: up triangle, down triangle, em dash.
BREADTH_MARKS = {"Gainers": "▲", "Losers": "▼", "Flat": "—"}

_COUNT = DecimalType(20, 0)


def _ret() -> Column:
    return F.col("daily_return_pct")


def latest_date_of(df: DataFrame) -> Column:
    """The greatest trade_date of ``df`` (over all tickers) as a scalar subquery."""
    return df.agg(F.max("trade_date")).scalar()


def as_of(df: DataFrame, date: dt.date | str | None) -> Column:
    """The requested date, or the latest date of ``df`` when none is given."""
    return latest_date_of(df) if date is None else F.lit(date).cast("date")


def latest_trade_date(returns: DataFrame) -> DataFrame:
    """One row: the latest trade date across all tickers."""
    return returns.agg(F.max("trade_date").alias("latest_date"))


def trading_dates(returns: DataFrame) -> DataFrame:
    """Every date with data, with the overall first and last date on each row."""
    dates = materialize(returns.select("trade_date").distinct(), "trading-dates")
    first = dates.agg(F.min("trade_date")).scalar()
    last = dates.agg(F.max("trade_date")).scalar()
    return dates.select("trade_date", first.alias("first_date"), last.alias("last_date"))


def is_trading_day(returns: DataFrame, date: dt.date | str) -> DataFrame:
    """One row: trade_date = ``date`` and whether any ticker has a row on it."""
    day = F.lit(date).cast("date")
    return returns.agg(F.count_if(F.col("trade_date") == day).alias("_rows")).select(
        day.alias("trade_date"), (F.col("_rows") > 0).alias("is_trading_day")
    )


def list_tickers(returns: DataFrame) -> DataFrame:
    """Every ticker with a return row, the benchmark included."""
    return returns.select("ticker").distinct()


def valid_returns(returns: DataFrame) -> DataFrame:
    """Return rows that carry a value (a ticker's first bar has none)."""
    return returns.where(_ret().isNotNull())


def returns_snapshot(returns: DataFrame, date: dt.date | str | None = None) -> DataFrame:
    """One date's returns ranked best to worst (ties by ticker); default the latest date."""
    day = valid_returns(returns).where(F.col("trade_date") == as_of(returns, date))
    ranked = rank_within(day, [], [_ret().desc(), F.col("ticker").asc()])
    return ranked.select("ticker", "daily_return_pct", "rank")


def market_breadth(returns: DataFrame) -> DataFrame:
    """Per date: rows with a return, gainers (> 0), losers (< 0) and flat (the rest)."""
    counts = valid_returns(returns).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_ret() > 0).alias("gainers"),
        F.count_if(_ret() < 0).alias("losers"),
    )
    return counts.withColumn("flat", F.col("total") - F.col("gainers") - F.col("losers"))


def _share(count: Column, total: Column) -> Column:
    """100 * count / total rounded half to even to a whole percent."""
    exact = F.try_divide(count.cast(_COUNT) * hundred(), total.cast(_COUNT))
    return F.bround(exact, 0).cast(IntegerType())


def market_pulse(returns: DataFrame) -> DataFrame:
    """Per date: breadth counts, their whole-percent shares, and the best and worst performer.

    Best and worst come from the same aggregation as the counts: the minimum of
    (-return, ticker) and of (return, ticker), so ties go to the smallest ticker.
    """
    agg = valid_returns(returns).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_ret() > 0).alias("gainers"),
        F.count_if(_ret() < 0).alias("losers"),
        F.min(F.struct((-_ret()).alias("neg_return"), F.col("ticker"))).alias("best"),
        F.min(F.struct(_ret().alias("return"), F.col("ticker"))).alias("worst"),
    )
    return agg.select(
        "trade_date",
        "total",
        "gainers",
        "losers",
        _share(F.col("gainers"), F.col("total")).alias("gainers_pct"),
        _share(F.col("losers"), F.col("total")).alias("losers_pct"),
        F.col("best.ticker").alias("best_ticker"),
        half_even(-F.col("best.neg_return"), 2, PERCENT2).alias("best_return"),
        F.col("worst.ticker").alias("worst_ticker"),
        half_even(F.col("worst.return"), 2, PERCENT2).alias("worst_return"),
    )


def breadth_long(breadth: DataFrame) -> DataFrame:
    """Breadth as three labelled rows per date (zero counts kept), for a stacked bar."""
    wide = breadth.select(
        "trade_date",
        F.col("gainers").alias("Gainers"),
        F.col("losers").alias("Losers"),
        F.col("flat").alias("Flat"),
    )
    long = wide.unpivot("trade_date", list(BREADTH_MARKS), "category", "count")
    mark = F.coalesce(*[F.when(F.col("category") == k, F.lit(v)) for k, v in BREADTH_MARKS.items()])
    return long.select(
        "trade_date", "category", "count", F.concat(mark, F.lit(" "), F.col("count").cast("string")).alias("label")
    )


def _movers(returns: DataFrame, best_first: bool, k: int) -> DataFrame:
    ret = _ret().desc() if best_first else _ret().asc()
    top = top_k_within(valid_returns(returns), ["trade_date"], [ret, F.col("ticker").asc()], k)
    return top.select("trade_date", "rank", "ticker", half_even(_ret(), 2, PERCENT2).alias("return_pct"))


def top_gainers(returns: DataFrame, k: int = TOP_MOVERS) -> DataFrame:
    """Per date, the k highest returns (no sign filter), ranked on the 4-place value."""
    return _movers(returns, True, k)


def top_losers(returns: DataFrame, k: int = TOP_MOVERS) -> DataFrame:
    """Per date, the k lowest returns, worst first (no sign filter)."""
    return _movers(returns, False, k)


def return_heatmap(returns: DataFrame, limit: int = HEATMAP_LIMIT) -> DataFrame:
    """Heatmap cells: tile size = |return|, colour = return clipped to [-limit, limit]; zeros dropped."""
    bound = F.lit(limit).cast(RETURN)
    cells = valid_returns(returns).where(_ret() != 0)
    return cells.select(
        "trade_date",
        "ticker",
        "daily_return_pct",
        F.abs(_ret()).cast(RETURN).alias("abs_return"),
        F.least(F.greatest(_ret(), -bound), bound).cast(RETURN).alias("color_value"),
    )


def return_direction(returns: DataFrame) -> DataFrame:
    """Bar colour per return: green for a rise or no change, red for a fall or no return."""
    return returns.select(
        "ticker", "trade_date", F.when(_ret() >= 0, F.lit("green")).otherwise(F.lit("red")).alias("direction")
    )


def ticker_history(features: DataFrame, ticker: str | None = None) -> DataFrame:
    """Price history with 2-place close and averages, daily return and volatility.

    Without ``ticker`` every ticker's history is returned; the filter on the partition key is
    pushed below the indicator windows down to the scan.
    """
    rows = features if ticker is None else features.where(F.col("ticker") == F.lit(ticker))
    return rows.select(
        "ticker",
        "trade_date",
        half_even(F.col("close"), 2, PERCENT2).alias("close"),
        half_even(F.col("ma_20d"), 2, PERCENT2).alias("ma_20d"),
        half_even(F.col("ma_50d"), 2, PERCENT2).alias("ma_50d"),
        "daily_return_pct",
        "vol_20d",
    )


# Reference SQL (DuckDB) of the market views, over a ``returns`` relation defined by the caller.
LATEST_TRADE_DATE_SELECT = "SELECT max(trade_date) AS latest_date FROM returns"
TRADING_DATES_SELECT = """
SELECT DISTINCT trade_date,
       (SELECT min(trade_date) FROM returns) AS first_date,
       (SELECT max(trade_date) FROM returns) AS last_date
FROM returns"""
LIST_TICKERS_SELECT = "SELECT DISTINCT ticker FROM returns"
MARKET_BREADTH_SELECT = """
SELECT trade_date, count(*) AS total,
       count(*) FILTER (WHERE daily_return_pct > 0) AS gainers,
       count(*) FILTER (WHERE daily_return_pct < 0) AS losers,
       count(*) FILTER (WHERE daily_return_pct = 0) AS flat
FROM returns WHERE daily_return_pct IS NOT NULL GROUP BY trade_date"""
TOP_GAINERS_SELECT = """
SELECT trade_date, rank, ticker, CAST(round_even(daily_return_pct, 2) AS DECIMAL(18, 2)) AS return_pct
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return_pct DESC, ticker) AS INTEGER) AS rank
      FROM returns WHERE daily_return_pct IS NOT NULL)
WHERE rank <= 10"""
TOP_LOSERS_SELECT = """
SELECT trade_date, rank, ticker, CAST(round_even(daily_return_pct, 2) AS DECIMAL(18, 2)) AS return_pct
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return_pct ASC, ticker) AS INTEGER) AS rank
      FROM returns WHERE daily_return_pct IS NOT NULL)
WHERE rank <= 10"""
RETURN_HEATMAP_SELECT = """
SELECT trade_date, ticker, daily_return_pct,
       CAST(abs(daily_return_pct) AS DECIMAL(18, 4)) AS abs_return,
       CAST(least(greatest(daily_return_pct, -5), 5) AS DECIMAL(18, 4)) AS color_value
FROM returns WHERE daily_return_pct IS NOT NULL AND daily_return_pct <> 0"""
RETURN_DIRECTION_SELECT = """
SELECT ticker, trade_date, CASE WHEN daily_return_pct >= 0 THEN 'green' ELSE 'red' END AS direction
FROM returns"""
MARKET_PULSE_SELECT = """
SELECT trade_date, total, gainers, losers,
       CAST(round_even(100.0 * gainers / total, 0) AS INTEGER) AS gainers_pct,
       CAST(round_even(100.0 * losers / total, 0) AS INTEGER) AS losers_pct,
       best_ticker, CAST(round_even(best, 2) AS DECIMAL(18, 2)) AS best_return,
       worst_ticker, CAST(round_even(worst, 2) AS DECIMAL(18, 2)) AS worst_return
FROM (SELECT trade_date, count(*) AS total,
             count(*) FILTER (WHERE daily_return_pct > 0) AS gainers,
             count(*) FILTER (WHERE daily_return_pct < 0) AS losers,
             first(ticker ORDER BY daily_return_pct DESC, ticker) AS best_ticker, max(daily_return_pct) AS best,
             first(ticker ORDER BY daily_return_pct ASC, ticker) AS worst_ticker, min(daily_return_pct) AS worst
      FROM returns WHERE daily_return_pct IS NOT NULL GROUP BY trade_date)"""
BREADTH_LONG_SELECT = f"""
SELECT trade_date, category, count, label FROM (
    SELECT trade_date, 'Gainers' AS category, gainers AS count, '▲ ' || gainers AS label FROM ({MARKET_BREADTH_SELECT})
    UNION ALL
    SELECT trade_date, 'Losers', losers, '▼ ' || losers FROM ({MARKET_BREADTH_SELECT})
    UNION ALL
    SELECT trade_date, 'Flat', flat, '— ' || flat FROM ({MARKET_BREADTH_SELECT}))"""
RETURNS_SNAPSHOT_SELECT = """
SELECT ticker, daily_return_pct,
       CAST(row_number() OVER (ORDER BY daily_return_pct DESC, ticker) AS INTEGER) AS rank
FROM returns
WHERE daily_return_pct IS NOT NULL AND trade_date = (SELECT max(trade_date) FROM returns)"""
