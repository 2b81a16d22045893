"""Per-ticker technical indicators over the clean daily bars.

Every indicator is a window over ``partitionBy("ticker").orderBy("trade_date")`` with a frame of the
bar itself and up to n - 1 preceding *clean* bars (fewer at the start, no minimum history). All
windows share that one specification, so Spark shuffles the panel by ticker once and sorts it once;
indicators built on other indicators (volatility and RSI on the return, ATR on the true range) are
further window passes over the already partitioned, already sorted data.

Values stay exact decimals and are rounded half away from zero only at the end, as in the marts'
definitions; volatility is the one double computation (a square root).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from eodlake.functions.numeric import half_up, hundred, percent_change, percent_of, ratio_half_up
from eodlake.schema import LEVEL, PERCENT2, RETURN, WHOLE


# Periods the marts are defined with.
RETURN_PERIOD = 20
SHORT_AVERAGE = 20
LONG_AVERAGE = 50
VOLATILITY_PERIOD = 20
RSI_PERIOD = 14
ATR_PERIOD = 14
VOLUME_PERIOD = 20
HIGH_PERIOD = 252

# Most earlier clean bars any indicator of a bar reads (the 252-bar high).
MAX_LOOKBACK = HIGH_PERIOD - 1
# The same without that high (the 50-bar average).
SHORT_LOOKBACK = LONG_AVERAGE - 1

_SUM4 = DecimalType(20, 4)
_VOLUME = DecimalType(19, 0)
_COUNT = DecimalType(10, 0)


def by_ticker() -> WindowSpec:
    """Each ticker's bars in trade-date order."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def trailing(n: int) -> WindowSpec:
    """The bar and up to ``n - 1`` preceding bars of the same ticker."""
    return by_ticker().rowsBetween(1 - n, Window.currentRow)


# Frame sums are differences of running totals: sum over the last n bars = total through this bar
# minus total through the bar n rows back. Running totals are incremental (one update per row) where
# a moving frame re-aggregates its whole width for every row, and decimal totals stay exact.


def running(col: Column) -> Column:
    """Total of ``col`` from the ticker's first bar through this one (nulls skipped)."""
    return F.sum(col).over(by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow))


def running_count(col: Column) -> Column:
    return F.count(col).over(by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow))


def trailing_sum(total: str, n: int) -> Column:
    """Sum over the bar and up to n - 1 preceding bars, from a running-total column."""
    back = F.lag(total, n).over(by_ticker())
    return F.col(total) - F.coalesce(back, F.lit(0))


def trailing_mean(total: str, count: str, n: int, places: int, dtype) -> Column:
    """Exact mean over the frame from running total and running count columns, rounded half up."""
    return half_up(F.try_divide(trailing_sum(total, n), trailing_sum(count, n).cast(_COUNT)), places, dtype)


def prev_close() -> Column:
    return F.lag("close").over(by_ticker())


def daily_return_pct(prev: Column) -> Column:
    """100 * (close - prev) / prev, exact, rounded to 4 places; null on a first bar or prev = 0."""
    return half_up(percent_change(F.col("close"), prev), 4, RETURN)


# Block length for long moving maxima: the max over n rows is the max of n // BLOCK block maxima
# taken at lags 0, BLOCK, 2 * BLOCK, ... and one shorter tail block.
MAX_BLOCK = 16


def block_maxima(col: str, n: int, block: int = MAX_BLOCK) -> dict[str, Column]:
    """Moving maxima over ``block`` rows and over the tail ``n % block`` rows (first pass)."""
    parts = {f"_{col}_max_block": F.max(col).over(trailing(block))}
    if n % block:
        parts[f"_{col}_max_tail"] = F.max(col).over(trailing(n % block))
    return parts


def trailing_max(col: str, n: int, block: int = MAX_BLOCK) -> Column:
    """Max of ``col`` over the bar and up to n - 1 preceding bars, from ``block_maxima`` columns.

    A moving max re-scans its whole frame for every row; composing the frame from block maxima at
    fixed lags costs about block + n / block steps per row instead of n. ``greatest`` skips the
    nulls that lags give before a ticker's first bars, as ``max`` skips null values.
    """
    full = n // block
    spec = by_ticker()
    parts = [F.col(f"_{col}_max_block")]
    parts += [F.lag(f"_{col}_max_block", j * block).over(spec) for j in range(1, full)]
    if n % block:
        parts.append(F.lag(f"_{col}_max_tail", full * block).over(spec))
    return F.greatest(*parts) if len(parts) > 1 else parts[0]


def period_return(n: int = RETURN_PERIOD) -> Column:
    """100 * (close / close n bars earlier - 1), unrounded; null without n earlier bars or on 0."""
    base = F.lag("close", n).over(by_ticker())
    return ((F.try_divide(F.col("close"), base) - F.lit(1)) * hundred()).cast(DoubleType())


def true_range(prev: Column, first: Column) -> Column:
    """Largest non-null of high - low, |high - prev|, |low - prev|; null on a ticker's first bar."""
    high, low = F.col("high"), F.col("low")
    widest = F.greatest(high - low, F.abs(high - prev), F.abs(low - prev))
    return F.when(~first, widest).cast(LEVEL)


def volatility(n: int = VOLATILITY_PERIOD) -> Column:
    """Sample standard deviation of the 4-place daily returns of the frame, 4 places."""
    return half_up(F.stddev_samp("daily_return_pct").over(trailing(n)), 4, LEVEL)


def rsi(gains: Column, losses: Column) -> Column:
    """Relative strength index from the frame's sums of percentage gains G and losses L.

    100 - 100 / (1 + G / L) equals 100 * G / (G + L), which needs one exact division; it is 100 when
    L = 0, so a first bar and a flat series score 100 and the value is never null.
    """
    g, lo = gains.cast(_SUM4), losses.cast(_SUM4)
    return F.when(lo == 0, F.lit(100).cast(PERCENT2)).otherwise(percent_of(g, g + lo, 2, PERCENT2))


def volume_ratio() -> Column:
    """Volume over its rounded 20-bar average, 4 places; null when the average is 0 or null."""
    return ratio_half_up(F.col("volume").cast(_VOLUME), F.col("avg_vol_20d"), 4, LEVEL)


def pct_of_high() -> Column:
    return percent_of(F.col("close"), F.col("high_52w"), 2, PERCENT2)


# ------------------------------------------------------------------------------------- panels


def indicator_panel(clean: DataFrame) -> DataFrame:
    """The clean bars with every per-ticker indicator column attached.

    Three window passes over one specification (the data is shuffled by ticker and sorted once):
    lags, running totals and the 252-bar high of the bars; then the return and true range with their
    running totals and the volatility frame; then frame sums as differences of running totals.
    Unused columns are pruned by the optimizer, so the single-indicator marts below reuse this
    plan without paying for the others.

    ``clean`` may leave out bars that only the 252-bar high of a row reaches, if it gives the highest
    of them in a column ``earlier_high``.
    """
    volume = F.col("volume").cast(_VOLUME)
    earlier = [c for c in clean.columns if c == "earlier_high"]
    bars = clean.select(
        "ticker",
        "trade_date",
        "high",
        "low",
        "close",
        "volume",
        prev_close().alias("prev_close"),
        (F.row_number().over(by_ticker()) == 1).alias("is_first_bar"),
        running(F.col("close")).alias("_close_total"),
        running_count(F.col("close")).alias("_close_count"),
        running(volume).alias("_volume_total"),
        running_count(volume).alias("_volume_count"),
        *[c.alias(name) for name, c in block_maxima("high", HIGH_PERIOD).items()],
        period_return().alias("period_return_20d"),
        *earlier,
    )
    prev, first = F.col("prev_close"), F.col("is_first_bar")
    ret = F.col("daily_return_pct")
    derived = bars.withColumns(
        {
            "daily_return_pct": daily_return_pct(prev),
            "true_range": true_range(prev, first),
            "high_52w": F.greatest(trailing_max("high", HIGH_PERIOD), *earlier) if earlier else trailing_max("high", HIGH_PERIOD),
        }
    ).withColumns(
        {
            "_gain_total": running(F.when(ret > 0, ret).otherwise(F.lit(0)).cast(RETURN)),
            "_loss_total": running(F.when(ret < 0, -ret).otherwise(F.lit(0)).cast(RETURN)),
            "_range_total": running(F.col("true_range")),
            "_range_count": running_count(F.col("true_range")),
            "vol_20d": volatility(),
        }
    )
    framed = derived.withColumns(
        {
            "ma_20d": trailing_mean("_close_total", "_close_count", SHORT_AVERAGE, 4, LEVEL),
            "ma_50d": trailing_mean("_close_total", "_close_count", LONG_AVERAGE, 4, LEVEL),
            "avg_vol_20d": trailing_mean("_volume_total", "_volume_count", VOLUME_PERIOD, 0, WHOLE),
            "atr_14d": trailing_mean("_range_total", "_range_count", ATR_PERIOD, 4, LEVEL),
            "rsi_14d": rsi(trailing_sum("_gain_total", RSI_PERIOD), trailing_sum("_loss_total", RSI_PERIOD)),
        }
    )
    return framed.withColumns({"vol_ratio": volume_ratio(), "pct_of_52w_high": pct_of_high()}).drop(
        "_close_total", "_close_count", "_volume_total", "_volume_count", "_gain_total", "_loss_total",
        "_range_total", "_range_count", "_high_max_block", "_high_max_tail", *earlier,
    )


def daily_returns(clean: DataFrame) -> DataFrame:
    """Each clean bar's return against the ticker's previous clean bar (gaps are spanned)."""
    return indicator_panel(clean).select("ticker", "trade_date", "close", "prev_close", "daily_return_pct")


def moving_averages(clean: DataFrame) -> DataFrame:
    """Simple 20- and 50-bar means of the close, defined from a ticker's first bar."""
    return indicator_panel(clean).select("ticker", "trade_date", "close", "ma_20d", "ma_50d")


def volatility_20d(clean: DataFrame) -> DataFrame:
    """Rolling 20-bar sample standard deviation of the rounded daily return, not annualised."""
    return indicator_panel(clean).select("ticker", "trade_date", "daily_return_pct", "vol_20d")


def rsi_14d(clean: DataFrame) -> DataFrame:
    """14-bar RSI from simple means of percentage gains and losses."""
    return indicator_panel(clean).select("ticker", "trade_date", "rsi_14d")


def atr_14d(clean: DataFrame) -> DataFrame:
    """True range and its 14-row mean, for every clean bar but each ticker's first.

    The first bar carries a null true range inside the panel, so the frame that reaches back over
    it averages the same rows as a frame over the table without first bars.
    """
    return (
        indicator_panel(clean)
        .where(~F.col("is_first_bar"))
        .select("ticker", "trade_date", "true_range", "atr_14d")
    )


def volume_ratios(clean: DataFrame) -> DataFrame:
    """Volume against its 20-bar mean, and the close against the 252-bar high."""
    return indicator_panel(clean).select(
        "ticker", "trade_date", "volume", "avg_vol_20d", "vol_ratio", "high_52w", "pct_of_52w_high"
    )


def period_returns(clean: DataFrame) -> DataFrame:
    """Unrounded 20-bar percentage return of every ticker, the benchmark included."""
    return indicator_panel(clean).select("ticker", "trade_date", "period_return_20d")


# Reference SQL (DuckDB) of the daily return. Prices are taken in integer units of 0.0001, and the
# return in units of 0.0001 percent is rounded half away from zero with integer division:
# q = sign(a * b) * ((2|a| + |b|) // (2|b|)) for a / b.
DAILY_RETURNS_CTE = """
priced AS (
    SELECT ticker, trade_date, close,
           lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
    FROM clean
),
units AS (
    SELECT *, CAST(close * 10000 AS HUGEINT) AS cu, CAST(prev_close * 10000 AS HUGEINT) AS pu FROM priced
),
returns AS (
    SELECT ticker, trade_date, close, prev_close,
           CASE WHEN pu IS NULL OR pu = 0 THEN NULL
                ELSE CAST(CAST(sign((cu - pu) * pu) * ((2 * abs((cu - pu) * 1000000) + abs(pu)) // (2 * abs(pu)))
                               AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(18, 4))
           END AS daily_return_pct
    FROM units
)"""


def _half_up_div(num: str, den: str) -> str:
    """SQL for num / den of integers rounded half away from zero, by integer division."""
    return f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"


def _scaled(units: str, places: int, dtype: str) -> str:
    """SQL turning an integer count of 10^-places units into a decimal, exactly."""
    step = f"CAST(0.{'0' * (places - 1)}1 AS DECIMAL({places + 1}, {places}))" if places else "1"
    return f"CAST(CAST({units} AS DECIMAL(38, 0)) * {step} AS {dtype})"


def _rows(n: int) -> str:
    return f"OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


# Reference SQL (DuckDB) of the decimal indicator marts over a ``clean`` relation (and ``returns``
# for RSI). Prices, volumes and returns are taken in integer units, frame sums are exact, and every
# mean or ratio is rounded half away from zero by integer division.
INDICATOR_FRAMES_CTE = f"""
framed AS (
    SELECT ticker, trade_date, close, high, low, volume,
           CAST(close * 10000 AS HUGEINT) AS cu,
           CAST(high * 10000 AS HUGEINT) AS hu,
           CAST(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) * 10000 AS HUGEINT) AS pu,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS bar,
           sum(CAST(close * 10000 AS HUGEINT)) {_rows(20)} AS s20, count(close) {_rows(20)} AS n20,
           sum(CAST(close * 10000 AS HUGEINT)) {_rows(50)} AS s50, count(close) {_rows(50)} AS n50,
           sum(CAST(volume AS HUGEINT)) {_rows(20)} AS v20, count(volume) {_rows(20)} AS nv20,
           max(high) {_rows(252)} AS high_52w
    FROM clean
)"""

MOVING_AVERAGES_SELECT = f"""
SELECT ticker, trade_date, close,
       {_scaled(_half_up_div("s20", "n20"), 4, "DECIMAL(18, 4)")} AS ma_20d,
       {_scaled(_half_up_div("s50", "n50"), 4, "DECIMAL(18, 4)")} AS ma_50d
FROM framed"""

VOLUME_RATIO_SELECT = f"""
SELECT ticker, trade_date, volume, avg_vol_20d,
       CASE WHEN avg_vol_20d <> 0 THEN
            {_scaled(_half_up_div("CAST(volume AS HUGEINT) * 10000", "CAST(avg_vol_20d AS HUGEINT)"), 4, "DECIMAL(18, 4)")}
       END AS vol_ratio,
       high_52w,
       CASE WHEN high_52w <> 0 THEN
            {_scaled(_half_up_div("cu * 10000", "CAST(high_52w * 10000 AS HUGEINT)"), 2, "DECIMAL(18, 2)")}
       END AS pct_of_52w_high
FROM (SELECT *, CASE WHEN nv20 > 0 THEN CAST({_half_up_div("v20", "nv20")} AS DECIMAL(20, 0)) END AS avg_vol_20d
      FROM framed)"""

ATR_SELECT = f"""
SELECT ticker, trade_date, {_scaled("tr", 4, "DECIMAL(18, 4)")} AS true_range,
       CASE WHEN count(tr) {_rows(14)} > 0 THEN
            {_scaled(_half_up_div(f"sum(tr) {_rows(14)}", f"count(tr) {_rows(14)}"), 4, "DECIMAL(18, 4)")}
       END AS atr_14d
FROM (SELECT ticker, trade_date, greatest(hu - CAST(low * 10000 AS HUGEINT), abs(hu - pu),
                                          abs(CAST(low * 10000 AS HUGEINT) - pu)) AS tr
      FROM framed WHERE bar > 1)"""

RSI_SELECT = f"""
SELECT ticker, trade_date,
       CASE WHEN l = 0 THEN CAST(100 AS DECIMAL(18, 2))
            ELSE {_scaled(_half_up_div("10000 * g", "g + l"), 2, "DECIMAL(18, 2)")} END AS rsi_14d
FROM (SELECT ticker, trade_date,
             sum(CASE WHEN ru > 0 THEN ru ELSE 0 END) {_rows(14)} AS g,
             sum(CASE WHEN ru < 0 THEN -ru ELSE 0 END) {_rows(14)} AS l
      FROM (SELECT ticker, trade_date, CAST(daily_return_pct * 10000 AS HUGEINT) AS ru FROM returns))"""
