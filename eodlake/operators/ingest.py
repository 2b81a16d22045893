"""Daily ingest from landed vendor responses.

Each trading day the universe sheet is resolved to instrument tokens on the main exchange, the
latest non-empty vendor response per token and requested day gives one bar from its first candle,
and the benchmark index's bar is added. A day's bars form one batch: a single bar with a null close
or an over-long ticker rejects the whole day, as one failing upsert statement would.

All of this is written for every requested date at once (grouping by date, not a loop over dates),
so a backfill of years of responses is one distributed job. Symbol and instrument lists are small
lookup tables; they are joined by key and left to the planner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.functions.text import strip_unicode_space
from eodlake.schema import BENCHMARK_TICKER, BENCHMARK_TOKEN, MAIN_EXCHANGE, MAX_TICKER_LENGTH, PRICE

BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]


def load_universe(sheet: DataFrame, column: str = "symbol") -> DataFrame:
    """The ingest universe: non-null symbols with surrounding Unicode white space removed.

    Case, inner white space, repeats and blank results are kept.
    """
    return sheet.where(F.col(column).isNotNull()).select("sheet_row", strip_unicode_space(F.col(column)).alias("symbol"))


def universe_symbols(sheet: DataFrame) -> DataFrame:
    """Distinct symbols of the universe (blanks included)."""
    return load_universe(sheet).select("symbol").distinct()


def resolve_instruments(symbols: DataFrame, instruments: DataFrame, exchange: str = MAIN_EXCHANGE) -> DataFrame:
    """symbol -> smallest token whose instrument is exactly '<exchange>:<symbol>'.

    Symbols without such a listing (blanks, unknown symbols, listings elsewhere) do not appear.
    """
    listings = instruments.select("instrument", "instrument_token").where(
        F.col("instrument").startswith(F.lit(f"{exchange}:"))
    )
    keyed = symbols.select("symbol", F.concat(F.lit(f"{exchange}:"), F.col("symbol")).alias("instrument"))
    return keyed.join(listings, "instrument").groupBy("symbol").agg(F.min("instrument_token").alias("instrument_token"))


def _price(x: Column) -> Column:
    """A vendor double as a 4-place price: NaN and null become null, half away from zero."""
    return F.round(F.nanvl(x, F.lit(None).cast("double")), 4).cast(PRICE)


def first_candle_values(first: Column) -> list[Column]:
    return [
        _price(first["open"]).alias("open"),
        _price(first["high"]).alias("high"),
        _price(first["low"]).alias("low"),
        _price(first["close"]).alias("close"),
        first["volume"].alias("volume"),
    ]


def with_data(responses: DataFrame) -> DataFrame:
    """Responses carrying at least one candle, with that first candle extracted."""
    return responses.where(F.size("candles") > 0).withColumn("first", F.try_element_at("candles", F.lit(1)))


def extract_bars(responses: DataFrame, instruments: DataFrame, exchange: str = MAIN_EXCHANGE) -> DataFrame:
    """One bar per non-empty response of a main-exchange instrument, stamped with the requested date.

    The ticker is the instrument's trading symbol; later candles in a response are ignored, and
    several responses for one token and date give several rows.
    """
    main = instruments.where(F.col("exchange") == F.lit(exchange)).select("instrument_token", "tradingsymbol")
    rows = with_data(responses).join(main, "instrument_token")
    return rows.select(
        "request_id",
        F.col("tradingsymbol").alias("ticker"),
        F.col("requested_date").alias("trade_date"),
        *first_candle_values(F.col("first")),
    )


def latest_response(responses: DataFrame) -> DataFrame:
    """Per (instrument_token, requested_date), the non-empty response fetched last.

    Ties on fetched_at go to the larger request_id. Partially aggregated before the shuffle.
    """
    latest = F.max(F.struct("fetched_at", "request_id", "first")).alias("latest")
    return (
        with_data(responses)
        .groupBy("instrument_token", "requested_date")
        .agg(latest)
        .select("instrument_token", "requested_date", F.col("latest.first").alias("first"))
    )


def extract_benchmark(
    responses: DataFrame, token: int = BENCHMARK_TOKEN, ticker: str = BENCHMARK_TICKER
) -> DataFrame:
    """The benchmark's bar per requested date from its latest non-empty response."""
    own = responses.where(F.col("instrument_token") == F.lit(token))
    return latest_response(own).select(
        F.lit(ticker).alias("ticker"), F.col("requested_date").alias("trade_date"), *first_candle_values(F.col("first"))
    )


def day_bars(
    sheet: DataFrame,
    instruments: DataFrame,
    responses: DataFrame,
    benchmark_token: int = BENCHMARK_TOKEN,
    benchmark: str = BENCHMARK_TICKER,
    exchange: str = MAIN_EXCHANGE,
) -> DataFrame:
    """Candidate bars of every requested date before batch rejection: one per resolved symbol
    with data, plus the benchmark's."""
    tokens = resolve_instruments(universe_symbols(sheet), instruments, exchange).select(
        F.col("symbol").alias("ticker"), "instrument_token"
    )
    tokens = tokens.unionByName(
        tokens.sparkSession.createDataFrame([(benchmark, benchmark_token)], "ticker string, instrument_token bigint")
    )
    wanted = responses.join(tokens.select("instrument_token").distinct(), "instrument_token", "left_semi")
    latest = latest_response(wanted)
    return latest.join(tokens, "instrument_token").select(
        "ticker", F.col("requested_date").alias("trade_date"), *first_candle_values(F.col("first"))
    )


def accepted_days(bars: DataFrame, max_ticker_length: int = MAX_TICKER_LENGTH) -> DataFrame:
    """Bars of dates whose batch has no bar with a null close or an over-long ticker."""
    faulty = F.col("close").isNull() | (F.char_length("ticker") > max_ticker_length)
    bad_days = bars.where(faulty).select("trade_date").distinct()
    return bars.join(bad_days, "trade_date", "left_anti").select(BAR_COLUMNS)


def ingest_bars(
    sheet: DataFrame,
    instruments: DataFrame,
    responses: DataFrame,
    dates: dt.date | str | list | None = None,
    benchmark_token: int = BENCHMARK_TOKEN,
    benchmark: str = BENCHMARK_TICKER,
) -> DataFrame:
    """The accepted batch of bars for each requested date (all dates when ``dates`` is None)."""
    if dates is not None:
        wanted = [dates] if not isinstance(dates, list) else dates
        responses = responses.where(F.col("requested_date").isin([F.lit(d).cast("date") for d in wanted]))
    return accepted_days(day_bars(sheet, instruments, responses, benchmark_token, benchmark))


def latest_requested_date(responses: DataFrame) -> Column:
    return responses.agg(F.max("requested_date")).scalar()


def ingest_day(
    sheet: DataFrame,
    instruments: DataFrame,
    responses: DataFrame,
    date: dt.date | str | None = None,
    benchmark_token: int = BENCHMARK_TOKEN,
    benchmark: str = BENCHMARK_TICKER,
) -> DataFrame:
    """One day's accepted batch (default: the latest requested date)."""
    day = latest_requested_date(responses) if date is None else F.lit(date).cast("date")
    return accepted_days(
        day_bars(sheet, instruments, responses.where(F.col("requested_date") == day), benchmark_token, benchmark)
    )


def missing_symbols(
    sheet: DataFrame,
    instruments: DataFrame,
    responses: DataFrame,
    benchmark_token: int = BENCHMARK_TOKEN,
    exchange: str = MAIN_EXCHANGE,
) -> DataFrame:
    """Per requested date, the universe symbols that gave no bar, and why.

    'unknown_instrument' when the symbol resolves to no token, else 'no_data'. Each symbol's missing
    dates are the list of requested dates, which the calendar bounds, minus those it was fetched on.
    """
    symbols = universe_symbols(sheet)
    resolved = resolve_instruments(symbols, instruments, exchange)
    dates = responses.agg(F.collect_set("requested_date")).scalar()
    fetched = (
        latest_response(responses.join(resolved.select("instrument_token"), "instrument_token", "left_semi"))
        .join(resolved, "instrument_token")
        .groupBy("symbol")
        .agg(F.collect_set("requested_date").alias("fetched"))
    )
    reason = F.when(F.col("instrument_token").isNull(), F.lit("unknown_instrument")).otherwise(F.lit("no_data"))
    return (
        symbols.join(resolved, "symbol", "left")
        .join(fetched, "symbol", "left")
        .select(
            F.explode(F.array_except(dates, F.coalesce("fetched", F.array().cast("array<date>")))).alias("trade_date"),
            "symbol",
            reason.alias("reason"),
        )
    )


def ingest_report(
    sheet: DataFrame,
    instruments: DataFrame,
    responses: DataFrame,
    benchmark_token: int = BENCHMARK_TOKEN,
    exchange: str = MAIN_EXCHANGE,
) -> DataFrame:
    """Per requested date: sheet rows requested, fetched and failed, and whether the benchmark came.

    Repeated sheet symbols count each time. Counts are sums of per-symbol multiplicities, so the
    work is one aggregation over the bars found, not a symbol-by-date grid.
    """
    universe = load_universe(sheet)
    multiplicity = universe.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    resolved = resolve_instruments(multiplicity.select("symbol"), instruments, exchange)
    found = latest_response(responses.join(resolved.select("instrument_token"), "instrument_token", "left_semi")).join(
        resolved, "instrument_token"
    )
    fetched = (
        found.join(multiplicity, "symbol")
        .groupBy(F.col("requested_date").alias("trade_date"))
        .agg(F.sum("rows").alias("fetched"))
    )
    bench = (
        responses.where((F.col("instrument_token") == F.lit(benchmark_token)) & (F.size("candles") > 0))
        .select(F.col("requested_date").alias("trade_date"))
        .distinct()
        .withColumn("benchmark_fetched", F.lit(True))
    )
    dates = responses.select(F.col("requested_date").alias("trade_date")).distinct()
    total = universe.agg(F.count(F.lit(1))).scalar()
    return (
        dates.join(fetched, "trade_date", "left")
        .join(bench, "trade_date", "left")
        .select(
            "trade_date",
            total.cast("bigint").alias("requested"),
            F.coalesce(F.col("fetched"), F.lit(0)).cast("bigint").alias("fetched"),
            (total - F.coalesce(F.col("fetched"), F.lit(0))).cast("bigint").alias("failed"),
            F.coalesce(F.col("benchmark_fetched"), F.lit(False)).alias("benchmark_fetched"),
        )
    )


# Reference SQL (DuckDB) of the universe and its resolution. Edge white space is the Unicode
# White_Space set: tab, line feed, vertical tab, form feed, carriage return, next line, and the
# space separators.
UNIVERSE_CTE = r"""
universe AS (
    SELECT sheet_row,
           regexp_replace(symbol, '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') AS symbol
    FROM universe_sheet WHERE symbol IS NOT NULL
)"""
LOAD_UNIVERSE_SQL = f"WITH {UNIVERSE_CTE}\nSELECT * FROM universe"
RESOLVE_INSTRUMENTS_SQL = f"""WITH {UNIVERSE_CTE}
SELECT u.symbol, min(i.instrument_token) AS instrument_token
FROM (SELECT DISTINCT symbol FROM universe) u JOIN instruments i ON i.instrument = 'MAIN:' || u.symbol
GROUP BY u.symbol"""
