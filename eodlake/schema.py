"""Table schemas and market constants shared by every job.

Price columns are exact decimals with four places, as the exchange delivers them; all derived
indicators stay in decimals until their final rounding so that results do not depend on
floating-point error.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Ticker under which the benchmark index is stored in the price tables.
BENCHMARK_TICKER = "MKT COMPOSITE"
# Vendor instrument token of the benchmark index.
BENCHMARK_TOKEN = 4242
# Exchange whose listings the ingest universe resolves to.
MAIN_EXCHANGE = "MAIN"
# Longest ticker the raw table accepts.
MAX_TICKER_LENGTH = 20

PRICE = DecimalType(12, 4)
RETURN = DecimalType(18, 4)
LEVEL = DecimalType(18, 4)
PERCENT2 = DecimalType(18, 2)
WHOLE = DecimalType(20, 0)

PRICE_KEY = ["ticker", "trade_date"]
OHLC = ["open", "high", "low", "close"]

# One landed delivery of a daily bar.
FEED_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", PRICE),
        StructField("high", PRICE),
        StructField("low", PRICE),
        StructField("close", PRICE),
        StructField("volume", LongType()),
        StructField("delivered_at", TimestampType()),
        StructField("batch_id", LongType()),
        StructField("source", StringType()),
    ]
)

# The raw price table: one row per (ticker, trade_date).
RAW_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", PRICE),
        StructField("high", PRICE),
        StructField("low", PRICE),
        StructField("close", PRICE),
        StructField("volume", LongType()),
        StructField("ingested_at", TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

CANDLE = StructType(
    [
        StructField("candle_time", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)

# One landed vendor response for one instrument and one requested day.
RESPONSE_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("instrument_token", LongType()),
        StructField("requested_date", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", StringType()),
        StructField("candles", ArrayType(CANDLE)),
    ]
)

INSTRUMENT_SCHEMA = StructType(
    [
        StructField("instrument_token", LongType()),
        StructField("instrument", StringType()),
        StructField("exchange", StringType()),
        StructField("tradingsymbol", StringType()),
        StructField("name", StringType()),
        StructField("lot_size", IntegerType()),
    ]
)

UNIVERSE_SHEET_SCHEMA = StructType(
    [
        StructField("sheet_row", LongType()),
        StructField("symbol", StringType()),
        StructField("company", StringType()),
        StructField("series", StringType()),
    ]
)

SAVED_SCREEN_SCHEMA = StructType(
    [
        StructField("screen_id", LongType()),
        StructField("owner", StringType()),
        StructField("created_at", TimestampType()),
        StructField("as_of_date", DateType()),
        StructField("return_min", DoubleType()),
        StructField("return_max", DoubleType()),
        StructField("rsi_min", DoubleType()),
        StructField("rsi_max", DoubleType()),
        StructField("min_pct_of_high", DoubleType()),
        StructField("max_volatility", DoubleType()),
        StructField("min_vol_ratio", DoubleType()),
        StructField("outperformers_only", BooleanType()),
    ]
)

# The wide feature table, in column order.
FEATURE_COLUMNS = [
    "ticker",
    "trade_date",
    "close",
    "daily_return_pct",
    "ma_20d",
    "ma_50d",
    "vol_20d",
    "rsi_14d",
    "atr_14d",
    "vol_ratio",
    "high_52w",
    "pct_of_52w_high",
    "stock_20d_return",
    "benchmark_20d_return",
    "relative_strength_20d",
]
FEATURE_VALUE_COLUMNS = FEATURE_COLUMNS[2:]

# The wide feature table.
FEATURE_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("close", PRICE),
        StructField("daily_return_pct", RETURN),
        StructField("ma_20d", LEVEL),
        StructField("ma_50d", LEVEL),
        StructField("vol_20d", LEVEL),
        StructField("rsi_14d", PERCENT2),
        StructField("atr_14d", LEVEL),
        StructField("vol_ratio", LEVEL),
        StructField("high_52w", PRICE),
        StructField("pct_of_52w_high", PERCENT2),
        StructField("stock_20d_return", DoubleType()),
        StructField("benchmark_20d_return", DoubleType()),
        StructField("relative_strength_20d", DoubleType()),
    ]
)
