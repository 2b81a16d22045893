"""Reconciliation of the stored bars with the vendor's landed responses, in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.operators import ingest as ig
from eodlake.operators.feed import FOLDED_RAW_CTE
from eodlake.schema import BENCHMARK_TICKER, PRICE_KEY

BAR_VALUES = ig.BAR_COLUMNS[2:]


def in_vendor_scope(stored: DataFrame, sheet: DataFrame, responses: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """The stored bars that the vendor was asked for: requested dates, universe symbols and the benchmark.

    Both conditions are semi joins on the table's key, so they apply before the bars are grouped.
    """
    dates = responses.select(F.col("requested_date").alias("trade_date")).distinct()
    own = stored.sparkSession.createDataFrame([(benchmark,)], "ticker string")
    tickers = ig.universe_symbols(sheet).select(F.col("symbol").alias("ticker")).union(own)
    return stored.join(dates, "trade_date", "left_semi").join(tickers, "ticker", "left_semi")


def differing_bars(vendor: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date) on which the sides disagree; null equals null.

    ``difference`` is 'not_stored', 'not_at_vendor' or 'values'. A side without the bar has null values.
    """
    sides = [side.select(*PRICE_KEY, F.struct(*BAR_VALUES).alias(name)) for name, side in (("vendor", vendor), ("stored", stored))]
    difference = (
        F.when(F.col("stored").isNull(), F.lit("not_stored"))
        .when(F.col("vendor").isNull(), F.lit("not_at_vendor"))
        .otherwise(F.lit("values"))
    )
    return (
        sides[0]
        .join(sides[1], PRICE_KEY, "full")
        .where(~F.col("vendor").eqNullSafe(F.col("stored")))
        .select(
            *PRICE_KEY,
            difference.alias("difference"),
            *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("vendor", "stored") for c in BAR_VALUES],
        )
    )


# Reference SQL (DuckDB) of the same comparison.
_PRICES = ("open", "high", "low", "close")
VENDOR_DIFFERENCES_SQL = f"""WITH {ig.UNIVERSE_CTE}, {FOLDED_RAW_CTE},
tokens AS (
    SELECT u.symbol AS ticker, min(i.instrument_token) AS instrument_token
    FROM universe u JOIN instruments i ON i.instrument = 'MAIN:' || u.symbol
    GROUP BY u.symbol
    UNION ALL SELECT 'MKT COMPOSITE', 4242
),
latest AS (
    SELECT instrument_token, requested_date, candles[1] AS c,
           row_number() OVER (PARTITION BY instrument_token, requested_date ORDER BY fetched_at DESC, request_id DESC) AS pick
    FROM candle_responses WHERE len(candles) > 0
),
v AS (
    SELECT ticker, requested_date AS trade_date, c.volume AS volume,
           {", ".join(f"CAST(CASE WHEN NOT isnan(c.{p}) THEN c.{p} END AS DECIMAL(12, 4)) AS {p}" for p in _PRICES)}
    FROM latest JOIN tokens USING (instrument_token) WHERE pick = 1
),
s AS (
    SELECT * FROM raw
    WHERE trade_date IN (SELECT requested_date FROM candle_responses)
      AND (ticker = 'MKT COMPOSITE' OR ticker IN (SELECT symbol FROM universe))
)
SELECT coalesce(v.ticker, s.ticker) AS ticker, coalesce(v.trade_date, s.trade_date) AS trade_date,
       CASE WHEN s.ticker IS NULL THEN 'not_stored' WHEN v.ticker IS NULL THEN 'not_at_vendor' ELSE 'values' END AS difference,
       {", ".join(f"{side[0]}.{c} AS {side}_{c}" for side in ("vendor", "stored") for c in BAR_VALUES)}
FROM v FULL JOIN s ON v.ticker = s.ticker AND v.trade_date = s.trade_date
WHERE v.ticker IS NULL OR s.ticker IS NULL OR {" OR ".join(f"v.{c} IS DISTINCT FROM s.{c}" for c in BAR_VALUES)}"""
