"""Holes in the stored price history, as the date ranges to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.operators.feed import FOLDED_RAW_CTE
from eodlake.operators.ingest import UNIVERSE_CTE
from eodlake.schema import BENCHMARK_TICKER, BENCHMARK_TOKEN
from eodlake.session import materialize


def backfill_plan(
    raw: DataFrame, instruments: DataFrame, benchmark: str = BENCHMARK_TICKER, benchmark_token: int = BENCHMARK_TOKEN
) -> DataFrame:
    """(ticker, instrument_token, from_date, to_date, missing_days): the longest runs of trading days without a bar.

    ``instruments`` has (symbol, instrument_token). A ticker's days count from its first stored bar to the last
    trading day of all, and all of them if it has no bar. Trading days are numbered, so a hole is a step of more than
    one between neighbouring bars of a ticker, and no missing day is ever listed by itself.
    """
    stored = materialize(raw.select("ticker", "trade_date"), "stored-keys")
    # One row per trading day, so the window over all of them stays small.
    days = stored.select("trade_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("trade_date")))
    days = broadcast_if_bounded(days)
    last = days.agg(F.coalesce(F.max("day"), F.lit(0))).first()[0]
    own = raw.sparkSession.createDataFrame([(benchmark, benchmark_token)], "ticker string, instrument_token long")
    wanted = instruments.select(F.col("symbol").alias("ticker"), "instrument_token").unionByName(own)
    by_ticker = Window.partitionBy("ticker").orderBy("day")
    steps = stored.join(days, "trade_date").select("ticker", "day", F.lead("day", 1, last + 1).over(by_ticker).alias("next"))
    holes = steps.where("next > day + 1").select("ticker", (F.col("day") + 1).alias("first"), (F.col("next") - 1).alias("last"))
    never = wanted.join(stored, "ticker", "left_anti").select("ticker", F.lit(1).alias("first"), F.lit(last).alias("last"))
    dated = lambda day, date: days.select(F.col("day").alias(day), F.col("trade_date").alias(date))
    return (
        holes.unionByName(never)
        .join(wanted, "ticker")
        .join(dated("first", "from_date"), "first")
        .join(dated("last", "to_date"), "last")
        .select("ticker", "instrument_token", "from_date", "to_date", (F.col("last") - F.col("first") + 1).cast("long").alias("missing_days"))
    )


# Reference SQL (DuckDB): every missing day is listed, and neighbouring ones are grouped.
BACKFILL_PLAN_SQL = f"""WITH {FOLDED_RAW_CTE}, {UNIVERSE_CTE},
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day FROM (SELECT DISTINCT trade_date FROM raw)),
wanted AS (
    SELECT u.symbol AS ticker, min(i.instrument_token) AS instrument_token
    FROM universe u JOIN instruments i ON i.instrument = 'MAIN:' || u.symbol GROUP BY u.symbol
    UNION ALL SELECT 'MKT COMPOSITE', 4242
),
missing AS (
    SELECT w.ticker, w.instrument_token, d.trade_date, d.day,
           d.day - row_number() OVER (PARTITION BY w.ticker ORDER BY d.day) AS run
    FROM wanted w CROSS JOIN days d
    WHERE NOT EXISTS (SELECT 1 FROM raw r WHERE r.ticker = w.ticker AND r.trade_date = d.trade_date)
      AND d.trade_date >= coalesce((SELECT min(r.trade_date) FROM raw r WHERE r.ticker = w.ticker), d.trade_date)
)
SELECT ticker, instrument_token, min(trade_date) AS from_date, max(trade_date) AS to_date, count(*) AS missing_days
FROM missing GROUP BY ticker, instrument_token, run"""
