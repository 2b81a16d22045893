"""Folding landed bar deliveries into the raw price table.

The feed is append-only: a (ticker, trade_date) may be delivered many times (retries, replays,
corrections, provisional snapshots). The raw table keeps, per key, the latest delivery of an
accepted batch. A batch with any faulty row is rejected whole, mirroring a single upsert statement
that fails on one bad record.

Scale notes: the fold groups by (ticker, trade_date), so a ticker with many deliveries (the
benchmark's intraday snapshots) is spread over dates and collapsed by map-side partial aggregation
before the shuffle. Faulty batches are found with one aggregation over four narrow columns; their
ids are broadcast only after a size check, otherwise a shuffled anti-join is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.schema import BENCHMARK_TICKER, MAX_TICKER_LENGTH, RAW_COLUMNS
from eodlake.session import materialize

# Bound on the number of rejected batch ids shipped to every task.
REJECTED_BATCHES_MAX = 200_000

_VALUES = ["open", "high", "low", "close", "volume"]


def fault_reason(max_ticker_length: int = MAX_TICKER_LENGTH) -> Column:
    """Why a delivered row fails conformance, or null when it is fine (first reason that applies)."""
    ticker = F.col("ticker")
    return (
        F.when(ticker.isNull(), F.lit("null_ticker"))
        .when(F.col("trade_date").isNull(), F.lit("null_trade_date"))
        .when(F.col("close").isNull(), F.lit("null_close"))
        .when(F.char_length(ticker) > max_ticker_length, F.lit("ticker_too_long"))
    )


def rejected_batch_ids(
    feed: DataFrame, max_ticker_length: int = MAX_TICKER_LENGTH, faulty: DataFrame | None = None
) -> DataFrame:
    """Distinct batch_id of every batch holding at least one faulty row; ``faulty`` gives those rows if they are known."""
    if faulty is None:
        faulty = feed.where(fault_reason(max_ticker_length).isNotNull())
    return faulty.select("batch_id").distinct()


def accepted_deliveries(
    feed: DataFrame, max_ticker_length: int = MAX_TICKER_LENGTH, faulty: DataFrame | None = None
) -> DataFrame:
    """Feed rows whose whole batch passes conformance. With its ``faulty`` rows given, the feed is not searched for them."""
    bad = broadcast_if_bounded(rejected_batch_ids(feed, max_ticker_length, faulty), REJECTED_BATCHES_MAX)
    return feed.join(bad, "batch_id", "left_anti")


def raw_deliveries(feed: DataFrame, faulty: DataFrame | None = None) -> DataFrame:
    """The accepted deliveries as rows for the raw table, which keeps the latest of each bar."""
    accepted = accepted_deliveries(feed, faulty=faulty)
    return accepted.withColumnRenamed("delivered_at", "ingested_at").select(RAW_COLUMNS)


def latest_per_key(deliveries: DataFrame) -> DataFrame:
    """Per (ticker, trade_date), the values of the latest delivery, stamped with its delivered_at.

    Rows sharing the latest delivered_at are identical, so taking each value at the maximum
    delivered_at picks that one delivery whatever the input order. One aggregate per column lets
    the optimizer drop columns a consumer never reads all the way down to the scan, and every
    buffer is fixed-width, so the aggregation is hash-based with map-side partial aggregation.
    """
    return deliveries.groupBy("ticker", "trade_date").agg(
        *[F.max_by(c, "delivered_at").alias(c) for c in _VALUES],
        F.max("delivered_at").alias("ingested_at"),
    )


def fold_feed(feed: DataFrame, max_ticker_length: int = MAX_TICKER_LENGTH) -> DataFrame:
    """The raw price table implied by every delivery in ``feed``.

    One row per (ticker, trade_date) with the latest accepted delivery's prices and volume, nulls
    included, and ``ingested_at`` = its delivered_at. Order and replays of the feed do not matter,
    and folding a prefix of the deliveries and then the rest gives the same table.
    """
    return latest_per_key(accepted_deliveries(feed, max_ticker_length)).select(RAW_COLUMNS)


def rejected_rows(feed: DataFrame, max_ticker_length: int = MAX_TICKER_LENGTH) -> DataFrame:
    """The faulty rows that make their batch fail, with the reason and the batch's row count.

    They are written once, for both their batches and the result are taken from them.
    """
    reason = fault_reason(max_ticker_length)
    faulty = feed.select("batch_id", "ticker", "trade_date", "delivered_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    faulty = materialize(faulty, "faulty-rows")
    bad = broadcast_if_bounded(faulty.select("batch_id").distinct(), REJECTED_BATCHES_MAX)
    sizes = feed.select("batch_id").join(bad, "batch_id", "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("batch_rows")
    )
    return faulty.join(sizes, "batch_id", "left").select(
        "batch_id", "ticker", "trade_date", "delivered_at", "reason", "batch_rows"
    )


def staging_eligible(df: DataFrame, benchmark: str = BENCHMARK_TICKER) -> Column:
    """Rows the staging layer keeps: a close, and traded volume unless it is the benchmark."""
    return F.col("close").isNotNull() & ((F.col("volume") > 0) | (F.col("ticker") == F.lit(benchmark)))


def repeated_deliveries(feed: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Keys delivered more than once among staging-eligible rows of the unfolded feed.

    Every row counts, exact repeats and rows of rejected batches included.
    """
    eligible = feed.where(F.col("trade_date").isNotNull() & staging_eligible(feed, benchmark))
    return (
        eligible.groupBy("ticker", "trade_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


# Reference SQL (DuckDB, over the landed table ``bar_feed``) stating the fold: batches with a faulty
# row are dropped whole, then the latest delivery per key is kept.
FOLDED_RAW_CTE = """
rejected AS (
    SELECT DISTINCT batch_id FROM bar_feed
    WHERE ticker IS NULL OR trade_date IS NULL OR close IS NULL OR length(ticker) > 20
),
deliveries AS (
    SELECT f.*, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY delivered_at DESC) AS pick
    FROM bar_feed f
    WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
),
raw AS (
    SELECT ticker, trade_date, open, high, low, close, volume, delivered_at AS ingested_at
    FROM deliveries WHERE pick = 1
)"""

FOLDED_RAW_BARS_SQL = f"WITH {FOLDED_RAW_CTE}\nSELECT * FROM raw"

REJECTED_ROWS_SQL = """
WITH sizes AS (SELECT batch_id, count(*) AS batch_rows FROM bar_feed GROUP BY batch_id),
faulty AS (
    SELECT batch_id, ticker, trade_date, delivered_at,
           CASE WHEN ticker IS NULL THEN 'null_ticker'
                WHEN trade_date IS NULL THEN 'null_trade_date'
                WHEN close IS NULL THEN 'null_close'
                WHEN length(ticker) > 20 THEN 'ticker_too_long' END AS reason
    FROM bar_feed
)
SELECT f.batch_id, f.ticker, f.trade_date, f.delivered_at, f.reason, s.batch_rows
FROM faulty f JOIN sizes s USING (batch_id)
WHERE f.reason IS NOT NULL"""

REPEATED_DELIVERIES_SQL = """
SELECT ticker, trade_date, count(*) AS row_count
FROM bar_feed
WHERE trade_date IS NOT NULL AND close IS NOT NULL AND (volume > 0 OR ticker = 'MKT COMPOSITE')
GROUP BY ticker, trade_date
HAVING count(*) > 1"""
