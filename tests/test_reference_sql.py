import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from eodlake.operators import backfill, feed, ingest, reconcile, versions
from eodlake.plans import jobs, reference_sql

TABLES = ["bar_feed", "candle_responses", "instruments", "universe_sheet", "saved_screens"]

CASES = {
    "raw_bars_from_feed": (jobs.raw_bars, feed.FOLDED_RAW_BARS_SQL),
    "rejected_batches": (jobs.rejected_batches, feed.REJECTED_ROWS_SQL),
    "check_duplicates": (jobs.check_duplicates, feed.REPEATED_DELIVERIES_SQL),
    "clean_bars": (jobs.clean_bars, reference_sql.CLEAN_BARS_SQL),
    "check_ohlcv": (jobs.check_ohlcv, reference_sql.CHECK_OHLCV_SQL),
    "benchmark_gaps": (jobs.benchmark_gaps, reference_sql.BENCHMARK_GAPS_SQL),
    "daily_returns": (jobs.daily_returns, reference_sql.DAILY_RETURNS_SQL),
    "latest_trade_date": (jobs.latest_trade_date, reference_sql.LATEST_TRADE_DATE_SQL),
    "trading_dates": (jobs.trading_dates, reference_sql.TRADING_DATES_SQL),
    "list_tickers": (jobs.list_tickers, reference_sql.LIST_TICKERS_SQL),
    "market_breadth": (jobs.market_breadth, reference_sql.MARKET_BREADTH_SQL),
    "top_gainers": (jobs.top_gainers, reference_sql.TOP_GAINERS_SQL),
    "top_losers": (jobs.top_losers, reference_sql.TOP_LOSERS_SQL),
    "return_heatmap": (jobs.return_heatmap, reference_sql.RETURN_HEATMAP_SQL),
    "return_direction": (jobs.return_direction, reference_sql.RETURN_DIRECTION_SQL),
    "market_pulse": (jobs.market_pulse, reference_sql.MARKET_PULSE_SQL),
    "returns_snapshot": (jobs.returns_snapshot, reference_sql.RETURNS_SNAPSHOT_SQL),
    "breadth_long": (jobs.breadth_long, reference_sql.BREADTH_LONG_SQL),
    "moving_averages": (jobs.moving_averages, reference_sql.MOVING_AVERAGES_SQL),
    "volume_ratio": (jobs.volume_ratio, reference_sql.VOLUME_RATIO_SQL),
    "atr_14d": (jobs.atr_14d, reference_sql.ATR_14D_SQL),
    "rsi_14d": (jobs.rsi_14d, reference_sql.RSI_14D_SQL),
    "load_universe": (jobs.load_universe, ingest.LOAD_UNIVERSE_SQL),
    "resolve_instruments": (jobs.resolve_instruments, ingest.RESOLVE_INSTRUMENTS_SQL),
    "bar_versions": (jobs.bar_versions, versions.BAR_VERSIONS_SQL),
    "backfill_plan": (jobs.backfill_plan, backfill.BACKFILL_PLAN_SQL),
    "vendor_reconciliation": (jobs.vendor_reconciliation, reconcile.VENDOR_DIFFERENCES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, landed, name):
    path, con = landed
    job, sql = CASES[name]
    got = job(spark, path)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == got.columns
    assert _rows(got.collect()) == _rows(want)
