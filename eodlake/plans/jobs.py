"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

Every job starts from the landed tables and derives what it needs with Spark, so its work grows
with the data: price jobs fold ``bar_feed`` into the raw table, clean it and compute indicators;
ingest jobs start from the symbol sheet, the instrument list and the landed vendor responses.
Each returns a DataFrame; jobs that store tables, and those that read one intermediate several times,
write under the shared work folder before they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators import clean as cl
from eodlake.operators import feed as fd
from eodlake.operators import features as ft
from eodlake.operators import indicators as ind
from eodlake.operators import market as mk
from eodlake.operators import quality as qa
from eodlake.operators import reconcile, run_log
from eodlake.operators import screener as sc
from eodlake.operators import ingest as ig
from eodlake.operators import backfill, paper_trades as trades, track_record, versions
from eodlake.plans import ingest_runs, refresh
from eodlake.schema import PRICE_KEY
from eodlake.session import materialize, run_dir
from eodlake.streaming import feed_refresh, response_ingest
from eodlake.sources.csv_export import EXPORT_SCHEMA, export_screen_csv, read_screen_csv
from eodlake.sources.landed import (
    read_bar_feed,
    read_candle_responses,
    read_instruments,
    read_saved_screens,
    read_universe_sheet,
    stream_path,
)
from eodlake.sources.raw_store import RawTable


# ------------------------------------------------------------------------------------ price layers


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price table folded from every landed delivery."""
    return fd.fold_feed(read_bar_feed(spark, data_dir))


def load_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed deliveries upserted into a fresh raw table, with the rejected batches in quarantine beside it."""
    target = run_dir(spark, "raw-load")
    rejected_batches(spark, data_dir).write.parquet(f"{target}/quarantine")
    table = RawTable(spark, f"{target}/raw")
    table.merge(fd.raw_deliveries(read_bar_feed(spark, data_dir)))
    return table.read()


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every stored bar with the time it held, written as a table.

    Its files are ordered by ticker, as the versions are found, so that a reader of one ticker skips most pages.
    """
    target = run_dir(spark, "bar-versions")
    versions.bar_versions(read_bar_feed(spark, data_dir)).sortWithinPartitions(*PRICE_KEY).write.parquet(target)
    return spark.read.parquet(target)


def rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that make a landed batch fail conformance, with the reason."""
    return fd.rejected_rows(read_bar_feed(spark, data_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging layer."""
    return cl.clean_bars(raw_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.daily_returns(clean_bars(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.moving_averages(clean_bars(spark, data_dir))


def volatility_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.volatility_20d(clean_bars(spark, data_dir))


def rsi_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rsi_14d(clean_bars(spark, data_dir))


def atr_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.atr_14d(clean_bars(spark, data_dir))


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.volume_ratios(clean_bars(spark, data_dir))


def period_return_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.period_returns(clean_bars(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.relative_strength(clean_bars(spark, data_dir))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide feature table over the whole feed."""
    return ft.daily_features(clean_bars(spark, data_dir))


def benchmark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.benchmark_gaps(clean_bars(spark, data_dir))


# ------------------------------------------------------------------------------------ market pages


def latest_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.latest_trade_date(daily_returns(spark, data_dir))


def trading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.trading_dates(daily_returns(spark, data_dir))


def list_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.list_tickers(daily_returns(spark, data_dir))


def returns_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.returns_snapshot(daily_returns(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.market_breadth(daily_returns(spark, data_dir))


def market_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.market_pulse(daily_returns(spark, data_dir))


def breadth_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.breadth_long(market_breadth(spark, data_dir))


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.top_gainers(daily_returns(spark, data_dir))


def top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.top_losers(daily_returns(spark, data_dir))


def return_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.return_heatmap(daily_returns(spark, data_dir))


def return_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.return_direction(daily_returns(spark, data_dir))


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.ticker_history(daily_features(spark, data_dir))


# ---------------------------------------------------------------------------------------- screener


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.feature_snapshot(daily_features(spark, data_dir))


def screen_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.screen_bounds(daily_features(spark, data_dir))


def default_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.default_screen(daily_features(spark, data_dir))


def outperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.outperformers(daily_features(spark, data_dir))


def sweep_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.sweep_preset(daily_features(spark, data_dir))


def screen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.screen_summary(daily_features(spark, data_dir))


def sweep_preset_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.sweep_preset_all_dates(daily_features(spark, data_dir))


def default_screen_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.default_screen_all_dates(daily_features(spark, data_dir))


def saved_screen_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.saved_screen_results(daily_features(spark, data_dir), read_saved_screens(spark, data_dir))


def preset_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep preset's matches as each day saw them, with what came of them."""
    return track_record.preset_track_record(bar_versions(spark, data_dir))


def paper_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep preset's matches as paper trades with their outcomes, written as a signal log."""
    clean = materialize(clean_bars(spark, data_dir), "traded-bars")
    matches = sc.sweep_preset_all_dates(ft.daily_features(clean))
    target = run_dir(spark, "signal-log")
    trades.paper_trades(matches, clean, ig.universe_symbols(read_universe_sheet(spark, data_dir))).write.parquet(target)
    return spark.read.parquet(target)


# ----------------------------------------------------------------------------------------- quality


def checked_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Staging and mart tables over a materialized staging layer.

    The panel behind the marts is left unwritten: a check of keys and closes needs no indicator, so their windows are
    pruned from its plan, and what remains is a narrow scan of the staging layer.
    """
    return ft.layer_tables(materialize(clean_bars(spark, data_dir), "checked-clean"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_not_null(checked_layers(spark, data_dir))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once among staging-eligible rows of the unfolded feed."""
    return fd.repeated_deliveries(read_bar_feed(spark, data_dir))


def check_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.invalid_ohlcv(clean_bars(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks of a nightly run, which publishes its layers only if all of them pass."""
    return refresh.run_night(spark, read_bar_feed(spark, data_dir), run_dir(spark, "gated-night"))[0]


# ------------------------------------------------------------------------------ stored layers


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed batch with what it changed and how the checks stood after it, stored as a table."""
    target = run_dir(spark, "run-log")
    run_log.ingest_run_log(read_bar_feed(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def raw_upsert_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table as of the default cutoff, then the later deliveries merged in; the merge report."""
    return refresh.raw_upsert_increment(spark, read_bar_feed(spark, data_dir), f"{run_dir(spark, 'raw-increment')}/raw")


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold, clean, build, gate and publish into a fresh target folder."""
    return refresh.nightly_refresh(spark, read_bar_feed(spark, data_dir), run_dir(spark, "nightly"))


def restate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows changed by the deliveries after the default cutoff."""
    return refresh.restate_features(spark, read_bar_feed(spark, data_dir), run_dir(spark, "restate"))


def screener_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest default screen written as screener_<date>.csv, read back."""
    features = daily_features(spark, data_dir)
    as_of = features.agg(F.max("trade_date")).first()[0]
    if as_of is None:
        return spark.createDataFrame([], EXPORT_SCHEMA)
    path = export_screen_csv(spark, sc.default_screen(features, as_of), as_of, run_dir(spark, "screener-export"))
    return read_screen_csv(spark, path)


# ------------------------------------------------------------------------------------------ ingest


def _ingest_inputs(spark: SparkSession, data_dir: str):
    return (
        read_universe_sheet(spark, data_dir),
        read_instruments(spark, data_dir),
        read_candle_responses(spark, data_dir),
    )


def load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.load_universe(read_universe_sheet(spark, data_dir))


def resolve_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, instruments, _ = _ingest_inputs(spark, data_dir)
    return ig.resolve_instruments(ig.universe_symbols(sheet), instruments)


def extract_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    _, instruments, responses = _ingest_inputs(spark, data_dir)
    return ig.extract_bars(responses, instruments)


def extract_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.extract_benchmark(read_candle_responses(spark, data_dir))


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.missing_symbols(*_ingest_inputs(spark, data_dir))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.ingest_report(*_ingest_inputs(spark, data_dir))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date ranges to request again for the universe and the benchmark."""
    return backfill.backfill_plan(raw_bars(spark, data_dir), resolve_instruments(spark, data_dir))


def vendor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that the stored table and the vendor's responses do not agree on."""
    sheet, instruments, responses = _ingest_inputs(spark, data_dir)
    stored = reconcile.in_vendor_scope(raw_bars(spark, data_dir), sheet, responses)
    return reconcile.differing_bars(ig.day_bars(sheet, instruments, responses), stored)


def eod_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed day ingested into a fresh raw table, with the run's counts beside it."""
    target = run_dir(spark, "ingest-day")
    return ingest_runs.ingest_day(
        spark, *_ingest_inputs(spark, data_dir), f"{target}/raw", report_path=f"{target}/report"
    )


def eod_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed day ingested, in date order, into a fresh raw table."""
    target = run_dir(spark, "backfill")
    return ingest_runs.backfill(spark, *_ingest_inputs(spark, data_dir), f"{target}/raw", f"{target}/committed")


# --------------------------------------------------------------------------------------- streaming


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed consumed as a stream into fresh raw and feature tables; the features."""
    target = run_dir(spark, "stream-refresh")
    return feed_refresh.refresh_until_caught_up(
        spark, stream_path(data_dir, "bar_feed"), target, f"{target}/_checkpoint"
    )


def streaming_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed vendor responses consumed as a stream; the raw rows they give."""
    target = run_dir(spark, "stream-ingest")
    sheet, instruments, _ = _ingest_inputs(spark, data_dir)
    return response_ingest.ingest_until_caught_up(
        spark, stream_path(data_dir, "candle_responses"), sheet, instruments, target, f"{target}/_checkpoint"
    )


def screener_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screener's on-screen table for the latest default screen: labelled, 2-place values."""
    return sc.screen_report(sc.default_screen(daily_features(spark, data_dir)))
