"""Ingest runs: one day, or a backfill of every landed date, upserted into the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.files import path_exists
from eodlake.operators import ingest as ig
from eodlake.schema import BENCHMARK_TICKER, BENCHMARK_TOKEN
from eodlake.sources.raw_store import RawTable

# Dates committed per backfill step; a restart resumes after the last committed step.
BACKFILL_STEP_DAYS = 64


def stamped(bars: DataFrame) -> DataFrame:
    """Bars with the load instant as ingested_at."""
    return bars.withColumn("ingested_at", F.current_timestamp())


def ingest_day(
    spark: SparkSession,
    sheet: DataFrame,
    instruments: DataFrame,
    responses: DataFrame,
    raw_path: str,
    date: dt.date | str | None = None,
    benchmark_token: int = BENCHMARK_TOKEN,
    benchmark: str = BENCHMARK_TICKER,
    report_path: str | None = None,
) -> DataFrame:
    """Resolve, extract, conform and upsert one day's bars; returns that day's bars as stored.

    The date defaults to the latest requested date. A rejected or empty day writes no bars.
    The day's counts (requested, fetched, failed, benchmark) are appended to the table at ``report_path``.
    """
    day = responses.agg(F.max("requested_date")).first()[0] if date is None else dt.date.fromisoformat(str(date))
    bars = ig.ingest_day(sheet, instruments, responses, day, benchmark_token, benchmark)
    RawTable(spark, raw_path).merge(stamped(bars))
    if report_path:
        counts = ig.ingest_report(sheet, instruments, responses.where(F.col("requested_date") == F.lit(day)), benchmark_token)
        counts.write.mode("append").parquet(report_path)
    stored = RawTable(spark, raw_path).read()
    return stored.where(F.col("trade_date") == F.lit(day)).select(ig.BAR_COLUMNS)


def backfill(
    spark: SparkSession,
    sheet: DataFrame,
    instruments: DataFrame,
    responses: DataFrame,
    raw_path: str,
    log_path: str,
    step_days: int = BACKFILL_STEP_DAYS,
    benchmark_token: int = BENCHMARK_TOKEN,
    benchmark: str = BENCHMARK_TICKER,
) -> DataFrame:
    """Ingest every requested date in date order, ``step_days`` dates per upsert.

    After each step its dates are appended to the commit log at ``log_path``; a rerun skips
    committed dates, so a stopped backfill resumes at the first uncommitted date. Each step is one
    distributed job over its dates; only the list of dates (one per trading day) reaches the driver.
    """
    dates = [r[0] for r in responses.select("requested_date").distinct().orderBy("requested_date").collect()]
    done = set()
    if path_exists(spark, log_path):
        done = {r[0] for r in spark.read.parquet(log_path).collect()}
    pending = [d for d in dates if d not in done]
    table = RawTable(spark, raw_path)
    for i in range(0, len(pending), step_days):
        step = pending[i : i + step_days]
        table.merge(stamped(ig.ingest_bars(sheet, instruments, responses, step, benchmark_token, benchmark)))
        spark.createDataFrame([(d,) for d in step], "trade_date date").write.mode("append").parquet(log_path)
    return table.read().select(ig.BAR_COLUMNS)
