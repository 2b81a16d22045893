"""Ingest landed vendor responses as a stream.

Each micro-batch of responses becomes candidate bars by the daily ingest rules (universe symbols
resolved to main-exchange tokens plus the benchmark token, first candle, requested date) and is
upserted into the landed-bars table: per (ticker, trade_date) the response fetched last wins, ties
going to the larger request id. That rule is associative, so the table ends the same whatever the
micro-batch boundaries, restarts or replays.

Batch rejection applies to a whole requested day and can only be decided on the day's final set of
bars (a late response with a missing close rejects a day accepted before), so the raw rows are the
accepted days of the landed-bars table, evaluated when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eodlake.files import path_exists
from eodlake.functions.joins import broadcast_if_bounded
from eodlake.operators import ingest as ig
from eodlake.schema import BENCHMARK_TICKER, BENCHMARK_TOKEN, PRICE_KEY, RESPONSE_SCHEMA
from eodlake.session import discarding_intermediates, materialize
from eodlake.sources.raw_store import write_partitioned
from eodlake.sources.replacement import finish_replacement, replace, staging_folder

LANDED_COLUMNS = [*ig.BAR_COLUMNS, "fetched_at", "request_id"]
# Bound on the resolved token list shipped to every task.
TOKENS_MAX = 5_000_000


def token_map(spark: SparkSession, sheet: DataFrame, instruments: DataFrame, benchmark_token: int, benchmark: str) -> DataFrame:
    """ticker -> instrument_token for every resolved universe symbol and the benchmark."""
    tokens = ig.resolve_instruments(ig.universe_symbols(sheet), instruments).select(
        F.col("symbol").alias("ticker"), "instrument_token"
    )
    bench = spark.createDataFrame([(benchmark, benchmark_token)], "ticker string, instrument_token bigint")
    return tokens.unionByName(bench)


def candidate_bars(responses: DataFrame, tokens: DataFrame) -> DataFrame:
    """One candidate bar per non-empty response of a wanted token."""
    rows = ig.with_data(responses).join(tokens, "instrument_token")
    return rows.select(
        "ticker",
        F.col("requested_date").alias("trade_date"),
        *ig.first_candle_values(F.col("first")),
        "fetched_at",
        "request_id",
    )


def latest_candidates(rows: DataFrame) -> DataFrame:
    values = ["open", "high", "low", "close", "volume"]
    best = F.max(F.struct("fetched_at", "request_id", *values)).alias("b")
    return rows.groupBy(*PRICE_KEY).agg(best).select(
        *PRICE_KEY, *[F.col(f"b.{c}").alias(c) for c in values], F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.request_id").alias("request_id"),
    )


@discarding_intermediates()
def upsert_landed(spark: SparkSession, path: str, candidates: DataFrame) -> None:
    """Merge candidate bars into the landed-bars table, rewriting only the dates they touch."""
    put = lambda staged: write_partitioned(spark.read.parquet(f"{staged}/dates"), path)
    finish_replacement(spark, path, put)
    batch = materialize(candidates.select(LANDED_COLUMNS), "landed-batch")
    if batch.isEmpty():
        return
    merged = batch
    if path_exists(spark, path):
        dates = broadcast_if_bounded(batch.select("trade_date").distinct())
        current = spark.read.parquet(path).select(LANDED_COLUMNS).join(dates, "trade_date", "left_semi")
        merged = current.unionByName(batch)
    staged = staging_folder(path)
    latest_candidates(merged).select(LANDED_COLUMNS).write.parquet(f"{staged}/dates")
    replace(spark, path, staged, put)


def raw_from_landed(spark: SparkSession, path: str) -> DataFrame:
    """The raw rows the landed bars give: every requested day whose bars all conform."""
    landed = spark.read.parquet(path).select(ig.BAR_COLUMNS)
    return ig.accepted_days(landed)


def start_response_ingest(
    spark: SparkSession,
    landing_dir: str,
    sheet: DataFrame,
    instruments: DataFrame,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    benchmark_token: int = BENCHMARK_TOKEN,
    benchmark: str = BENCHMARK_TICKER,
) -> StreamingQuery:
    """Start the response stream; lookups are resolved once and broadcast after a size check."""
    tokens = broadcast_if_bounded(token_map(spark, sheet, instruments, benchmark_token, benchmark), TOKENS_MAX)
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed_path = f"{target}/landed_bars"
    writer = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(lambda df, _: upsert_landed(spark, landed_path, candidate_bars(df, tokens)))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_until_caught_up(
    spark: SparkSession,
    landing_dir: str,
    sheet: DataFrame,
    instruments: DataFrame,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every landed response, then return the raw rows they give."""
    start_response_ingest(
        spark, landing_dir, sheet, instruments, target, checkpoint, file_glob, max_files_per_trigger
    ).awaitTermination()
    landed = f"{target}/landed_bars"
    if not path_exists(spark, landed):
        return spark.createDataFrame([], "ticker string, trade_date date, open decimal(12,4), high decimal(12,4), "
                                     "low decimal(12,4), close decimal(12,4), volume bigint")
    return raw_from_landed(spark, landed)
