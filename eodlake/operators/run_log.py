"""The log of ingest runs: what each landed batch changed in the raw table, and how the checks stood after it.

Rebuilding the layers once per run would cost runs times bars. Instead every stored key is followed through
the runs that touched it, each run gets the sum of the changes it made to keys and to check violations, and the
violations after a run are the running total of those changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.operators.feed import accepted_deliveries, fault_reason, staging_eligible
from eodlake.operators.quality import NOT_NULL_CHECKS, impossible_values
from eodlake.schema import BENCHMARK_TICKER
from eodlake.session import materialize

# Runs sent to every task at most; beyond it the join shuffles by run.
RUNS_MAX = 200_000
CHECKS = sum(map(len, NOT_NULL_CHECKS.values())) + 2

_VALUES = ["open", "high", "low", "close", "volume"]


def staged_violations(bars: DataFrame, benchmark: str = BENCHMARK_TICKER) -> dict[str, Column]:
    """Per check that a stored bar can fail, 1 where it does.

    The remaining checks always hold: folded keys are unique, and the marts are only checked for the key and
    the close, which staging never leaves null.
    """
    staged = F.coalesce(staging_eligible(bars, benchmark), F.lit(False))
    failing = {c: F.col(c).isNull() for c in NOT_NULL_CHECKS["clean_bars"]} | {"ohlcv": impossible_values(benchmark)}
    return {f"_bad_{name}": (staged & F.coalesce(bad, F.lit(False))).cast("long") for name, bad in failing.items()}


def ingest_run_log(feed: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """One row per batch, in whose order of finishing the raw table is thought to be built.

    A rejected batch changes nothing, and a replayed one only its count of delivered rows.
    """
    runs = materialize(
        feed.groupBy("batch_id").agg(
            F.max("delivered_at").alias("finished_at"),
            F.count(F.lit(1)).alias("delivered_rows"),
            F.bool_or(fault_reason().isNotNull()).alias("rejected"),
        ),
        "ingest-runs",
    )
    delivered = (
        accepted_deliveries(feed)
        .groupBy("ticker", "trade_date", "batch_id")
        .agg(F.max(F.struct(F.col("delivered_at").alias("ingested_at"), *_VALUES)).alias("row"))
        .join(broadcast_if_bounded(runs.select("batch_id", "finished_at"), RUNS_MAX), "batch_id")
    )
    by_run = Window.partitionBy("ticker", "trade_date").orderBy("finished_at", "batch_id")
    stored = delivered.withColumn("row", F.max("row").over(by_run)).select(
        "ticker", "trade_date", "batch_id", "finished_at", "row.*"
    )
    bad = staged_violations(stored, benchmark)
    stored = stored.withColumns(bad).withColumn("_before", F.lag("ingested_at").over(by_run))
    stored = stored.withColumns({c: F.col(c) - F.lag(c, 1, 0).over(by_run) for c in bad})
    changes = stored.groupBy("batch_id").agg(
        F.count_if(F.col("_before").isNull()).alias("inserted"),
        # Deliveries of one instant are copies, so a stored row differs exactly if its instant does.
        F.count_if(F.col("ingested_at") > F.col("_before")).alias("updated"),
        *[F.sum(c).alias(c) for c in bad],
    )
    log = materialize(
        runs.join(changes, "batch_id", "left")
        .na.fill(0, ["inserted", "updated", *bad])
        .withColumn("_day", F.to_date("finished_at")),
        "run-changes",
    )
    # Running totals over days, then within each day; the table of days is bounded by the calendar.
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = log.groupBy("_day").agg(*[F.sum(c).alias(c) for c in bad])
    days = days.select("_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in bad])
    in_day = Window.partitionBy("_day").orderBy("finished_at", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    log = log.withColumns({c: F.sum(c).over(in_day) for c in bad}).join(days, "_day")
    totals = [F.col(c) + F.col(f"{c}_earlier") for c in bad]
    failed = sum(((t > 0).cast("int") for t in totals), F.lit(0))
    return log.select(
        "batch_id",
        "finished_at",
        "delivered_rows",
        "rejected",
        "inserted",
        "updated",
        (F.lit(CHECKS) - failed).alias("checks_passed"),
        failed.alias("checks_failed"),
        sum(totals, F.lit(0)).cast("long").alias("violations"),
    )
