"""The run log against the layers rebuilt from the deliveries up to single runs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eodlake.operators import clean, features, quality
from eodlake.operators.feed import fold_feed
from eodlake.operators.run_log import ingest_run_log
from eodlake.schema import BENCHMARK_TICKER, FEED_SCHEMA


def bar(ticker, day, run, hour, close=10, volume=5, **other):
    """An invented delivery."""
    prices = {"open": 10, "high": 12, "low": 9, "close": close} | other
    prices = [None if v is None else Decimal(v) for v in prices.values()]
    return (ticker, day and dt.date(2024, 1, day), *prices, volume, dt.datetime(2024, 1, 20, hour), run, "daily")


ROWS = [
    bar("A", 2, 1, 1),
    bar("B", 2, 1, 1, open=None),
    bar(BENCHMARK_TICKER, 2, 1, 1, volume=None, high=1),
    bar("A", 2, 2, 2, close=None),
    bar("B", 3, 2, 2),
    bar("B", 2, 3, 3),
    bar("A", 2, 3, 3, high=1),
    bar("A", 2, 4, 2, close=11),
    bar("C", 3, 5, 4, close=-1, volume=0),
    bar("A", 2, 6, 5, volume=0),
]


def rebuilt(feed, log_row, runs):
    """The log row of one run from two whole rebuilds."""
    order = [r["batch_id"] for r in sorted(runs, key=lambda r: (r["finished_at"], r["batch_id"]))]
    at = order.index(log_row["batch_id"])
    before = {(r["ticker"], r["trade_date"]): r for r in fold_feed(feed.where(F.col("batch_id").isin(order[:at]))).collect()}
    folded = fold_feed(feed.where(F.col("batch_id").isin(order[: at + 1])))
    after = {(r["ticker"], r["trade_date"]): r for r in folded.collect()}
    checks = quality.quality_gate(features.layer_tables(clean.clean_bars(folded))).collect()
    return (
        len(after.keys() - before.keys()),
        sum(after[k] != before[k] for k in before),
        sum(c["passed"] for c in checks),
        sum(not c["passed"] for c in checks),
        sum(c["violations"] for c in checks),
    )


def measured(row):
    return row["inserted"], row["updated"], row["checks_passed"], row["checks_failed"], row["violations"]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(ROWS, FEED_SCHEMA).cache()


def test_every_run_equals_a_rebuild(feed):
    log = ingest_run_log(feed).collect()
    assert {r["batch_id"] for r in log if r["rejected"]} == {2}
    for row in log:
        assert measured(row) == rebuilt(feed, row, log), row


def test_replay_changes_only_the_delivered_rows(feed):
    once = {r["batch_id"]: r.asDict() for r in ingest_run_log(feed).collect()}
    twice = {r["batch_id"]: r.asDict() for r in ingest_run_log(feed.unionByName(feed.where("batch_id = 3"))).collect()}
    assert twice[3].pop("delivered_rows") == 2 * once[3].pop("delivered_rows")
    assert twice == once


def test_empty_feed_has_no_runs(feed):
    assert ingest_run_log(feed.where("false")).count() == 0
