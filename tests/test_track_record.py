"""Stored bars and features as past moments saw them, against rebuilds from what had been delivered by then."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eodlake.operators import clean, features, feed, track_record, versions
from eodlake.plans import jobs
from eodlake.schema import FEATURE_COLUMNS, RAW_COLUMNS
from eodlake.sources.landed import read_bar_feed
from tests.helpers import feed_frame

OUTCOMES = ["exit_date", "next_20d_return", "benchmark_next_20d_return", "next_20d_excess"]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def delivered_by(deliveries, moment):
    return deliveries.where(F.col("delivered_at") <= F.lit(moment))


def end_of(day):
    return dt.datetime.combine(day, dt.time.max, dt.timezone.utc)


@pytest.fixture(scope="module")
def landed(spark, data_root):
    return read_bar_feed(spark, os.path.join(data_root, "sf0.001")).cache()


def test_versions_that_held_are_the_bars_as_they_stood(spark, landed):
    history = versions.bar_versions(landed).cache()
    times = [r[0] for r in landed.select("delivered_at").distinct().orderBy("delivered_at").collect()]
    for moment in (times[0], times[len(times) // 2].replace(hour=0), times[-40]):
        moment = moment.replace(tzinfo=dt.timezone.utc)
        stood = feed.fold_feed(delivered_by(landed, moment)).select(*RAW_COLUMNS[:-1])
        assert same(versions.bars_at(history, moment), stood)


def test_stored_versions_lie_by_ticker_and_keep_repeated_and_empty_values(spark, scratch):
    # Invented deliveries: every bar of UP comes twice, and one correction has no prices but a close.
    rows = invented_deliveries(30)
    rows += [r for r in rows if r[0] == "UP"]
    rows.append(("DOWN", "2024-01-03", None, None, None, 5, None, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), 99, "correction"))
    feed_frame(spark, rows).write.parquet(f"{scratch}/bar_feed.parquet")
    stored = jobs.bar_versions(spark, scratch)
    assert same(stored, versions.bar_versions(read_bar_feed(spark, scratch))) and stored.count() == 91
    for file in stored.inputFiles():
        keys = [tuple(r) for r in spark.read.parquet(file).coalesce(1).select("ticker", "trade_date").collect()]
        assert keys == sorted(keys)


def test_each_day_sees_what_a_rebuild_on_that_day_gives(landed):
    known = track_record.features_as_known(versions.bar_versions(landed)).cache()
    # Days with corrections around them, early, in the middle and after more bars than any indicator reads.
    for day in (dt.date(2022, 2, 14), dt.date(2023, 7, 12), dt.date(2024, 11, 27)):
        rebuilt = features.daily_features(clean.clean_bars(feed.fold_feed(delivered_by(landed, end_of(day)))))
        on_day = known.where(F.col("trade_date") == F.lit(day))
        assert on_day.count() > 0
        assert same(on_day, rebuilt.where(F.col("trade_date") == F.lit(day)).select(FEATURE_COLUMNS))


def invented_deliveries(days):
    """Invented bars: two stocks that beat the index on most days, delivered each evening."""
    rows = []
    for n in range(days):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=n)
        at = dt.datetime.combine(day, dt.time(18), dt.timezone.utc)
        for ticker, close, volume in (("MKT COMPOSITE", 100, 0), ("UP", 50 + n - 3 * (n % 2), 900 + n), ("DOWN", 90 + n - 4 * (n % 3), 700 + 3 * n)):
            rows.append((ticker, day.isoformat(), close, close + 1, close - 1, close, volume, at, n, "daily"))
    return rows


def test_later_deliveries_change_only_outcomes(spark):
    rows = invented_deliveries(60)
    late = dt.datetime(2024, 2, 20, 18, 30, tzinfo=dt.timezone.utc)
    record = lambda deliveries: track_record.preset_track_record(versions.bar_versions(feed_frame(spark, deliveries)))
    before = record(rows).cache()
    matched = before.orderBy("trade_date", "ticker").first()
    # The bar of a match loses its volume, and closes change on the days that matches are judged on.
    fixes = [(matched["ticker"], matched["trade_date"].isoformat(), 60, 61, 59, 60, 0, late, 900, "correction")]
    fixes += [(t, f"2024-02-{d}", 70, 71, 69, 70, 50, late, 900, "correction") for t in ("UP", "MKT COMPOSITE") for d in range(10, 20)]
    after = record(rows + fixes).cache()
    earlier = F.col("trade_date") < F.lit(late.date())
    assert before.where(earlier & F.col("exit_date").isNotNull()).count() > 5
    assert same(before.where(earlier).drop(*OUTCOMES), after.where(earlier).drop(*OUTCOMES))
    assert not same(before.where(earlier), after.where(earlier))
    # The outcome is that of the 20th stored row after the match, whether or not its own row is still there.
    wide = features.daily_features(clean.clean_bars(feed.fold_feed(feed_frame(spark, rows + fixes)))).collect()
    for match in after.collect():
        rest = sorted((r for r in wide if r["ticker"] == match["ticker"] and r["trade_date"] > match["trade_date"]), key=lambda r: r["trade_date"])
        exit_row = rest[19] if len(rest) > 19 else None
        want = (exit_row["trade_date"], exit_row["stock_20d_return"], exit_row["benchmark_20d_return"], exit_row["relative_strength_20d"]) if exit_row else (None,) * 4
        assert tuple(match[c] for c in OUTCOMES) == want


def test_a_late_arrival_repeats_few_bars_and_keeps_the_yearly_high(spark):
    # Invented bars whose highs fall and rise, two of them delivered again later.
    rows = []
    for n in range(330):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=n)
        close = 100 + abs(n % 140 - 70)
        rows.append(("UP", day.isoformat(), close, close + n % 7, close - 1, close, 10 + n, dt.datetime.combine(day, dt.time(18), dt.timezone.utc), n, "daily"))
    for n, late in ((139, 300), (5, 310)):
        at = dt.datetime.combine(dt.date(2023, 1, 1) + dt.timedelta(days=late), dt.time(19), dt.timezone.utc)
        rows.append((*rows[n][:3], 90, 80, 85, 7, at, 1000 + n, "correction"))
    deliveries = feed_frame(spark, rows)
    history = versions.bar_versions(deliveries).cache()
    assert track_record.histories(track_record.closing_versions(history)).count() == 330 + 2 * 49
    known = {r["trade_date"]: r for r in track_record.features_as_known(history).collect()}
    assert len(known) == 330
    for n in (299, 300, 309, 310, 329):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=n)
        rebuilt = features.daily_features(clean.clean_bars(feed.fold_feed(delivered_by(deliveries, end_of(day)))))
        assert known[day] == rebuilt.where(F.col("trade_date") == F.lit(day)).first()
