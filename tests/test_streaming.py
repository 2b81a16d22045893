import datetime as dt
from decimal import Decimal

from eodlake.operators import clean as cl
from eodlake.operators import features as ft
from eodlake.operators import feed as fd
from eodlake.operators import ingest as ig
from eodlake.schema import FEATURE_COLUMNS, RESPONSE_SCHEMA
from eodlake.streaming import feed_refresh, response_ingest
from tests.helpers import feed_frame
from tests.test_quality_and_ingest import ingest_inputs

T0 = dt.datetime(2024, 1, 1, 18, 0, tzinfo=dt.timezone.utc)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def day(i):
    return (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat()


def daily_batch(i):
    at = T0 + dt.timedelta(days=i)
    return [
        ("IDX", day(i), 100 + i, 101 + i, 99 + i, 100 + i, 0, at, i, "daily"),
        ("S1", day(i), 50 + i, 52 + i, 49 + i, 51 + i, 10 + i, at, i, "daily"),
        ("S2", day(i), 70 - i, 71 - i, 68 - i, 69 - i, 20, at, i, "daily"),
    ]


def landings():
    first = [r for i in range(0, 12) for r in daily_batch(i)]
    second = [r for i in range(12, 25) for r in daily_batch(i)]
    late = T0 + dt.timedelta(days=40)
    fixes = [
        ("S1", day(5), 1, 60, 1, 59, 5, late, 100, "correction"),
        ("IDX", day(14), 1, 300, 1, 250, 0, late, 100, "correction"),
        ("S2", day(20), 1, 2, 1, 2, 0, late, 100, "correction"),
        ("S3", day(3), 5, 6, 4, 5, 7, late + dt.timedelta(hours=1), 101, "backfill"),
    ]
    # An invented faulty batch: one row lacks a close, so the whole batch is quarantined.
    faulty = [
        ("S1", day(24), 1, 1, 1, 999, 1, late + dt.timedelta(hours=2), 102, "daily"),
        ("S2", day(24), 1, 1, 1, None, 1, late + dt.timedelta(hours=2), 102, "daily"),
    ]
    return [first, second, fixes + faulty, second]


def test_refresh_stream_equals_batch_features_after_restart_and_replay(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    files = landings()
    for n, rows in enumerate(files[:2]):
        feed_frame(spark, rows).coalesce(1).write.parquet(f"{landing}/part={n}")
    feed_refresh.refresh_until_caught_up(spark, landing, target, ckpt, max_files_per_trigger=1, benchmark="IDX")
    for n, rows in enumerate(files[2:], start=2):
        feed_frame(spark, rows).coalesce(1).write.parquet(f"{landing}/part={n}")
    got = feed_refresh.refresh_until_caught_up(spark, landing, target, ckpt, max_files_per_trigger=1, benchmark="IDX")
    everything = feed_frame(spark, [r for rows in files for r in rows])
    want = ft.daily_features(cl.clean_bars(fd.fold_feed(everything), "IDX"), "IDX")
    assert same(got.select(FEATURE_COLUMNS), want)
    quarantined = spark.read.parquet(f"{target}/quarantine").collect()
    assert [(r["batch_id"], r["reason"]) for r in quarantined] == [(102, "null_close")]


def test_faulty_rows_are_searched_for_once(spark, scratch):
    # Invented batches: 2 has a faulty row, 3 has only faulty ones, and the rows of 1 come twice.
    at = T0
    rows = [
        ("S1", day(0), 1, 1, 1, 5, 1, at, 1, "daily"),
        ("S1", day(0), 1, 1, 1, 5, 1, at, 1, "daily"),
        ("S2", day(0), 1, 1, 1, 6, None, at, 2, "daily"),
        ("S3", day(0), 1, 1, 1, None, 1, at, 2, "daily"),
        ("S4", None, 1, 1, 1, 7, 1, at, 3, "daily"),
    ]
    feed_frame(spark, rows).coalesce(1).write.parquet(f"{scratch}/landed")
    landed = spark.read.parquet(f"{scratch}/landed")
    rejected = fd.rejected_rows(landed)
    scans = [x for x in rejected._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x and "/landed]" in x]
    assert len(scans) == 1 and "close" not in scans[0]  # only to count the rows of the rejected batches
    assert sorted((r["batch_id"], r["ticker"], r["reason"], r["batch_rows"]) for r in rejected.collect()) == [
        (2, "S3", "null_close", 2),
        (3, "S4", "null_trade_date", 1),
    ]
    kept = fd.raw_deliveries(landed, faulty=rejected)
    assert same(kept, fd.raw_deliveries(landed)) and kept.count() == 2
    assert fd.raw_deliveries(landed, faulty=rejected.where("batch_id = 3")).count() == 4


def test_a_stream_without_usable_bars_stores_no_features(spark, scratch):
    # Invented: one stock whose only bar had no trade.
    feed_frame(spark, [("S1", day(0), 1, 1, 1, 5, 0, T0, 1, "daily")]).coalesce(1).write.parquet(f"{scratch}/landed")
    got = feed_refresh.refresh_until_caught_up(spark, f"{scratch}/landed", f"{scratch}/target", f"{scratch}/ckpt", benchmark="IDX")
    assert got.isEmpty() and got.columns == FEATURE_COLUMNS


def test_response_stream_equals_backfill(spark, scratch):
    sheet, instruments, responses = ingest_inputs(spark)
    d2 = dt.date(2024, 5, 3)
    at = dt.datetime(2024, 5, 3, 16, 0)
    more = spark.createDataFrame(
        [
            (20, 11, d2, at, "ok", [(at, 10.0, 11.0, 9.0, 11.5, 50)]),
            (21, 4242, d2, at, "ok", [(at, 500.0, 501.0, 499.0, 500.5, 0)]),
            (22, 11, d2, at + dt.timedelta(hours=1), "ok", [(at, 10.0, 11.0, 9.0, 12.5, 60)]),
        ],
        RESPONSE_SCHEMA,
    )
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    responses.coalesce(1).write.parquet(f"{landing}/part=0")
    response_ingest.ingest_until_caught_up(spark, landing, sheet, instruments, target, ckpt, max_files_per_trigger=1)
    more.coalesce(1).write.parquet(f"{landing}/part=1")
    got = response_ingest.ingest_until_caught_up(spark, landing, sheet, instruments, target, ckpt, max_files_per_trigger=1)
    want = ig.ingest_bars(sheet, instruments, responses.unionByName(more))
    assert same(got, want)
    aaa = {(r["trade_date"], r["close"]) for r in got.where("ticker = 'AAA'").collect()}
    assert aaa == {(dt.date(2024, 5, 2), Decimal("10.5000")), (d2, Decimal("12.5000"))}
    # A landing file delivered again changes nothing.
    responses.coalesce(1).write.parquet(f"{landing}/part=2")
    again = response_ingest.ingest_until_caught_up(spark, landing, sheet, instruments, target, ckpt, max_files_per_trigger=1)
    assert same(again, want)
