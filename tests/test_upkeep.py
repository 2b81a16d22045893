"""Stored layers after corrections, stops and failed checks, on small invented feeds."""

import datetime as dt
from pathlib import Path

import pytest

from eodlake.operators import clean as cl
from eodlake.operators import features as ft
from eodlake.operators import feed as fd
from eodlake.schema import FEATURE_COLUMNS
from eodlake.sources.csv_export import export_screen_csv, read_screen_csv
from eodlake.sources.landed import stream_path
from tests.helpers import feed_frame

T0 = dt.datetime(2024, 1, 1, 18, 0, tzinfo=dt.timezone.utc)


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def night(i, close=None):
    """One night's batch of an index and two stocks."""
    day, at = (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), T0 + dt.timedelta(days=i)
    return [
        ("IDX", day, 100 + i, 200, 50, close or 100 + i, 0, at, i, "daily"),
        ("S1", day, 50 + i, 100, 40, 51 + i, 10 + i, at, i, "daily"),
        ("S2", day, 70 + i, 140, 60, 69 + 2 * i, 20, at, i, "daily"),
    ]


def features_of(spark, rows):
    return ft.daily_features(cl.clean_bars(fd.fold_feed(feed_frame(spark, rows)), "IDX"), "IDX")


def with_correction():
    """Forty nights, then a night that also corrects the index ten bars back."""
    first = [r for i in range(40) for r in night(i)]
    at = T0 + dt.timedelta(days=40)
    fixed = [(*night(30, close=170)[0][:7], at, 40, "correction")]
    return first, night(40) + fixed


class Stopped(Exception):
    pass


def stopping(write, where):
    """Stands in for a run that ends after Spark has removed the old files of a partition and before the new ones are in."""

    def run(df, path, *rest):
        part = next(p for p in sorted(Path(path).rglob("*")) if p.is_dir() and where in p.name)
        for file in [f for f in part.rglob("*") if f.is_file()]:
            file.unlink()
        raise Stopped

    return run


def test_exported_tickers_are_exact_and_in_rank_order(spark, scratch):
    names = ["AB ", " CD", 'E"F', "G,H"]
    rows = features_of(spark, night(0)).where("ticker = 'S1'").drop("ticker").crossJoin(
        spark.createDataFrame([(n, 4 - i) for i, n in enumerate(names)], "ticker string, rank int")
    )
    path = export_screen_csv(spark, rows.select(*FEATURE_COLUMNS, "rank"), dt.date(2024, 1, 1), scratch)
    assert [r["ticker"] for r in read_screen_csv(spark, path).collect()] == names[::-1]


def test_a_stream_reads_a_table_that_is_a_file_or_a_folder(spark, scratch):
    feed = feed_frame(spark, night(0) + night(1))
    feed.repartition(3).write.parquet(f"{scratch}/folder/bar_feed.parquet")
    feed.coalesce(1).write.parquet(f"{scratch}/parts")
    part = next(Path(f"{scratch}/parts").glob("part-*"))
    single = part.parent.parent / "file"
    single.mkdir()
    (single / "bar_feed.parquet").write_bytes(part.read_bytes())
    for kind in ("folder", "file"):
        stream = spark.readStream.schema(feed.schema).parquet(stream_path(f"{scratch}/{kind}", "bar_feed"))
        query = stream.writeStream.format("memory").queryName(f"seen_{kind}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"seen_{kind}").count() == 6
