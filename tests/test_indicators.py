import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eodlake.operators import features as ft
from eodlake.operators import indicators as ind
from eodlake.schema import FEATURE_COLUMNS
from tests.helpers import by_key, raw_frame

# Invented bars exercising warm-up, a dropped zero-volume day, null prices, rounding ties and zero
# denominators; the benchmark is named INDEX here.
WARMUP_BARS = [
    ("AAA", "2024-01-01", 100, 102, 99, 100, 1000),
    ("AAA", "2024-01-02", 104, 111, 103, 110, 2001),
    ("AAA", "2024-01-03", 110, 110, 110, 110, 0),
    ("AAA", "2024-01-04", 105, 106, 98, 99, 1500),
    ("AAA", "2024-01-05", 99, "", 97, 99, 500),
    ("AAA", "2024-01-08", "", "", "", "103.95", 3000),
    ("NEG", "2024-01-01", 200, 200, 199, 200, 10),
    ("NEG", "2024-01-02", 200, 200, 199, "199.9999", 10),
    ("TIE", "2024-01-01", 160, 161, 159, 160, 10),
    ("TIE", "2024-01-02", 160, 161, 159, "160.0001", 11),
    ("ZER", "2024-01-01", 0, 0, 0, 0, 10),
    ("ZER", "2024-01-02", 5, 5, 5, 5, 10),
]

# ticker, date, daily_return_pct, ma_20d, vol_20d, rsi_14d, true_range, atr_14d, avg_vol_20d,
# vol_ratio, high_52w, pct_of_52w_high
WARMUP_EXPECTED = """\
AAA,2024-01-01,,100,,100,,,1000,1,102,98.04
AAA,2024-01-02,10,105,,100,11,11,1501,1.3331,111,99.10
AAA,2024-01-04,-10,103,14.1421,50,12,11.5,1500,1,111,89.19
AAA,2024-01-05,0,102,10,50,2,8.3333,1250,0.4,111,89.19
AAA,2024-01-08,5,102.39,8.5391,60,,8.3333,1600,1.875,111,93.65
NEG,2024-01-01,,200,,100,,,10,1,200,100
NEG,2024-01-02,-0.0001,200,,0,1,1,10,1,200,100
TIE,2024-01-01,,160,,100,,,10,1,161,99.38
TIE,2024-01-02,0.0001,160.0001,,100,2,2,11,1,161,99.38
ZER,2024-01-01,,0,,100,,,10,1,0,
ZER,2024-01-02,,2.5,,100,5,5,10,1,5,100"""

COLS = ["daily_return_pct", "ma_20d", "vol_20d", "rsi_14d", "true_range", "atr_14d", "avg_vol_20d",
        "vol_ratio", "high_52w", "pct_of_52w_high"]


def test_warmup_nulls_and_rounding_ties(spark):
    clean = raw_frame(spark, [b for b in WARMUP_BARS if b[6] != 0])
    panel = by_key(ft.feature_panel(clean, "INDEX").collect())
    assert len(panel) == 11
    for line in WARMUP_EXPECTED.splitlines():
        t, d, *vals = line.split(",")
        row = panel[(t, dt.date.fromisoformat(d))]
        for col, want in zip(COLS, vals):
            got = row[col]
            assert (got is None) == (want == ""), (t, d, col, got, want)
            if want != "":
                assert Decimal(got) == Decimal(want), (t, d, col, got, want)
        assert row["ma_50d"] == row["ma_20d"]
        assert row["stock_20d_return"] is None


def test_atr_mart_drops_first_bars(spark):
    clean = raw_frame(spark, [b for b in WARMUP_BARS if b[6] != 0])
    rows = ind.atr_14d(clean).collect()
    assert len(rows) == 7
    feats = by_key(ft.daily_features(clean, "INDEX").collect())
    for r in rows:
        assert feats[(r["ticker"], r["trade_date"])]["atr_14d"] == r["atr_14d"]


def ramp_bars():
    rows = []
    for i in range(1, 261):
        d = (dt.date(2024, 1, 1) + dt.timedelta(days=i - 1)).isoformat()
        rows.append(("RMP", d, 99 + i, 1000 if i == 1 else 100 + i, 98 + i, 99 + i, 100 * i))
        if i != 22:
            rows.append(("INDEX", d, 999 + i, 999 + i, 999 + i, 999 + i, 0))
    return rows


# i, ma_20d, ma_50d, vol_20d, vol_ratio, high_52w, pct_of_52w_high, stock, benchmark, relative
RAMP_EXPECTED = """\
20,109.5,109.5,0.0476,1.9048,1000,11.90,,,
21,110.5,110,0.0496,1.8261,1000,12.00,20,2,18
22,111.5,110.5,0.0487,1.76,1000,12.10,19.801980,,
23,112.5,111,0.0479,1.7037,1000,12.20,19.607843,2.097902,17.509941
50,139.5,124.5,0.0310,1.2346,1000,14.90,15.503876,1.943635,13.560241
51,140.5,125.5,0.0305,1.2289,1000,15.00,15.384615,1.941748,13.442868
252,341.5,326.5,0.0051,1.0392,1000,35.10,6.042296,1.624695,4.417601
253,342.5,327.5,0.0051,1.0390,353,99.72,6.024096,1.623377,4.400720"""


def test_frame_edges_and_benchmark_gap(spark):
    clean = raw_frame(spark, ramp_bars())
    feats = by_key(ft.daily_features(clean, "INDEX").collect())
    for line in RAMP_EXPECTED.splitlines():
        i, *vals = line.split(",")
        row = feats[("RMP", dt.date(2024, 1, 1) + dt.timedelta(days=int(i) - 1))]
        for col, want in zip(["ma_20d", "ma_50d", "vol_20d", "vol_ratio", "high_52w", "pct_of_52w_high"], vals[:6]):
            assert Decimal(row[col]) == Decimal(want), (i, col, row[col], want)
        for col, want in zip(["stock_20d_return", "benchmark_20d_return", "relative_strength_20d"], vals[6:]):
            if want == "":
                assert row[col] is None, (i, col)
            else:
                assert round(row[col], 6) == pytest.approx(float(want), abs=1e-6), (i, col)
    index_rows = [r for (t, _), r in feats.items() if t == "INDEX"]
    assert all(r["vol_ratio"] is None and r["relative_strength_20d"] is None for r in index_rows)


def test_fused_table_equals_joined_marts(spark):
    clean = raw_frame(spark, ramp_bars() + [b for b in WARMUP_BARS if b[6] != 0])
    fused = ft.daily_features(clean, "INDEX")
    key = ["ticker", "trade_date"]
    joined = (
        clean.select("ticker", "trade_date", "close")
        .join(ind.daily_returns(clean).select(*key, "daily_return_pct"), key, "left")
        .join(ind.moving_averages(clean).select(*key, "ma_20d", "ma_50d"), key, "left")
        .join(ind.volatility_20d(clean).select(*key, "vol_20d"), key, "left")
        .join(ind.rsi_14d(clean), key, "left")
        .join(ind.atr_14d(clean).select(*key, "atr_14d"), key, "left")
        .join(ind.volume_ratios(clean).select(*key, "vol_ratio", "high_52w", "pct_of_52w_high"), key, "left")
        .join(ft.relative_strength(clean, "INDEX"), key, "left")
        .select(FEATURE_COLUMNS)
    )
    assert fused.exceptAll(joined).count() == 0
    assert joined.exceptAll(fused).count() == 0


def test_appending_a_later_bar_changes_no_earlier_row(spark):
    bars = ramp_bars()
    before = ft.daily_features(raw_frame(spark, bars), "INDEX")
    after = ft.daily_features(raw_frame(spark, bars + [("RMP", "2025-01-01", 1, 2, 1, 2, 5)]), "INDEX")
    assert before.exceptAll(after).count() == 0
    assert after.count() == before.count() + 1


def test_input_order_does_not_matter(spark):
    bars = ramp_bars()
    a = ft.daily_features(raw_frame(spark, bars), "INDEX")
    b = ft.daily_features(raw_frame(spark, list(reversed(bars))).repartition(7), "INDEX")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rsi_bounds_and_plan_has_no_python_udf(spark):
    clean = raw_frame(spark, ramp_bars() + [b for b in WARMUP_BARS if b[6] != 0])
    feats = ft.daily_features(clean, "INDEX")
    bad = feats.where(F.col("rsi_14d").isNull() | (F.col("rsi_14d") < 0) | (F.col("rsi_14d") > 100)).count()
    assert bad == 0
    plan = feats._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan
