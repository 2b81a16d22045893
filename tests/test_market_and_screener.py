import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eodlake.operators import market as mk
from eodlake.operators import screener as sc
from eodlake.schema import FEATURE_COLUMNS, LEVEL, PERCENT2, RETURN
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

D = dt.date(2024, 3, 1)
RETURNS_SCHEMA = StructType(
    [StructField("ticker", StringType()), StructField("trade_date", DateType()), StructField("daily_return_pct", RETURN)]
)


def returns_frame(spark, values, date=D):
    return spark.createDataFrame([(t, date, None if v is None else Decimal(str(v))) for t, v in values], RETURNS_SCHEMA)


# Invented returns on one date, the benchmark (INDEX) counted as a stock; H has no return.
DAY = [("A", 7), ("B", 7), ("C", 1), ("D", 0.25), ("INDEX", 0.5), ("E", 0), ("F", -1), ("G", -6), ("H", None)]


def test_breadth_pulse_and_long_form(spark):
    r = returns_frame(spark, DAY)
    b = mk.market_breadth(r).collect()[0]
    assert (b["total"], b["gainers"], b["losers"], b["flat"]) == (8, 5, 2, 1)
    p = mk.market_pulse(r).collect()[0]
    assert (p["gainers_pct"], p["losers_pct"]) == (62, 25)
    assert (p["best_ticker"], p["best_return"], p["worst_ticker"], p["worst_return"]) == ("A", Decimal("7.00"), "G", Decimal("-6.00"))
    long = {x["category"]: (x["count"], x["label"]) for x in mk.breadth_long(mk.market_breadth(r)).collect()}
    assert long == {"Gainers": (5, "▲ 5"), "Losers": (2, "▼ 2"), "Flat": (1, "— 1")}


def test_movers_heatmap_snapshot_and_direction(spark):
    r = returns_frame(spark, DAY)
    gainers = [x["ticker"] for x in mk.top_gainers(r).orderBy("rank").collect()]
    losers = [x["ticker"] for x in mk.top_losers(r).orderBy("rank").collect()]
    assert gainers == ["A", "B", "C", "INDEX", "D", "E", "F", "G"]
    assert losers == ["G", "F", "E", "D", "INDEX", "C", "A", "B"]
    cells = {x["ticker"]: x for x in mk.return_heatmap(r).collect()}
    assert len(cells) == 7 and cells["G"]["abs_return"] == 6 and cells["G"]["color_value"] == -5
    snap = mk.returns_snapshot(r).orderBy("rank").collect()
    assert [x["ticker"] for x in snap][:2] == ["A", "B"] and snap[-1]["ticker"] == "G"
    colours = {x["ticker"]: x["direction"] for x in mk.return_direction(r).collect()}
    assert colours["E"] == "green" and colours["F"] == "red" and colours["H"] == "red"


def test_top_k_keeps_k_per_date(spark):
    rows = [(f"T{i:02d}", i - 7) for i in range(15)]
    r = returns_frame(spark, rows).unionByName(returns_frame(spark, rows[:3], D + dt.timedelta(days=1)))
    top = mk.top_gainers(r, 10).collect()
    per_date = {}
    for x in top:
        per_date.setdefault(x["trade_date"], []).append(x["rank"])
    assert sorted(per_date[D]) == list(range(1, 11)) and sorted(per_date[D + dt.timedelta(days=1)]) == [1, 2, 3]


FEATURES_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("close", LEVEL),
        StructField("daily_return_pct", RETURN),
        StructField("ma_20d", LEVEL),
        StructField("ma_50d", LEVEL),
        StructField("vol_20d", LEVEL),
        StructField("rsi_14d", PERCENT2),
        StructField("atr_14d", LEVEL),
        StructField("vol_ratio", LEVEL),
        StructField("high_52w", LEVEL),
        StructField("pct_of_52w_high", PERCENT2),
        StructField("stock_20d_return", DoubleType()),
        StructField("benchmark_20d_return", DoubleType()),
        StructField("relative_strength_20d", DoubleType()),
    ]
)

# Invented snapshot rows: ticker, rsi, pct_of_high, vol_20d, vol_ratio, relative strength; every
# return is 1.
SCREEN_ROWS = [
    ("EDGE", 60, 85, 2, 1, 0.001),
    ("HOT", 60.01, 90, 2, 2, 5),
    ("THIN", 50, 90, 2, 0.9999, 4),
    ("FAR", 50, 84.99, 2, 2, 3),
    ("PAR", 50, 90, 2, 2, 0),
    ("NORS", 50, 90, 2, 2, None),
    ("NEW", 50, 90, None, 2, 6),
    ("INDEX", 50, 90, 2, 2, 7),
]


def features_frame(spark, rows=SCREEN_ROWS, date=D):
    def d(v):
        return None if v is None else Decimal(str(v))

    data = [
        (t, date, Decimal("10"), Decimal("1"), None, None, d(vol), d(rsi), None, d(vr), None, d(pct), None, 2.0, None if rs is None else float(rs))
        for t, rsi, pct, vol, vr, rs in rows
    ]
    return spark.createDataFrame(data, FEATURES_SCHEMA)


def test_default_screen_and_preset(spark):
    f = features_frame(spark)
    default = [x["ticker"] for x in sc.default_screen(f, benchmark="INDEX").orderBy("rank").collect()]
    assert default == ["HOT", "THIN", "FAR", "EDGE", "PAR", "NORS"]
    preset = [x["ticker"] for x in sc.sweep_preset(f, benchmark="INDEX").collect()]
    assert preset == ["EDGE"]
    outs = [x["ticker"] for x in sc.outperformers(f, benchmark="INDEX").orderBy("rank").collect()]
    assert outs == ["NEW", "HOT", "THIN", "FAR", "EDGE"]
    summary = sc.screen_summary(f, benchmark="INDEX").collect()[0]
    assert summary["matches"] == 6 and summary["benchmark_20d_return"] == 2.0


def test_screens_over_all_dates_use_each_dates_own_bounds(spark):
    f = features_frame(spark).unionByName(features_frame(spark, SCREEN_ROWS[:3], D + dt.timedelta(days=1)))
    all_dates = sc.default_screen_all_dates(f, benchmark="INDEX").collect()
    by_date = {}
    for x in all_dates:
        by_date.setdefault(x["trade_date"], []).append((x["rank"], x["ticker"]))
    assert [t for _, t in sorted(by_date[D])] == ["HOT", "THIN", "FAR", "EDGE", "PAR", "NORS"]
    assert [t for _, t in sorted(by_date[D + dt.timedelta(days=1)])] == ["HOT", "THIN", "EDGE"]
    single = sc.default_screen(f, D, benchmark="INDEX").drop("rank")
    from_all = sc.default_screen_all_dates(f, benchmark="INDEX").where(F.col("trade_date") == D).drop("rank")
    assert single.exceptAll(from_all).count() == 0 and from_all.exceptAll(single).count() == 0
    bounds = {x["trade_date"]: x for x in sc.screen_bounds(f, benchmark="INDEX").collect()}
    assert bounds[D]["rsi_max"] == Decimal("60.01") and bounds[D]["vol_ratio_cap"] == 5


def test_feature_snapshot_orders_nulls_first(spark):
    rows = [("X", 50, 90, 2, 1, 1), ("Y", 50, 90, 2, 1, 1)]
    f = features_frame(spark, rows).withColumn(
        "daily_return_pct", F.when(F.col("ticker") == "Y", F.lit(None)).otherwise(F.col("daily_return_pct"))
    )
    snap = sc.feature_snapshot(f, benchmark="INDEX").orderBy("rank").collect()
    assert [x["ticker"] for x in snap] == ["Y", "X"]
    assert snap[0].asDict().keys() == set(FEATURE_COLUMNS + ["rank"]) or list(snap[0].asDict()) == FEATURE_COLUMNS + ["rank"]


def test_saved_screens_take_defaults_and_reject_inverted_bounds(spark):
    f = features_frame(spark)
    screens = spark.createDataFrame(
        [
            (1, "u1", dt.datetime(2024, 1, 1), None, None, None, None, None, None, None, None, False),
            (2, "u2", dt.datetime(2024, 1, 1), D, None, None, 0.0, 60.0, 85.0, None, 1.0, True),
            (3, "u3", dt.datetime(2024, 1, 1), D, 5.0, 1.0, None, None, None, None, None, False),
            (4, "u4", dt.datetime(2024, 1, 1), dt.date(2020, 1, 1), None, None, None, None, None, None, None, False),
        ],
        "screen_id bigint, owner string, created_at timestamp, as_of_date date, return_min double, return_max double, "
        "rsi_min double, rsi_max double, min_pct_of_high double, max_volatility double, min_vol_ratio double, "
        "outperformers_only boolean",
    )
    got = {}
    for x in sc.saved_screen_results(f, screens, benchmark="INDEX").collect():
        got.setdefault(x["screen_id"], []).append((x["rank"], x["ticker"]))
    assert [t for _, t in sorted(got[1])] == ["HOT", "THIN", "FAR", "EDGE", "PAR", "NORS"]
    assert [t for _, t in sorted(got[2])] == ["EDGE"]
    assert 3 not in got and 4 not in got


def test_screen_report_rounds_after_ranking_and_labels(spark):
    f = features_frame(spark)
    report = sc.screen_report(sc.default_screen(f, benchmark="INDEX")).orderBy("rank").collect()
    assert list(report[0].asDict())[:3] == ["Ticker", "Date", "Close"] and "Relative Strength 20D" in report[0]
    edge = [r for r in report if r["Ticker"] == "EDGE"][0]
    assert edge["Relative Strength 20D"] == Decimal("0.00") and edge["rank"] == 4


def test_csv_export_round_trip_and_empty_screen(spark, scratch):
    import csv

    from eodlake.sources.csv_export import export_screen_csv, read_screen_csv

    f = features_frame(spark)
    path = export_screen_csv(spark, sc.default_screen(f, benchmark="INDEX"), D, scratch)
    assert path.endswith(f"screener_{D.isoformat()}.csv")
    with open(path) as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == FEATURE_COLUMNS
    assert [line[0] for line in lines[1:]] == ["HOT", "THIN", "FAR", "EDGE", "PAR", "NORS"]
    back = read_screen_csv(spark, path).collect()
    assert [r["ticker"] for r in back] == ["HOT", "THIN", "FAR", "EDGE", "PAR", "NORS"]
    assert back[3]["relative_strength_20d"] == Decimal("0.00") and back[0]["rsi_14d"] == Decimal("60.01")
    empty = export_screen_csv(spark, sc.sweep_preset(f.where("ticker = 'HOT'"), benchmark="INDEX"), D, f"{scratch}/e")
    with open(empty) as fh:
        assert fh.read().strip().split(",") == FEATURE_COLUMNS


def test_trading_day_check(spark):
    r = returns_frame(spark, DAY)
    assert mk.is_trading_day(r, D).first()["is_trading_day"] is True
    assert mk.is_trading_day(r, "2024-03-02").first()["is_trading_day"] is False
