"""Screens against plain-Python screening of the feature table on the landed tables."""

import os
from collections import defaultdict

import pytest

from eodlake.operators import clean as cl
from eodlake.operators import features as ft
from eodlake.operators import feed as fd
from eodlake.operators import screener as sc
from eodlake.schema import FEATURE_COLUMNS
from eodlake.sources.landed import read_bar_feed, read_saved_screens

BENCH = "MKT COMPOSITE"
FIVE = ["daily_return_pct", "rsi_14d", "pct_of_52w_high", "vol_20d", "vol_ratio"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    feats = ft.daily_features(cl.clean_bars(fd.fold_feed(read_bar_feed(spark, path))))
    feats = spark.createDataFrame(feats.collect(), feats.schema)
    rows = [r.asDict() for r in feats.collect()]
    screens = read_saved_screens(spark, path)
    return feats, rows, screens, [r.asDict() for r in screens.collect()]


def by_date(rows):
    out = defaultdict(list)
    for r in rows:
        if r["ticker"] != BENCH:
            out[r["trade_date"]].append(r)
    return out


def strength_order(rows):
    return sorted(rows, key=lambda r: (r["relative_strength_20d"] is None, -(r["relative_strength_20d"] or 0), r["ticker"]))


def default_keep(r):
    return all(r[c] is not None for c in FIVE) and r["pct_of_52w_high"] >= 0 and r["vol_ratio"] >= 0


def preset_keep(r):
    return (all(r[c] is not None for c in FIVE) and 0 <= r["rsi_14d"] <= 60 and r["vol_ratio"] >= 1
            and r["pct_of_52w_high"] >= 85 and r["relative_strength_20d"] is not None and r["relative_strength_20d"] > 0)


def ranked(rows):
    return [(r["ticker"], i + 1) for i, r in enumerate(strength_order(rows))]


def test_screens_on_every_date(landed):
    feats, rows, _, _ = landed
    snaps = by_date(rows)
    want = sorted((d, t, k) for d, day in snaps.items() for t, k in ranked([r for r in day if default_keep(r)]))
    got = sorted((r["trade_date"], r["ticker"], r["rank"]) for r in sc.default_screen_all_dates(feats).collect())
    assert got == want
    want_p = sorted((r["trade_date"], r["ticker"]) for day in snaps.values() for r in day if preset_keep(r))
    assert sorted((r["trade_date"], r["ticker"]) for r in sc.sweep_preset_all_dates(feats).collect()) == want_p
    summary = {r["trade_date"]: (r["matches"], r["benchmark_20d_return"]) for r in sc.screen_summary(feats).collect()}
    for d, day in snaps.items():
        bench = next((r["benchmark_20d_return"] for r in day if r["benchmark_20d_return"] is not None), None)
        assert summary[d] == (sum(default_keep(r) for r in day), bench)


def test_latest_date_screens(landed):
    feats, rows, _, _ = landed
    latest = max(r["trade_date"] for r in rows)
    day = by_date(rows).get(latest, [])
    assert [(r["ticker"], r["rank"]) for r in sc.default_screen(feats).orderBy("rank").collect()] == ranked([r for r in day if default_keep(r)])
    assert [(r["ticker"], r["rank"]) for r in sc.sweep_preset(feats).orderBy("rank").collect()] == ranked([r for r in day if preset_keep(r)])
    outs = [r for r in day if r["relative_strength_20d"] is not None and r["relative_strength_20d"] > 0]
    assert [(r["ticker"], r["rank"]) for r in sc.outperformers(feats).orderBy("rank").collect()] == ranked(outs)
    snap = sorted(day, key=lambda r: (r["daily_return_pct"] is not None, -(r["daily_return_pct"] or 0), r["ticker"]))
    got = sc.feature_snapshot(feats).orderBy("rank").collect()
    assert [r["ticker"] for r in got] == [r["ticker"] for r in snap]
    assert got == [] or list(got[0].asDict()) == FEATURE_COLUMNS + ["rank"]


def test_saved_screens(landed):
    feats, rows, screens, saved = landed
    snaps = by_date(rows)
    latest = max(r["trade_date"] for r in rows)
    want = []
    for s in saved:
        d = s["as_of_date"] or latest
        day = snaps.get(d, [])

        def lo_hi(col):
            vals = [float(r[col]) for r in day if r[col] is not None]
            return (min(vals), max(vals)) if vals else (None, None)

        rmin, rmax = lo_hi("daily_return_pct")
        smin, smax = lo_hi("rsi_14d")
        _, vmax = lo_hi("vol_20d")
        b = dict(
            rmin=s["return_min"] if s["return_min"] is not None else rmin,
            rmax=s["return_max"] if s["return_max"] is not None else rmax,
            smin=s["rsi_min"] if s["rsi_min"] is not None else smin,
            smax=s["rsi_max"] if s["rsi_max"] is not None else smax,
            pct=s["min_pct_of_high"] if s["min_pct_of_high"] is not None else 0.0,
            vmax=s["max_volatility"] if s["max_volatility"] is not None else vmax,
            vr=s["min_vol_ratio"] if s["min_vol_ratio"] is not None else 0.0,
        )

        def keep(r):
            if any(r[c] is None for c in FIVE) or None in (b["rmin"], b["rmax"], b["smin"], b["smax"], b["vmax"]):
                return False
            ok = (b["rmin"] <= float(r["daily_return_pct"]) <= b["rmax"] and b["smin"] <= float(r["rsi_14d"]) <= b["smax"]
                  and float(r["pct_of_52w_high"]) >= b["pct"] and float(r["vol_20d"]) <= b["vmax"]
                  and float(r["vol_ratio"]) >= b["vr"])
            if s["outperformers_only"]:
                ok = ok and r["relative_strength_20d"] is not None and r["relative_strength_20d"] > 0
            return ok

        want += [(s["screen_id"], d, t, k) for t, k in ranked([r for r in day if keep(r)])]
    got = [(r["screen_id"], r["trade_date"], r["ticker"], r["rank"]) for r in sc.saved_screen_results(feats, screens).collect()]
    assert sorted(got) == sorted(want)
