import math
import os

import pytest

from eodlake.operators import clean as cl
from eodlake.operators import feed as fd
from eodlake.operators import features as ft
from eodlake.schema import FEATURE_VALUE_COLUMNS
from eodlake.sources.landed import read_bar_feed
from tests import exact_model as em

DOUBLES = {"stock_20d_return", "benchmark_20d_return", "relative_strength_20d"}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def landed(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    feed = read_bar_feed(spark, path)
    return feed, [r.asDict() for r in feed.collect()]


def test_fold_matches_model(landed):
    feed, rows = landed
    want = {(r["ticker"], r["trade_date"]): r for r in em.fold(rows)}
    got = {(r["ticker"], r["trade_date"]): r.asDict() for r in fd.fold_feed(feed).collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        assert r == want[k], k


def test_features_match_model(landed):
    feed, rows = landed
    model = em.features(em.clean(em.fold(rows)))
    got = ft.daily_features(cl.clean_bars(fd.fold_feed(feed))).collect()
    assert len(got) == len(model)
    mismatches = []
    for r in got:
        want = model[(r["ticker"], r["trade_date"])]
        for c in FEATURE_VALUE_COLUMNS:
            if not _same(r[c], want[c]):
                mismatches.append((r["ticker"], r["trade_date"], c, r[c], want[c]))
    assert not mismatches, mismatches[:10]


def test_rejected_rows_match_model(landed):
    feed, rows = landed
    sizes = {}
    for r in rows:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    want = []
    for r in rows:
        t = r["ticker"]
        reason = ("null_ticker" if t is None else "null_trade_date" if r["trade_date"] is None
                  else "null_close" if r["close"] is None else "ticker_too_long" if len(t) > 20 else None)
        if reason:
            want.append((r["batch_id"], t, r["trade_date"], r["delivered_at"], reason, sizes[r["batch_id"]]))
    got = [tuple(r) for r in fd.rejected_rows(feed).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
