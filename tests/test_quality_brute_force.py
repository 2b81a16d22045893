"""The quality jobs against plain-Python counts over the landed tables."""

import os

import pytest

from eodlake.plans import jobs
from eodlake.sources.landed import read_bar_feed
from tests import exact_model as em


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    rows = [r.asDict() for r in read_bar_feed(spark, path).collect()]
    return path, em.clean(em.fold(rows)), rows


def test_gate_counts(spark, landed):
    path, clean, _ = landed
    gate = {r["check_name"]: (r["violations"], r["passed"]) for r in jobs.quality_gate(spark, path).collect()}
    assert len(gate) == 27
    for col in ["ticker", "trade_date", "open", "high", "low", "close", "volume"]:
        n = sum(r[col] is None for r in clean)
        assert gate[f"not_null_clean_bars_{col}"] == (n, n == 0), col
    others = {k: v for k, v in gate.items() if k.startswith("not_null_") and "clean_bars" not in k}
    assert len(others) == 18 and all(v == (0, True) for v in others.values())

    def bad(r):
        checks = [r["close"] is not None and r["close"] <= 0, r["open"] is not None and r["open"] <= 0,
                  r["high"] is not None and r["high"] <= 0, r["low"] is not None and r["low"] <= 0,
                  r["volume"] is not None and r["volume"] < 0,
                  r["high"] is not None and r["low"] is not None and r["high"] < r["low"]]
        return r["ticker"] != em.BENCH and any(checks)

    n_bad = sum(bad(r) for r in clean)
    assert gate["invalid_ohlcv_values"] == (n_bad, n_bad == 0)
    assert gate["no_duplicate_ticker_trade_date"] == (0, True)
    assert jobs.check_ohlcv(spark, path).count() == n_bad


def test_repeated_deliveries(spark, landed):
    path, _, rows = landed
    counts = {}
    for r in rows:
        if r["trade_date"] is not None and r["close"] is not None and (
            (r["volume"] is not None and r["volume"] > 0) or r["ticker"] == em.BENCH
        ):
            k = (r["ticker"], r["trade_date"])
            counts[k] = counts.get(k, 0) + 1
    want = sorted((t, d, n) for (t, d), n in counts.items() if n > 1)
    assert sorted(tuple(r) for r in jobs.check_duplicates(spark, path).collect()) == want
