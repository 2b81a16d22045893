"""The ingest jobs against a plain-Python restatement of the ingest rules on the landed tables."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from eodlake.operators import ingest as ig
from eodlake.sources.landed import read_candle_responses, read_instruments, read_universe_sheet

BENCH, TOKEN = "MKT COMPOSITE", 4242


def price(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def strip(s):
    return s.strip(" \t\n\x0b\x0c\r\x85\xa0                　")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    sheet = read_universe_sheet(spark, path)
    instruments = read_instruments(spark, path)
    responses = read_candle_responses(spark, path)
    py = dict(
        sheet=[r.asDict() for r in sheet.collect()],
        instruments=[r.asDict() for r in instruments.collect()],
        responses=[r.asDict(recursive=True) for r in responses.collect()],
    )
    return (sheet, instruments, responses), py


def model(py):
    rows = [strip(r["symbol"]) for r in py["sheet"] if r["symbol"] is not None]
    symbols = set(rows)
    token_of = {}
    for i in py["instruments"]:
        for s in symbols:
            if i["instrument"] == "MAIN:" + s:
                token_of[s] = min(token_of.get(s, i["instrument_token"]), i["instrument_token"])
    latest = {}
    for r in py["responses"]:
        if r["candles"]:
            k = (r["instrument_token"], r["requested_date"])
            if k not in latest or (r["fetched_at"], r["request_id"]) > (latest[k]["fetched_at"], latest[k]["request_id"]):
                latest[k] = r
    dates = sorted({r["requested_date"] for r in py["responses"]})
    wanted = dict(token_of)
    wanted[BENCH] = TOKEN
    bars = {}
    for d in dates:
        day = []
        for ticker, tok in wanted.items():
            r = latest.get((tok, d))
            if r:
                c = r["candles"][0]
                day.append((ticker, d, price(c["open"]), price(c["high"]), price(c["low"]), price(c["close"]), c["volume"]))
        if all(b[5] is not None and len(b[0]) <= 20 for b in day):
            bars[d] = day
    report, missing = [], []
    for d in dates:
        got = {s for s in symbols if s in token_of and (token_of[s], d) in latest}
        fetched = sum(1 for s in rows if s in got)
        report.append((d, len(rows), fetched, len(rows) - fetched, (TOKEN, d) in latest))
        for s in symbols - got:
            missing.append((d, s, "unknown_instrument" if s not in token_of else "no_data"))
    return token_of, bars, report, missing, dates


def test_resolution_report_and_missing_symbols(landed):
    frames, py = landed
    token_of, _, report, missing, _ = model(py)
    resolved = {r["symbol"]: r["instrument_token"] for r in ig.resolve_instruments(ig.universe_symbols(frames[0]), frames[1]).collect()}
    assert resolved == token_of
    assert sorted(tuple(r) for r in ig.ingest_report(*frames).collect()) == sorted(report)
    assert sorted(tuple(r) for r in ig.missing_symbols(*frames).collect()) == sorted(missing)


def test_backfill_and_latest_day(landed):
    frames, py = landed
    _, bars, _, _, dates = model(py)
    want = sorted(b for day in bars.values() for b in day)
    assert sorted(tuple(r) for r in ig.ingest_bars(*frames).collect()) == want
    last = dates[-1]
    assert sorted(tuple(r) for r in ig.ingest_day(*frames).collect()) == sorted(bars.get(last, []))


def test_extracted_bars_and_benchmark(landed):
    frames, py = landed
    main = {i["instrument_token"]: i["tradingsymbol"] for i in py["instruments"] if i["exchange"] == "MAIN"}
    want = []
    for r in py["responses"]:
        if r["candles"] and r["instrument_token"] in main:
            c = r["candles"][0]
            want.append((r["request_id"], main[r["instrument_token"]], r["requested_date"], price(c["open"]),
                         price(c["high"]), price(c["low"]), price(c["close"]), c["volume"]))
    assert sorted(tuple(r) for r in ig.extract_bars(frames[2], frames[1]).collect()) == sorted(want)
    _, bars, _, _, _ = model(py)
    bench = sorted(tuple(r) for r in ig.extract_benchmark(frames[2]).collect())
    assert all(b[0] == BENCH for b in bench)
    accepted_bench = {b for day in bars.values() for b in day if b[0] == BENCH}
    assert accepted_bench <= set(bench)
