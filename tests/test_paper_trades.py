"""Paper trades against a plain walk over each ticker's bars."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from eodlake.operators import paper_trades as pt
from eodlake.plans import jobs
from eodlake.schema import RAW_COLUMNS
from tests.helpers import day, dec, raw_frame


def rounded(x):
    return x.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def follow(signal, bars):
    """(entry_ref, sl, tp, entry_date, exit_date, exit_price, r_multiple) of one signal over its ticker's tradable bars."""
    before = [b for b in bars if b["trade_date"] < signal["trade_date"]]
    after = [b for b in bars if b["trade_date"] > signal["trade_date"]]
    entry = before[-1]["low"] if before else None
    if entry is None or signal["atr_14d"] is None:
        return (entry,) + (None,) * 6
    stop, target = (rounded(entry + sign * Decimal("1.75") * signal["atr_14d"]) for sign in (-1, 1))
    if not after or after[0]["low"] is None or after[0]["low"] > entry:
        return entry, stop, target, None, None, None, None
    for bar in after[1:]:
        at_open = [bar["open"]] if bar["open"] is not None else []
        if bar["low"] is not None and bar["low"] <= stop:
            price = min([stop, *at_open])
        elif bar["high"] is not None and bar["high"] >= target:
            price = max([target, *at_open])
        else:
            continue
        result = rounded((price - entry) / (entry - stop)) if entry != stop else None
        return entry, stop, target, after[0]["trade_date"], bar["trade_date"], price, result
    return entry, stop, target, after[0]["trade_date"], None, None, None


def expected(matches, clean, symbols):
    series = {}
    for b in sorted(clean, key=lambda b: b["trade_date"]):
        prices = [b[c] for c in ("open", "high", "low", "close")]
        crossed = None not in (b["high"], b["low"]) and b["high"] < b["low"]
        if not crossed and all(p is None or p > 0 for p in prices):
            series.setdefault(b["ticker"], []).append(b)
    rows = {}
    for m in matches:
        rows[m["ticker"], m["trade_date"]] = (m["rsi_14d"], m["atr_14d"], m["ticker"] in symbols, *follow(m, series.get(m["ticker"], [])))
    totals = {}
    for exit_date in {r[7] for r in rows.values()} - {None}:
        results = [r[9] for r in rows.values() if r[7] and r[7] <= exit_date and r[9] is not None]
        totals[exit_date] = sum(results) if results else None
    return {key: (*r, totals.get(r[7])) for key, r in rows.items()}


def found(trades):
    return {(r["ticker"], r["trade_date"]): tuple(r)[2:] for r in trades.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_signal_log_equals_a_walk_over_the_bars(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    log = jobs.paper_trades(spark, source)
    assert [f"{n} {t}" for n, t in log.dtypes[5:]] == [
        "entry_ref decimal(12,4)", "sl decimal(18,4)", "tp decimal(18,4)", "entry_date date", "exit_date date",
        "exit_price decimal(18,4)", "r_multiple decimal(18,4)", "total_r decimal(28,4)",
    ]
    symbols = {r["symbol"] for r in jobs.load_universe(spark, source).collect()}
    want = expected(jobs.sweep_preset_all_dates(spark, source).collect(), jobs.clean_bars(spark, source).collect(), symbols)
    assert len([r for r in want.values() if r[9] is not None]) > 20
    assert found(log) == want


def test_gaps_long_waits_and_unusable_bars(spark):
    # Invented bars: (open, high, low) by day; a signal on the second day of each ticker.
    flat = [(10, 11, 10)] * 40
    series = {
        "GAP": [(10, 11, 10), (10, 11, 10), (10, 11, 9), (5, 6, 4)],
        "BOTH": [(10, 11, 10), (10, 11, 10), (10, 11, 10), (10, 20, 1)],
        "UNOPENED": [(10, 11, 10), (10, 11, 10), (10, 11, 10), ("", 20, 10)],
        "WAITS": [*flat, *flat, *flat, (14, 15, 13)],
        "MISSED": [(10, 11, 10), (10, 11, 10), (12, 13, 11), (1, 2, 1)],
        "LAST": [(10, 11, 10), (10, 11, 10)],
        "FIRST": [("", "", ""), (10, 11, 10), (10, 11, 10)],
        # The high of the third bar is below its low, so the fourth is the entry.
        "FAULTY": [(10, 11, 10), (10, 11, 10), (10, 1, 2), (10, 11, 10), (10, 14, 10)],
    }
    days = [f"2024-{1 + n // 28:02d}-{1 + n % 28:02d}" for n in range(140)]
    rows = [(t, days[n], o, h, lo, 10, 5) for t, bars in series.items() for n, (o, h, lo) in enumerate(bars)]
    clean = raw_frame(spark, rows).select(RAW_COLUMNS)
    signals = [(t, day(days[1]), dec("40.00"), dec(0 if t == "BOTH" else 2)) for t in series]
    matches = spark.createDataFrame(signals, "ticker string, trade_date date, rsi_14d decimal(18,2), atr_14d decimal(18,4)")
    symbols = spark.createDataFrame([("GAP",), ("",)], "symbol string")
    got = found(pt.paper_trades(matches, clean, symbols))
    assert got == expected(matches.collect(), clean.collect(), {"GAP", ""})
    column = {c: i for i, c in enumerate(pt.TRADE_COLUMNS[2:])}
    value = lambda t, c: got[t, day(days[1])][column[c]]
    assert value("GAP", "exit_price") == 5 and value("GAP", "r_multiple") == dec("-1.4286")
    assert value("BOTH", "exit_price") == 10 and value("BOTH", "r_multiple") is None
    assert value("UNOPENED", "exit_price") == dec("13.5")
    assert value("WAITS", "exit_date") == day(days[120]) and value("WAITS", "exit_price") == 14
    assert value("MISSED", "entry_date") is None and value("LAST", "entry_date") is None
    assert value("FIRST", "sl") is None
    assert value("FAULTY", "entry_date") == day(days[3])


def test_no_signals_give_an_empty_log(spark):
    clean = raw_frame(spark, [("A", "2024-01-01", 1, 1, 1, 1, 1)])
    matches = spark.createDataFrame([], "ticker string, trade_date date, rsi_14d decimal(18,2), atr_14d decimal(18,4)")
    log = pt.paper_trades(matches, clean, spark.createDataFrame([], "symbol string"))
    assert log.columns == pt.TRADE_COLUMNS and log.count() == 0
