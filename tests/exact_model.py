"""A brute-force model of the price pipeline in exact rational arithmetic.

It restates each definition directly over Python lists, one ticker at a time, so tests can compare
the Spark plans against an implementation that shares none of their code.
"""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

BENCH = "MKT COMPOSITE"


def frac(v):
    return None if v is None else Fraction(v)


def round_half_up(x: Fraction, places: int) -> Decimal:
    scale = 10**places
    n = abs(x) * scale
    k = math.floor(n + Fraction(1, 2))
    k = k if x >= 0 else -k
    return Decimal(k).scaleb(-places).quantize(Decimal(1).scaleb(-places))


def sqrt_half_up(v: Fraction, places: int) -> Decimal:
    """sqrt(v) rounded half up to ``places``, exactly."""
    q = v * 10 ** (2 * places)
    m = math.isqrt(math.floor(4 * q))
    k = (m + 1) // 2
    return Decimal(k).scaleb(-places).quantize(Decimal(1).scaleb(-places))


def fold(feed_rows, max_len=20):
    bad = set()
    for r in feed_rows:
        t = r["ticker"]
        if t is None or r["trade_date"] is None or r["close"] is None or len(t) > max_len:
            bad.add(r["batch_id"])
    best = {}
    for r in feed_rows:
        if r["batch_id"] in bad:
            continue
        k = (r["ticker"], r["trade_date"])
        if k not in best or r["delivered_at"] > best[k]["delivered_at"]:
            best[k] = r
    out = []
    for (t, d), r in best.items():
        out.append(dict(ticker=t, trade_date=d, open=r["open"], high=r["high"], low=r["low"], close=r["close"],
                        volume=r["volume"], ingested_at=r["delivered_at"]))
    return out


def clean(raw_rows, bench=BENCH):
    return [r for r in raw_rows if r["close"] is not None and ((r["volume"] is not None and r["volume"] > 0) or r["ticker"] == bench)]


def features(clean_rows, bench=BENCH):
    """Feature rows keyed by (ticker, trade_date), plus the standalone ATR rows."""
    by_t = defaultdict(list)
    for r in clean_rows:
        by_t[r["ticker"]].append(r)
    out = {}
    r20 = {}
    for t, rows in by_t.items():
        rows.sort(key=lambda r: r["trade_date"])
        closes = [frac(r["close"]) for r in rows]
        rets, trs = [], []
        for i, r in enumerate(rows):
            c = closes[i]
            p = closes[i - 1] if i else None
            ret = round_half_up(100 * (c - p) / p, 4) if p not in (None, 0) else None
            rets.append(ret)
            if i == 0:
                tr = None
            else:
                h, lo = frac(r["high"]), frac(r["low"])
                cands = [x for x in ((h - lo) if h is not None and lo is not None else None,
                                     abs(h - p) if h is not None else None,
                                     abs(lo - p) if lo is not None else None) if x is not None]
                tr = max(cands) if cands else None
            trs.append(tr)

            def window(vals, n):
                return vals[max(0, i - n + 1): i + 1]

            ma20 = round_half_up(sum(window(closes, 20)) / len(window(closes, 20)), 4)
            ma50 = round_half_up(sum(window(closes, 50)) / len(window(closes, 50)), 4)
            vr = [Fraction(x) for x in window(rets, 20) if x is not None]
            if len(vr) >= 2:
                mean = sum(vr) / len(vr)
                var = sum((x - mean) ** 2 for x in vr) / (len(vr) - 1)
                vol = sqrt_half_up(var, 4)
            else:
                vol = None
            g = sum((Fraction(x) for x in window(rets, 14) if x is not None and x > 0), Fraction(0))
            lsum = sum((-Fraction(x) for x in window(rets, 14) if x is not None and x < 0), Fraction(0))
            rsi = Decimal("100.00") if lsum == 0 else round_half_up(100 * g / (g + lsum), 2)
            atr_vals = [x for x in trs[max(1, i - 13): i + 1] if x is not None] if i else []
            atr = round_half_up(sum(atr_vals) / len(atr_vals), 4) if atr_vals else None
            vols = [Fraction(r2["volume"]) for r2 in rows[max(0, i - 19): i + 1] if r2["volume"] is not None]
            avg_vol = round_half_up(sum(vols) / len(vols), 0) if vols else None
            vol_ratio = (round_half_up(Fraction(r["volume"]) / Fraction(avg_vol), 4)
                         if avg_vol not in (None, 0) and r["volume"] is not None else None)
            highs = [frac(r2["high"]) for r2 in rows[max(0, i - 251): i + 1] if r2["high"] is not None]
            high = max(highs) if highs else None
            pct = round_half_up(100 * c / high, 2) if high not in (None, 0) else None
            c20 = closes[i - 20] if i >= 20 else None
            ret20 = float(100 * (c / c20 - 1)) if c20 not in (None, 0) else None
            r20[(t, r["trade_date"])] = ret20
            out[(t, r["trade_date"])] = dict(
                close=r["close"], daily_return_pct=ret, ma_20d=ma20, ma_50d=ma50, vol_20d=vol, rsi_14d=rsi,
                atr_14d=atr, vol_ratio=vol_ratio, high_52w=None if high is None else Decimal(high.numerator) / Decimal(high.denominator),
                pct_of_52w_high=pct, true_range=tr, avg_vol_20d=avg_vol, prev_close=rows[i - 1]["close"] if i else None,
            )
    for (t, d), row in out.items():
        if t == bench:
            row.update(stock_20d_return=None, benchmark_20d_return=None, relative_strength_20d=None)
        else:
            s = r20[(t, d)]
            b = r20.get((bench, d))
            row.update(stock_20d_return=s, benchmark_20d_return=b,
                       relative_strength_20d=None if s is None or b is None else s - b)
    return out
