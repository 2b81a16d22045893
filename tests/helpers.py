"""Builders for small test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from eodlake.schema import FEED_SCHEMA, RAW_SCHEMA

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def dec(v):
    return None if v in (None, "") else Decimal(str(v))


def day(s):
    return dt.date.fromisoformat(s)


def raw_frame(spark, rows):
    """rows: (ticker, date, open, high, low, close, volume) with strings or numbers; '' is null."""
    data = [
        (t, day(d), dec(o), dec(h), dec(lo), dec(c), None if v in (None, "") else int(v), T0)
        for t, d, o, h, lo, c, v in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def feed_frame(spark, rows):
    """rows: (ticker, date, open, high, low, close, volume, delivered_at, batch_id, source)."""
    data = [
        (t, None if d is None else day(d), dec(o), dec(h), dec(lo), dec(c), v, at, b, s)
        for t, d, o, h, lo, c, v, at, b, s in rows
    ]
    return spark.createDataFrame(data, FEED_SCHEMA)


def by_key(rows, key=("ticker", "trade_date")):
    return {tuple(r[k] for k in key): r.asDict() for r in rows}
