"""Order-free comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df_or_rows, columns=None, digits: int = 9):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = []
    for r in rows:
        vals = [r[c] for c in columns] if columns else list(r)
        out.append(tuple(_norm(v, digits) for v in vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(actual, expected, columns=None, digits: int = 9):
    a = rows_of(actual, columns, digits)
    e = rows_of(expected, columns, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
