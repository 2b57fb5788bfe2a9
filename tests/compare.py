"""Bag comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _canon(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(str(_canon(x)) for x in v)
    return v


def canonical_rows(records, digits: int = 9) -> list[tuple]:
    if isinstance(records, pd.DataFrame):
        records = list(records.itertuples(index=False, name=None))
    rows = [tuple(_canon(v, digits) for v in rec) for rec in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def float_close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def bag_diff(left, right, digits: int = 9) -> str | None:
    """None when two row collections are equal as bags (floats to ``digits`` places)."""
    a = canonical_rows(left, digits)
    b = canonical_rows(right, digits)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(float_close(p, q) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[0][0]} vs {bad[0][1]}"
    return None
