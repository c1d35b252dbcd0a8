"""Row-multiset comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.6g}"))
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (2, float(f"{v:.6g}")) if abs(v) < 2**53 else (4, v)
    if isinstance(v, dt.datetime):
        return (5, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (6, v.isoformat())
    return (7, str(v))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def assert_same_rows(actual_rows, expected_rows, label: str = "") -> None:
    a, e = _ordered(actual_rows), _ordered(expected_rows)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e)
             if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    assert not diffs, f"{label}: {len(diffs)} rows differ, first {diffs[:3]}"
