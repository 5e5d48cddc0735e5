"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (4, "nan")
        return (1, float(f"{v:.6g}"))
    if v is None:
        return (0, 0)
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual, expected) -> tuple[bool, str]:
    """Compare two lists of row tuples as multisets; floats compare with a small tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=lambda r: tuple(_key(x) for x in r))
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: tuple(_key(x) for x in r))
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference: {x} vs {y}"
    return True, ""
