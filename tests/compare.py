"""Row comparison of Spark results with DuckDB results (multiset or ordered)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.4e}" if v else "0"))
        else:
            key.append((2, repr(v)))
    return key


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(actual, expected, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists; empty when they match."""
    got = [tuple(_norm(v) for v in r) for r in actual]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    problems = []
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w)):
            problems.append(f"row {i}: {g} != {w}")
            if len(problems) >= limit:
                break
    return problems
