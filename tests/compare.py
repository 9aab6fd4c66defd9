"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def same_rows(got, want, rel: float = 1e-9, abs_tol: float = 1e-12) -> tuple[bool, str]:
    """True when both row lists hold the same rows (floats within tolerance)."""
    g, w = normalized(got), normalized(want)
    if len(g) != len(w):
        return False, f"row counts differ: got {len(g)}, want {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False, f"row widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"values differ: {a} vs {b}"
            elif x != y:
                return False, f"values differ: {a} vs {b}"
    return True, ""
