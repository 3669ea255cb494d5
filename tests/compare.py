"""Row-set comparison of a Spark result with expected rows, tolerant of float noise."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    """Rows sort by rounded floats, so that noise doesn't change their order."""
    return tuple((x is None, str(type(x)), 0 if x is None else round(x, 6) if isinstance(x, float) else x) for x in row)


def same_rows(got, want, tol=1e-6):
    """Return a list of differences between two row lists (order ignored)."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    diffs = []
    if len(g) != len(w):
        diffs.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(y)):
                    diffs.append((a, b))
                    break
            elif x != y:
                diffs.append((a, b))
                break
        if len(diffs) > 5:
            break
    return diffs
