"""Comparing Spark results with reference results row by row."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, ref_rows, columns, key=None, rel=1e-9, abs_=1e-9):
    """Same rows (as multisets), floats within tolerance. ``key`` names the
    columns to align on; by default all non-float columns are used."""
    a = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    b = [tuple(_norm(r[i]) for i in range(len(columns))) for r in ref_rows]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    idx = [columns.index(c) for c in key] if key else None
    order = (lambda r: _sort_key([r[i] for i in idx])) if idx else _sort_key
    a.sort(key=order)
    b.sort(key=order)
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_):
            return False, f"first difference: {x} vs {y}"
    return True, ""
