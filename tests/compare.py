"""Order-free comparison of result rows with a float tolerance."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(got, want, tol=1e-6):
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b), f"widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"{a} != {b}"
            elif isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=tol,
                                                                        abs_tol=tol), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
