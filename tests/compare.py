"""Normalise Spark and DuckDB results so that they compare as multisets."""

import calendar
import datetime as dt
import decimal
import math

from pyspark.sql import Row


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df):
    return [norm(r) for r in df.collect()]


def duck_rows(con, sql):
    return [norm(r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    """A sort key that ignores float differences below six significant digits."""
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(left, right, ordered=False):
    """Rows equal as lists (``ordered``) or multisets, floats within a relative 1e-9."""
    if len(left) != len(right):
        raise AssertionError(f"results differ: {len(left)} vs {len(right)} rows; "
                             f"first left {left[:3]}; first right {right[:3]}")
    if not ordered:
        left = sorted(left, key=lambda r: repr(_coarse(r)))
        right = sorted(right, key=lambda r: repr(_coarse(r)))
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    if bad:
        raise AssertionError(f"results differ in {len(bad)} of {len(left)} rows; first {bad[:3]}")
