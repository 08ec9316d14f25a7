"""Comparison helpers: results as multisets of normalised tuples."""

from __future__ import annotations

import decimal
import math
from collections import Counter


def norm(value, places: int = 9):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, expected_rows) -> None:
    got, want = bag(spark_rows), bag(expected_rows)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} extra rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}")
