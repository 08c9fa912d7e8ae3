"""Order-free comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(normal(v) for v in row) for row in rows), key=repr)


def assert_same_rows(actual, expected) -> None:
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)} expected"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
