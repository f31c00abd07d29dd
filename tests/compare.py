"""Order-insensitive comparison of Spark results with DuckDB or Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5) -> None:
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    raise AssertionError(
        f"rows differ: {sum(actual.values())} actual vs {sum(expected.values())} expected\n"
        f"missing (first {limit}): {missing}\nunexpected (first {limit}): {extra}"
    )
