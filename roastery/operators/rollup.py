"""Measures cut by dimensions and a time grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(ts: Column | str, grain: str) -> Column:
    """First day of the ``grain`` period holding ``ts`` (weeks start on Monday)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(c)
    return day if grain == "day" else F.trunc(day, grain)


def metric_rollup(
    facts: DataFrame,
    time_col: str,
    grain: str,
    dimensions: Sequence[str],
    measures: Sequence[Column],
    period_col: str = "period_start",
) -> DataFrame:
    """Aggregate ``measures`` per (``dimensions``, period of ``time_col``).

    One ``groupBy`` with partial aggregation; a NULL dimension value forms
    its own group.
    """
    return facts.groupBy(*dimensions, period_start(time_col, grain).alias(period_col)).agg(*measures)
