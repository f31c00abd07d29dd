"""Pivot with a fixed, data-driven column list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.money import MONEY


def pivot_sum(
    df: DataFrame,
    key: str,
    pivot_col: str,
    value_col: str,
    values: Sequence[str],
    total_col: str = "total_amount",
    suffix: str = "_amount",
) -> DataFrame:
    """One row per ``key``: the total of ``value_col`` and one sum per pivot value.

    A pivot value with no matching row gives 0, not NULL, and rows whose
    ``pivot_col`` is not listed count in the total only.  Built as a single
    ``groupBy().agg()`` of conditional sums, so Spark runs one partial and one
    final hash aggregate; ``DataFrame.pivot`` would give NULLs instead of 0
    and drop unlisted values from the total.
    """
    aggs: list[Column] = [F.sum(value_col).cast(MONEY).alias(total_col)]
    for v in values:
        aggs.append(
            F.coalesce(
                F.sum(F.when(F.col(pivot_col) == F.lit(v), F.col(value_col))),
                F.lit(0),
            )
            .cast(MONEY)
            .alias(f"{v}{suffix}")
        )
    return df.groupBy(key).agg(*aggs)
