"""Collapsing repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_copy(df: DataFrame, key: str, by: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``by``.

    A single ``groupBy(key)`` whose partial aggregation collapses copies
    before the shuffle, so a key delivered many times costs one row per task
    on the wire.  Rows tied on ``(key, by)`` must be identical copies; any of
    them is returned.
    """
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min_by(F.struct(*rest), F.col(by)).alias("_first")).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in rest]
    )
