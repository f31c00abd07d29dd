"""Comparing two relations as multisets of typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(a: DataFrame, b: DataFrame, a_side: str, b_side: str) -> DataFrame:
    """Rows of ``a`` missing from ``b`` and of ``b`` missing from ``a``.

    Values compare by type with NULL equal to NULL; a row occurring k more
    times on one side appears k times, tagged with that side's name in
    ``side``.  Both sides are read once and counted in one grouping.
    """
    both = a.withColumn("_n", F.lit(1)).unionByName(b.select(*a.columns).withColumn("_n", F.lit(-1)))
    left = both.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    repeated = left.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n"))))
    return repeated.select(F.when(F.col("_n") > 0, a_side).otherwise(b_side).alias("side"), *a.columns)
