"""Ranking over a whole table without a single-partition window.

``ntile(k) OVER (ORDER BY ...)`` with no ``PARTITION BY`` moves every row into
one task.  Here the rows are range-partitioned on the full sort key (ties on
the value are split by the unique key), sorted within each partition, and
checkpointed so positions stay fixed if a task is retried.  The global rank of
a row is its position in its partition plus the row count of all earlier
partitions; those counts are one row per partition and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _range_partitioned(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``; without a count, AQE sizes the partitions
    (coalescing keeps neighbouring ranges together, so range order holds)."""
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "_rank",
    partitions: int | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add a 0-based ``rank_col`` by ``order``, which must be a total order.

    With ``total_col`` the table's row count is added too.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (
        _range_partitioned(df, order, partitions)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
    )
    positioned = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_mid")
    )
    offsets = (
        positioned.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .withColumn("_total", F.sum("_rows").over(Window.partitionBy()))
        .select("_part", "_offset", "_total")
    )
    # One row per range partition: a proven bound, so it is broadcast.
    ranked = positioned.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.col("_offset") + F.col("_local")
    )
    ranked = ranked.drop("_part", "_local", "_offset")
    if total_col:
        return ranked.withColumnRenamed("_total", total_col)
    return ranked.drop("_total")


def tile_of_rank(rank: Column, total: Column, k: int) -> Column:
    """The ``ntile(k)`` bucket (1-based) of 0-based ``rank`` among ``total`` rows.

    With ``q = total div k`` and ``r = total mod k`` the first ``r`` buckets
    hold ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(total / F.lit(k)).cast("long")
    r = (total % F.lit(k)).cast("long")
    big = r * (q + F.lit(1))
    return (
        F.when(rank < big, F.floor(rank / (q + F.lit(1))) + F.lit(1))
        .otherwise(F.floor((rank - big) / F.greatest(q, F.lit(1))) + r + F.lit(1))
        .cast("int")
    )


def global_ntile(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    tile_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``tile_col`` = ``ntile(k)`` over the whole table in ``order``."""
    ranked = global_rank(df, order, "_rank", partitions, total_col="_total")
    return ranked.withColumn(
        tile_col, tile_of_rank(F.col("_rank"), F.col("_total"), k)
    ).drop("_rank", "_total")
