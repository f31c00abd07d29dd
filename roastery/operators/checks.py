"""Generic data checks.  Each returns the failing rows; empty means pass.

Checks of one kind over several columns are stacked into one result with
``table_name`` and ``column_name``, so a whole suite is one Spark job with a
branch per table.  Row-level checks on the same table are fused into a single
aggregate pass (``null_counts``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NOT_NULL_DDL = "table_name string, column_name string, null_rows bigint"
VALUES_DDL = "table_name string, column_name string, value string, n_records bigint"


def _stack(parts: Iterable[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL rows per column in one pass: table_name, column_name, null_rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("bigint").alias("null_rows"),
                )
                for c in columns
            ])
        ).alias("r")
    ).select("r.*")


def not_null(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Columns holding at least one NULL, with the count of such rows."""
    return _stack(null_counts(df, t, cols) for t, df, cols in tables).where(F.col("null_rows") > 0)


def accepted_values(df: DataFrame, table: str, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row counts.

    Comparison is exact and typed (numbers as numbers, text case-sensitive);
    the reported value is text.
    """
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias("_v"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("_v").cast("string").alias("value"),
            "n_records",
        )
    )


def relationships(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str,
) -> DataFrame:
    """Non-NULL child values matching no parent value, with their row counts.

    Child values are grouped first, so the anti join sees each value once;
    a lookup parent is broadcast when its size allows.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    keys = parent.select(F.col(parent_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.join(keys, "_v", "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("_v").cast("string").alias("value"),
        "n_records",
    )


def positive_value(df: DataFrame, table: str, column: str, key: str) -> DataFrame:
    """Rows whose non-NULL value is zero or negative: table, column, key, value."""
    return df.where(F.col(column) <= 0).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).cast("string").alias("row_key"),
        F.col(column).cast("decimal(38,2)").alias("value"),
    )


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("_v").cast("string").alias("value"),
            "n_records",
        )
    )


def key_and_row_failures(df: DataFrame, table: str, key: str, rules: dict[str, Column]) -> DataFrame:
    """(check_name, failures) of the key's unique and not_null checks and of row ``rules``, in one pass.

    A rule is true for a row that breaks it.  Rows are added up per key first,
    so a key that fills a large part of the table is one row from each task.
    """
    names = {f"_r{i}": name for i, name in enumerate(rules)}
    per_key = df.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(rules[name]).alias(c) for c, name in names.items()]
    )
    totals = {
        f"unique:{table}.{key}": F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)),
        f"not_null:{table}.{key}": F.sum(F.when(F.col("_key").isNull(), F.col("_n"))),
        **{name: F.sum(c) for c, name in names.items()},
    }
    counted = per_key.agg(*[F.coalesce(total, F.lit(0)).alias(f"_t{i}") for i, total in enumerate(totals.values())])
    rows = [F.struct(F.lit(name).alias("check_name"), F.col(f"_t{i}").alias("failures")) for i, name in enumerate(totals)]
    return counted.select(F.inline(F.array(*rows)))


def accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows whose non-NULL value lies outside the optional bounds."""
    c = F.col(column)
    bad: Column | None = None
    if min_value is not None:
        low = c < F.lit(min_value) if inclusive else c <= F.lit(min_value)
        bad = low
    if max_value is not None:
        high = c > F.lit(max_value) if inclusive else c >= F.lit(max_value)
        bad = high if bad is None else (bad | high)
    if bad is None:
        return df.limit(0)
    return df.where(bad)


def expression_is_true(df: DataFrame, expression: Column) -> DataFrame:
    """Rows for which ``expression`` is false (NULL passes)."""
    return df.where(~expression)


def equal_rowcount(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """One row with both counts and their difference if they differ, else none.

    The two counts are stacked and folded in one aggregate; no join.
    """
    stacked = left.select(F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = stacked.agg(
        F.sum("_l").cast("bigint").alias(f"count_{left_name}"),
        F.sum("_r").cast("bigint").alias(f"count_{right_name}"),
    ).select(
        F.coalesce(F.col(f"count_{left_name}"), F.lit(0)).cast("bigint").alias(f"count_{left_name}"),
        F.coalesce(F.col(f"count_{right_name}"), F.lit(0)).cast("bigint").alias(f"count_{right_name}"),
    )
    return counts.withColumn(
        "difference", F.col(f"count_{left_name}") - F.col(f"count_{right_name}")
    ).where(F.col("difference") != 0)
