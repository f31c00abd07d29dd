"""Intermediate models: enriched order lines and the per-order payment pivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.money import MONEY
from roastery.operators.pivot import pivot_sum


def int_order_items_enriched(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Order lines joined to their order and product, orphans dropped.

    Inner equi-joins, so NULL or unknown keys drop the line.  Revenue is
    quantity times the price paid on the line, not the catalog price.  Spark
    chooses the joins by the inputs' sizes.
    """
    catalog = products.select("product_id", "product_name", "category")
    return (
        items.join(orders.select("order_id", "customer_id", "ordered_at"), "order_id")
        .join(catalog, "product_id")
        .select(
            "order_item_id",
            "order_id",
            "customer_id",
            "ordered_at",
            "product_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            (F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("item_revenue"),
        )
    )


def distinct_values(
    df: DataFrame, column: str, fallback: Sequence[str] = ()
) -> list[str]:
    """Distinct non-NULL values of a lookup column in code-point order.

    Falls back to ``fallback`` when the column has no value.  These values
    become the output's columns.
    """
    rows = (
        df.select(column).where(F.col(column).isNotNull()).distinct()
        .orderBy(column).collect()
    )
    values = [r[0] for r in rows]
    return values if values else list(fallback)


def column_values(df: DataFrame, column: str, fallback: Sequence[str] = ()) -> DataFrame:
    """Ordered distinct values of ``column`` with a 1-based ordinal.

    When the column holds no value the ``fallback`` list is returned, numbered
    in its given order.
    """
    spark = df.sparkSession
    found = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    numbered = found.select(
        F.row_number().over(Window.orderBy("value")).cast("int").alias("ordinal"), "value"
    )
    if found.limit(1).count() > 0:
        return numbered
    return spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(fallback)], "ordinal int, value string"
    )


def int_order_payments(payments: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Per order, the total paid and one ``<method>_amount`` per known method.

    A known method without payments gives 0.  Methods outside the list
    (blank-padded, unknown or NULL) count in ``total_amount`` only.  A NULL
    ``order_id`` forms one row.
    """
    return pivot_sum(payments, "order_id", "payment_method", "amount", list(methods))


INT_ORDER_ITEMS_ENRICHED_SQL = """
SELECT i.order_item_id, i.order_id, o.customer_id, o.ordered_at, i.product_id,
       p.product_name, p.category, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(38,2)) AS item_revenue
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id
JOIN stg_products p ON i.product_id = p.product_id
"""


def int_order_payments_sql(methods: Sequence[str]) -> str:
    """DuckDB reference SQL of the pivot for a given method list."""
    cols = "".join(
        f",\n       CAST(coalesce(sum(CASE WHEN payment_method = '{m}' THEN amount END), 0)"
        f" AS DECIMAL(38,2)) AS {m}_amount"
        for m in methods
    )
    return (
        "SELECT order_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount"
        f"{cols}\nFROM stg_payments GROUP BY order_id"
    )


COLUMN_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY payment_method) AS INTEGER) AS ordinal,
       payment_method AS value
FROM (SELECT DISTINCT payment_method FROM payment_methods WHERE payment_method IS NOT NULL)
"""
