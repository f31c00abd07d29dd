"""Staging: one cleaned view per raw table.

Staging is 1:1 with its source: keys are renamed to ``<entity>_id``, case is
normalised, cents become exact money, and landing columns are dropped (only
customers and orders keep ``synced_at``).  Nothing is trimmed, filtered or
deduplicated; every raw row, repeated deliveries included, stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.money import cents_to_dollars
from roastery.functions.text import title_case


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Title-cased names, lower-cased email, upper-cased country code."""
    return raw_customers.select(
        F.col("id").alias("customer_id"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        F.lower("email").alias("email"),
        "address",
        "city",
        F.upper("country_code").alias("country_code"),
        "created_at",
        "updated_at",
        F.col("_synced_at").alias("synced_at"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Lower-cased status; update and landing times kept for change detection."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        F.lower("status").alias("status"),
        "ordered_at",
        "updated_at",
        F.col("_synced_at").alias("synced_at"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Product name renamed; price converted from cents to money."""
    return raw_products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        cents_to_dollars("price_cents").alias("price"),
        "created_at",
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Paid unit price converted from cents; orphans and odd quantities kept."""
    return raw_order_items.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        "quantity",
        cents_to_dollars("unit_price_cents").alias("unit_price"),
    )


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Lower-cased (untrimmed) method; amount converted from cents."""
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        "order_id",
        F.lower("payment_method").alias("payment_method"),
        cents_to_dollars("amount_cents").alias("amount"),
        "paid_at",
    )


def stg_events(raw_events: DataFrame) -> DataFrame:
    """Clickstream columns renamed; anonymous events and every copy kept."""
    return raw_events.select(
        F.col("id").alias("event_id"),
        "customer_id",
        "event_type",
        "page",
        "event_ts",
    )


def limit_in_dev(df: DataFrame, target: str, enabled: bool, row_limit: int) -> DataFrame:
    """Cap ``df`` at ``row_limit`` rows only in development runs with the flag set.

    Which rows are kept is not fixed.  A limit of 0 is a dry run that keeps
    the columns and no rows.  Production and unflagged runs pass ``df`` through.
    """
    if target == "dev" and enabled:
        return df.limit(max(int(row_limit), 0))
    return df


# DuckDB reference SQL, one query per staging model.  Title case is written
# with the same run-splitting construction, as DuckDB has no initcap.
def _title_case_sql(col: str) -> str:
    return (
        "array_to_string(list_transform("
        f"regexp_extract_all({col}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
        "lambda x: CASE WHEN regexp_matches(x, '^[\\p{L}\\p{Nd}]') "
        "THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    )


STG_CUSTOMERS_SQL = f"""
SELECT id AS customer_id,
       {_title_case_sql('first_name')} AS first_name,
       {_title_case_sql('last_name')} AS last_name,
       lower(email) AS email, address, city, upper(country_code) AS country_code,
       created_at, updated_at, _synced_at AS synced_at
FROM raw_customers
"""

STG_ORDERS_SQL = """
SELECT id AS order_id, customer_id, lower(status) AS status, ordered_at, updated_at,
       _synced_at AS synced_at
FROM raw_orders
"""

STG_PRODUCTS_SQL = """
SELECT id AS product_id, name AS product_name, category,
       CAST(price_cents * 0.01 AS DECIMAL(16,2)) AS price, created_at
FROM raw_products
"""

STG_ORDER_ITEMS_SQL = """
SELECT id AS order_item_id, order_id, product_id, quantity,
       CAST(unit_price_cents * 0.01 AS DECIMAL(16,2)) AS unit_price
FROM raw_order_items
"""

STG_PAYMENTS_SQL = """
SELECT id AS payment_id, order_id, lower(payment_method) AS payment_method,
       CAST(amount_cents * 0.01 AS DECIMAL(16,2)) AS amount, paid_at
FROM raw_payments
"""

STG_EVENTS_SQL = """
SELECT id AS event_id, customer_id, event_type, page, event_ts
FROM raw_events
"""
