"""Marts: customer and product dimensions, order, line and event facts, and
the daily revenue summary.

Measures are aggregated to their grain before they are joined (orders per
customer, lines per order), so no join fans out.  Lookups are broadcast when
their size allows; everything else meets in shuffle joins on the grain key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.keys import surrogate_key
from roastery.functions.money import MONEY, money
from roastery.operators.dedupe import earliest_copy
from roastery.operators.ranking import global_ntile

# Price tier thresholds in money: premium from 50.00, standard from 15.00.
PREMIUM_FROM = "50.00"
STANDARD_FROM = "15.00"


def order_totals(enriched: DataFrame) -> DataFrame:
    """Per order: revenue and item count (sum of quantity, not of lines)."""
    return enriched.groupBy("order_id").agg(
        F.sum("item_revenue").cast(MONEY).alias("order_revenue"),
        F.sum("quantity").cast("bigint").alias("item_count"),
    )


def customer_orders(orders: DataFrame) -> DataFrame:
    """Per customer: first and latest order time and count, cancelled excluded.

    ``status <> 'cancelled'`` also drops NULL statuses (three-valued logic);
    returned and unknown statuses count.
    """
    return (
        orders.where(F.col("status") != F.lit("cancelled"))
        .groupBy("customer_id")
        .agg(
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("most_recent_order_at"),
            F.count(F.lit(1)).alias("number_of_orders"),
        )
    )


def customer_lifetime_value(orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Per customer: all-time payments on orders neither cancelled nor returned."""
    kept = orders.where(~F.col("status").isin("cancelled", "returned")).select(
        "order_id", "customer_id"
    )
    return (
        kept.join(order_payments.select("order_id", "total_amount"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast(MONEY).alias("lifetime_value"))
    )


def _with_ltv_quartile(df: DataFrame) -> DataFrame:
    """Add ``ltv_quartile``: four equal-count buckets, 1 = top spenders.

    Equal values are ordered by ``customer_id`` so the split is reproducible.
    """
    return global_ntile(
        df, [F.col("lifetime_value").desc(), F.col("customer_id").asc()], 4, "ltv_quartile"
    )


def customer_values(customers: DataFrame, lifetime_value: DataFrame) -> DataFrame:
    """Every customer's lifetime value, 0 when absent or NULL."""
    return customers.select("customer_id").join(lifetime_value, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("lifetime_value"), F.lit(0)).cast(MONEY).alias("lifetime_value"),
    )


def ltv_quartile(customers: DataFrame, lifetime_value: DataFrame) -> DataFrame:
    """Every customer's lifetime value (0 when absent) and spending quartile."""
    base = customer_values(customers, lifetime_value)
    return _with_ltv_quartile(base).select("customer_id", "lifetime_value", "ltv_quartile")


def customer_profiles(
    customers: DataFrame,
    countries: DataFrame,
    orders_per_customer: DataFrame,
    lifetime_value: DataFrame,
) -> DataFrame:
    """Every customer with geography, order history and lifetime value.

    Unknown, lower-case-only or NULL country codes give NULL geography; a
    customer without orders has NULL order times and 0 orders and value.
    """
    geo = countries.select("country_code", "country_name", "region")
    return (
        customers.join(geo, "country_code", "left")
        .join(orders_per_customer, "customer_id", "left")
        .join(lifetime_value, "customer_id", "left")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "city",
            "country_code",
            "country_name",
            "region",
            F.col("created_at").alias("customer_since"),
            "first_order_at",
            "most_recent_order_at",
            F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("bigint").alias("number_of_orders"),
            F.coalesce(F.col("lifetime_value"), F.lit(0)).cast(MONEY).alias("lifetime_value"),
        )
    )


def dim_customers(
    customers: DataFrame,
    countries: DataFrame,
    orders_per_customer: DataFrame,
    lifetime_value: DataFrame,
) -> DataFrame:
    """Customer profiles with the spending quartile."""
    return _with_ltv_quartile(customer_profiles(customers, countries, orders_per_customer, lifetime_value))


def dim_products(products: DataFrame) -> DataFrame:
    """Products with a price tier; NULL, zero and negative prices are budget."""
    price = F.col("price")
    tier = (
        F.when(price >= F.lit(PREMIUM_FROM).cast("decimal(16,2)"), "premium")
        .when(price >= F.lit(STANDARD_FROM).cast("decimal(16,2)"), "standard")
        .otherwise("budget")
    )
    return products.select(
        "product_id", "product_name", "category", "price", tier.alias("price_tier"), "created_at"
    )


def fct_orders(orders: DataFrame, totals: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Every order in any status with revenue, item count and amount paid.

    The two measures are aggregated per order first, so both joins are
    one-to-one on ``order_id``; a missing or NULL measure becomes 0.
    """
    paid = order_payments.select("order_id", F.col("total_amount").alias("amount_paid"))
    return (
        orders.join(totals, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "status",
            "ordered_at",
            "updated_at",
            F.coalesce(F.col("order_revenue"), F.lit(0)).cast(MONEY).alias("order_revenue"),
            F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
            F.coalesce(F.col("amount_paid"), F.lit(0)).cast(MONEY).alias("amount_paid"),
        )
    )


def fct_order_items(enriched: DataFrame) -> DataFrame:
    """Line-grain fact with ``order_item_key`` = MD5 of ``order_id-product_id``."""
    return enriched.select(
        surrogate_key("order_id", "product_id").alias("order_item_key"), *enriched.columns
    )


def first_deliveries(raw_events: DataFrame) -> DataFrame:
    """One row per event id: the copy that landed first (earliest ``_synced_at``)."""
    return earliest_copy(raw_events, "id", "_synced_at")


def fct_events(raw_events: DataFrame, keep_synced_at: bool = False) -> DataFrame:
    """One row per distinct event with its calendar date.

    Repeated deliveries collapse to the copy with the earliest ``_synced_at``.
    With ``keep_synced_at`` that landing time is kept as ``synced_at``, which
    stored facts carry so later merges can keep the first delivery.
    """
    first = first_deliveries(raw_events)
    cols = [
        F.col("id").alias("event_id"),
        "customer_id",
        "event_type",
        "page",
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
    ]
    if keep_synced_at:
        cols.append(F.col("_synced_at").alias("synced_at"))
    return first.select(*cols)


def agg_daily_revenue(orders_fact: DataFrame) -> DataFrame:
    """Per order date: orders, revenue, amount paid and items, cancelled excluded.

    Returned and unknown statuses are included; NULL statuses are not.  Days
    without orders are absent (see ``daily_revenue_filled`` for a calendar).
    """
    return (
        orders_fact.where(F.col("status") != F.lit("cancelled"))
        .groupBy(F.to_date("ordered_at").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            money(F.sum("order_revenue")).alias("revenue"),
            money(F.sum("amount_paid")).alias("amount_paid"),
            F.sum("item_count").cast("bigint").alias("items_sold"),
        )
    )


# DuckDB reference SQL.  Each expects the staging models (and, where named,
# the intermediate ones) as views or CTEs of the same names.
ORDER_TOTALS_SQL = """
SELECT order_id, CAST(sum(item_revenue) AS DECIMAL(38,2)) AS order_revenue,
       CAST(sum(quantity) AS BIGINT) AS item_count
FROM int_order_items_enriched GROUP BY order_id
"""

CUSTOMER_ORDERS_SQL = """
SELECT customer_id, min(ordered_at) AS first_order_at, max(ordered_at) AS most_recent_order_at,
       CAST(count(*) AS BIGINT) AS number_of_orders
FROM stg_orders WHERE status <> 'cancelled' GROUP BY customer_id
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT o.customer_id, CAST(sum(p.total_amount) AS DECIMAL(38,2)) AS lifetime_value
FROM stg_orders o JOIN int_order_payments p ON o.order_id = p.order_id
WHERE o.status NOT IN ('cancelled', 'returned')
GROUP BY o.customer_id
"""

DIM_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price,
       CASE WHEN price >= 50.00 THEN 'premium' WHEN price >= 15.00 THEN 'standard'
            ELSE 'budget' END AS price_tier,
       created_at
FROM stg_products
"""

FCT_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.status, o.ordered_at, o.updated_at,
       CAST(coalesce(t.order_revenue, 0) AS DECIMAL(38,2)) AS order_revenue,
       CAST(coalesce(t.item_count, 0) AS BIGINT) AS item_count,
       CAST(coalesce(p.total_amount, 0) AS DECIMAL(38,2)) AS amount_paid
FROM stg_orders o
LEFT JOIN order_totals t ON o.order_id = t.order_id
LEFT JOIN int_order_payments p ON o.order_id = p.order_id
"""

FCT_ORDER_ITEMS_SQL = """
SELECT md5(CAST(order_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR)) AS order_item_key, *
FROM int_order_items_enriched
"""

FCT_EVENTS_SQL = """
SELECT id AS event_id, customer_id, event_type, page, event_ts, CAST(event_ts AS DATE) AS event_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _synced_at) AS rn FROM raw_events
) WHERE rn = 1
"""

AGG_DAILY_REVENUE_SQL = """
SELECT CAST(ordered_at AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(order_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(amount_paid) AS DECIMAL(38,2)) AS amount_paid,
       CAST(sum(item_count) AS BIGINT) AS items_sold
FROM fct_orders WHERE status <> 'cancelled'
GROUP BY CAST(ordered_at AS DATE)
"""

# Quartiles with ties split by customer_id, as the Spark model does.
LTV_BASE_SQL = """
SELECT c.customer_id, CAST(coalesce(v.lifetime_value, 0) AS DECIMAL(38,2)) AS lifetime_value
FROM stg_customers c LEFT JOIN customer_lifetime_value v ON c.customer_id = v.customer_id
"""

LTV_QUARTILE_SQL = f"""
SELECT customer_id, lifetime_value,
       CAST(ntile(4) OVER (ORDER BY lifetime_value DESC, customer_id ASC) AS INTEGER) AS ltv_quartile
FROM ({LTV_BASE_SQL})
"""

DIM_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city, c.country_code,
       g.country_name, g.region, c.created_at AS customer_since,
       co.first_order_at, co.most_recent_order_at,
       CAST(coalesce(co.number_of_orders, 0) AS BIGINT) AS number_of_orders,
       CAST(coalesce(v.lifetime_value, 0) AS DECIMAL(38,2)) AS lifetime_value,
       CAST(ntile(4) OVER (ORDER BY coalesce(v.lifetime_value, 0) DESC, c.customer_id ASC)
            AS INTEGER) AS ltv_quartile
FROM stg_customers c
LEFT JOIN country_codes g ON c.country_code = g.country_code
LEFT JOIN customer_orders co ON c.customer_id = co.customer_id
LEFT JOIN customer_lifetime_value v ON c.customer_id = v.customer_id
"""
