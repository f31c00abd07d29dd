"""The shop's configured data checks, source freshness and build audit.

Checks run on the staged models before marts are published: a ``fail``
check stops publishing of the tables that depend on it, a ``warn`` is only
reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.dates import hours_between, utc_instant
from roastery.operators import checks
from roastery.plans.shop import Shop

# Allowed values of the enumerated columns.
ORDER_STATUSES = ("placed", "shipped", "completed", "returned", "cancelled")
EVENT_TYPES = ("page_view", "search", "add_to_cart", "checkout")
PRICE_TIERS = ("premium", "standard", "budget")
LTV_QUARTILES = (1, 2, 3, 4)

# Bounds of the order fact's measures.
MIN_ORDER_REVENUE = 0
AMOUNT_PAID_RANGE = (0, 10000)
# Largest allowed difference between item revenue and payments of an order.
RECONCILE_TOLERANCE = "0.01"

# Source freshness: every table warns after 24 hours; these also error after 72.
WARN_AFTER_HOURS = 24.0
ERROR_AFTER_HOURS = {"raw_orders": 72.0, "raw_events": 72.0, "order_status_log": 72.0}
FRESHNESS_TABLES = (
    "raw_customers", "raw_orders", "raw_order_items", "raw_payments", "raw_events",
    "customer_address_log", "order_status_log",
)

# Staging keys (table, key column) checked for uniqueness and presence.
STAGING_KEYS = (
    ("stg_customers", "customer_id"),
    ("stg_orders", "order_id"),
    ("stg_products", "product_id"),
    ("stg_order_items", "order_item_id"),
    ("stg_payments", "payment_id"),
    ("stg_events", "event_id"),
)
# Columns whose values must be positive.
POSITIVE_COLUMNS = (
    ("stg_products", "price"),
    ("stg_order_items", "quantity"),
    ("stg_payments", "amount"),
)
# Other columns that must always be filled.
REQUIRED_COLUMNS = (
    ("stg_orders", "customer_id"),
    ("stg_orders", "status"),
    ("stg_payments", "payment_method"),
)


def _not_null_columns() -> dict[str, list[str]]:
    cols: dict[str, list[str]] = {}
    for table, col in STAGING_KEYS + REQUIRED_COLUMNS:
        cols.setdefault(table, []).append(col)
    return cols


def check_not_null(shop: Shop) -> DataFrame:
    """Columns that must be filled and hold NULLs, with the NULL row counts."""
    return checks.not_null([(t, getattr(shop, t), cols) for t, cols in _not_null_columns().items()])


def check_accepted_values(shop: Shop) -> DataFrame:
    """Values outside the allowed sets of the enumerated columns."""
    return (
        checks.accepted_values(shop.stg_orders, "stg_orders", "status", ORDER_STATUSES)
        .unionByName(checks.accepted_values(shop.stg_events, "stg_events", "event_type", EVENT_TYPES))
        .unionByName(checks.accepted_values(shop.dim_products, "dim_products", "price_tier", PRICE_TIERS))
        .unionByName(
            checks.accepted_values(shop.dim_customers, "dim_customers", "ltv_quartile", LTV_QUARTILES)
        )
    )


def _relationship_checks(shop: Shop, with_products: bool = True) -> list[tuple[str, DataFrame]]:
    out = [
        ("stg_orders.customer_id", checks.relationships(
            shop.stg_orders, "stg_orders", "customer_id", shop.stg_customers, "customer_id")),
        ("stg_order_items.order_id", checks.relationships(
            shop.stg_order_items, "stg_order_items", "order_id", shop.stg_orders, "order_id")),
    ]
    if with_products:
        out.append(("stg_order_items.product_id", checks.relationships(
            shop.stg_order_items, "stg_order_items", "product_id", shop.stg_products, "product_id")))
    out += [
        ("stg_customers.country_code", checks.relationships(
            shop.stg_customers, "stg_customers", "country_code", shop.raw("country_codes"),
            "country_code")),
        ("stg_payments.payment_method", checks.relationships(
            shop.stg_payments, "stg_payments", "payment_method", shop.raw("payment_methods"),
            "payment_method")),
    ]
    return out


def check_relationships(shop: Shop) -> DataFrame:
    """Child key values without a parent row, with their row counts."""
    parts = [df for _, df in _relationship_checks(shop)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _positive_checks(shop: Shop) -> list[tuple[str, DataFrame]]:
    return [
        ("stg_products.price", checks.positive_value(shop.stg_products, "stg_products", "price", "product_id")),
        ("stg_order_items.quantity", checks.positive_value(
            shop.stg_order_items, "stg_order_items", "quantity", "order_item_id")),
        ("stg_payments.amount", checks.positive_value(shop.stg_payments, "stg_payments", "amount", "payment_id")),
    ]


def check_positive_value(shop: Shop) -> DataFrame:
    """Prices, quantities and amounts that are zero or negative."""
    parts = [df for _, df in _positive_checks(shop)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_accepted_range(orders_fact: DataFrame) -> DataFrame:
    """Orders with negative revenue."""
    return checks.accepted_range(orders_fact, "order_revenue", min_value=MIN_ORDER_REVENUE).select(
        "order_id", "order_revenue"
    )


def check_between(orders_fact: DataFrame) -> DataFrame:
    """Orders whose paid amount lies outside 0 to 10,000 (both allowed)."""
    lo, hi = AMOUNT_PAID_RANGE
    return checks.accepted_range(orders_fact, "amount_paid", lo, hi).select("order_id", "amount_paid")


def check_payments_reconcile(orders_fact: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Paid orders whose item revenue and payments differ by more than a cent.

    An inner join, so unpaid orders pass, and so does a NULL total.
    """
    paid = order_payments.select("order_id", F.col("total_amount").alias("_paid"))
    return (
        orders_fact.select("order_id", "order_revenue")
        .join(paid, "order_id")
        .where(F.abs(F.col("order_revenue") - F.col("_paid")) > F.lit(RECONCILE_TOLERANCE).cast("decimal(38,2)"))
        .select("order_id", "order_revenue", F.col("_paid").alias("amount_paid"))
    )


def check_expression(orders: DataFrame) -> DataFrame:
    """Orders whose last update precedes their placement (NULL passes)."""
    return checks.expression_is_true(orders, F.col("updated_at") >= F.col("ordered_at")).select(
        "order_id", "ordered_at", "updated_at"
    )


def check_equal_rowcount(orders_fact: DataFrame, orders: DataFrame) -> DataFrame:
    """A row only if the order fact and staged orders differ in size."""
    return checks.equal_rowcount(orders_fact, orders, "fct_orders", "stg_orders")


# Checks that only report; all others fail.
WARN_ONLY = ("accepted_values:stg_events.event_type",)


def check_suite(shop: Shop) -> DataFrame:
    """Each configured check on the staged tables with its failure count and pass, warn or fail.

    NULLs and non-positive values count as rows; duplicated keys, unknown
    values and orphan keys as values.  The key and row checks of a table share
    one pass over it, and the whole suite runs as one Spark job.
    """
    rules: dict[str, dict] = {table: {} for table, _ in STAGING_KEYS}
    for table, col in REQUIRED_COLUMNS:
        rules[table][f"not_null:{table}.{col}"] = F.col(col).isNull()
    for table, col in POSITIVE_COLUMNS:
        rules[table][f"positive_value:{table}.{col}"] = F.col(col) <= 0
    report = None
    for table, key in STAGING_KEYS:
        part = checks.key_and_row_failures(getattr(shop, table), table, key, rules[table])
        report = part if report is None else report.unionByName(part)
    values = {
        "accepted_values:stg_orders.status": checks.accepted_values(shop.stg_orders, "stg_orders", "status", ORDER_STATUSES),
        "accepted_values:stg_events.event_type": checks.accepted_values(shop.stg_events, "stg_events", "event_type", EVENT_TYPES),
        **{f"relationships:{name}": df for name, df in _relationship_checks(shop, with_products=False)},
    }
    for name, df in values.items():
        report = report.unionByName(df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures"))
    severity = F.when(F.col("check_name").isin(*WARN_ONLY), "warn").otherwise("fail")
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(severity))


class ChecksFailed(RuntimeError):
    """A fail-severity check found problems; dependent tables are not published."""


def gate(report_rows: list) -> None:
    """Raise ``ChecksFailed`` when any check of a collected report failed."""
    failed = [f"{r['check_name']} ({r['failures']})" for r in report_rows if r["status"] == "fail"]
    if failed:
        raise ChecksFailed("checks failed: " + ", ".join(failed))


# Table holding the stored failures of the order-status accepted-values check.
STORED_FAILURES_TABLE = "accepted_values_stg_orders_status"


def order_status_failures(orders: DataFrame) -> DataFrame:
    """Statuses outside the accepted set, as stored for inspection."""
    return checks.accepted_values(orders, "stg_orders", "status", ORDER_STATUSES).select(
        F.col("value").alias("value_field"), "n_records"
    )


def source_freshness(tables: dict[str, DataFrame], now: dt.datetime | str) -> DataFrame:
    """Grade each table by the age of its latest ``_synced_at`` against ``now``.

    ``now`` is a UTC instant.  Strictly older than a limit fails it; an empty
    table is an error.  One aggregate per table, stacked into one job.
    """
    now_col = utc_instant(now)
    out = None
    for name, df in tables.items():
        latest = df.agg(F.max("_synced_at").alias("max_synced_at")).select(
            F.lit(name).alias("table_name"), "max_synced_at"
        )
        age = hours_between(now_col, F.col("max_synced_at"))
        error_after = ERROR_AFTER_HOURS.get(name)
        status = F.when(F.col("max_synced_at").isNull(), F.lit("error"))
        if error_after is not None:
            status = status.when(F.col("age_hours") > F.lit(error_after), F.lit("error"))
        status = status.when(F.col("age_hours") > F.lit(WARN_AFTER_HOURS), F.lit("warn")).otherwise(F.lit("pass"))
        graded = latest.withColumn("age_hours", age).withColumn("status", status)
        out = graded if out is None else out.unionByName(graded)
    return out


def run_audit(results: DataFrame) -> DataFrame:
    """One audit row per invocation with node results.

    OK counts success, pass and warn; error counts error and fail; skipped
    nodes count only in ``node_count``.  ``finished_at`` is when the row is
    computed.
    """
    status = F.col("status")
    return results.groupBy("invocation_id").agg(
        F.min("target_name").alias("target_name"),
        F.min("command").alias("command"),
        F.min("run_started_at").alias("started_at"),
        F.current_timestamp().alias("finished_at"),
        F.count(F.lit(1)).cast("int").alias("node_count"),
        F.count_if(status.isin("success", "pass", "warn")).cast("int").alias("ok_count"),
        F.count_if(status.isin("error", "fail")).cast("int").alias("error_count"),
    ).select(
        "invocation_id", "target_name", "command", "started_at", "finished_at",
        "node_count", "ok_count", "error_count",
    )


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and landing days of each raw table, stacked into one job."""
    out = None
    for name, df in tables.items():
        row = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("_batch_day").alias("batch_days"),
            F.min("_batch_day").cast("int").alias("first_batch_day"),
            F.max("_batch_day").cast("int").alias("last_batch_day"),
        ).select(F.lit(name).alias("table_name"), "row_count", "batch_days", "first_batch_day", "last_batch_day")
        out = row if out is None else out.unionByName(row)
    return out


# DuckDB reference SQL; each expects the models as views or CTEs.
CHECK_NOT_NULL_SQL = """
SELECT * FROM (
  SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name,
         CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM stg_customers
  UNION ALL SELECT 'stg_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_orders
  UNION ALL SELECT 'stg_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_orders
  UNION ALL SELECT 'stg_orders', 'status', count(*) FILTER (WHERE status IS NULL) FROM stg_orders
  UNION ALL SELECT 'stg_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
  UNION ALL SELECT 'stg_order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM stg_order_items
  UNION ALL SELECT 'stg_payments', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM stg_payments
  UNION ALL SELECT 'stg_payments', 'payment_method', count(*) FILTER (WHERE payment_method IS NULL) FROM stg_payments
  UNION ALL SELECT 'stg_events', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM stg_events
) WHERE null_rows > 0
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'stg_orders' AS table_name, 'status' AS column_name, status AS value, CAST(count(*) AS BIGINT) AS n_records
FROM stg_orders WHERE status IS NOT NULL
  AND status NOT IN ('placed', 'shipped', 'completed', 'returned', 'cancelled') GROUP BY status
UNION ALL
SELECT 'stg_events', 'event_type', event_type, count(*) FROM stg_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'search', 'add_to_cart', 'checkout')
GROUP BY event_type
UNION ALL
SELECT 'dim_products', 'price_tier', price_tier, count(*) FROM dim_products
WHERE price_tier NOT IN ('premium', 'standard', 'budget') GROUP BY price_tier
UNION ALL
SELECT 'dim_customers', 'ltv_quartile', CAST(ltv_quartile AS VARCHAR), count(*) FROM dim_customers
WHERE ltv_quartile NOT IN (1, 2, 3, 4) GROUP BY ltv_quartile
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT 'stg_orders' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS n_records
FROM stg_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'stg_order_items', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM stg_order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'stg_order_items', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM stg_order_items
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'stg_customers', 'country_code', country_code, count(*) FROM stg_customers
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM country_codes)
GROUP BY country_code
UNION ALL
SELECT 'stg_payments', 'payment_method', payment_method, count(*) FROM stg_payments
WHERE payment_method IS NOT NULL AND payment_method NOT IN (SELECT payment_method FROM payment_methods)
GROUP BY payment_method
"""

CHECK_POSITIVE_VALUE_SQL = """
SELECT 'stg_products' AS table_name, 'price' AS column_name, CAST(product_id AS VARCHAR) AS row_key,
       CAST(price AS DECIMAL(38,2)) AS value FROM stg_products WHERE price <= 0
UNION ALL
SELECT 'stg_order_items', 'quantity', CAST(order_item_id AS VARCHAR), CAST(quantity AS DECIMAL(38,2))
FROM stg_order_items WHERE quantity <= 0
UNION ALL
SELECT 'stg_payments', 'amount', CAST(payment_id AS VARCHAR), CAST(amount AS DECIMAL(38,2))
FROM stg_payments WHERE amount <= 0
"""

CHECK_ACCEPTED_RANGE_SQL = "SELECT order_id, order_revenue FROM fct_orders WHERE order_revenue < 0"

CHECK_BETWEEN_SQL = """
SELECT order_id, amount_paid FROM fct_orders WHERE amount_paid < 0 OR amount_paid > 10000.00
"""

CHECK_PAYMENTS_RECONCILE_SQL = """
SELECT o.order_id, o.order_revenue, p.total_amount AS amount_paid
FROM fct_orders o JOIN int_order_payments p ON o.order_id = p.order_id
WHERE abs(o.order_revenue - p.total_amount) > 0.01
"""

CHECK_EXPRESSION_SQL = """
SELECT order_id, ordered_at, updated_at FROM stg_orders WHERE NOT (updated_at >= ordered_at)
"""

CHECK_EQUAL_ROWCOUNT_SQL = """
SELECT count_fct_orders, count_stg_orders, count_fct_orders - count_stg_orders AS difference
FROM (SELECT CAST((SELECT count(*) FROM fct_orders) AS BIGINT) AS count_fct_orders,
             CAST((SELECT count(*) FROM stg_orders) AS BIGINT) AS count_stg_orders)
WHERE count_fct_orders <> count_stg_orders
"""

STORE_FAILURES_SQL = """
SELECT status AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM stg_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'completed', 'returned', 'cancelled')
GROUP BY status
"""

RUN_AUDIT_SQL = """
SELECT invocation_id, min(target_name) AS target_name, min(command) AS command,
       min(run_started_at) AS started_at,
       CAST(count(*) AS INTEGER) AS node_count,
       CAST(count(*) FILTER (WHERE status IN ('success', 'pass', 'warn')) AS INTEGER) AS ok_count,
       CAST(count(*) FILTER (WHERE status IN ('error', 'fail')) AS INTEGER) AS error_count
FROM run_results GROUP BY invocation_id
"""


def _load_summary_sql() -> str:
    names = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_payments",
             "raw_events", "customer_address_log", "order_status_log")
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(DISTINCT _batch_day) AS BIGINT) AS batch_days, "
        f"CAST(min(_batch_day) AS INTEGER) AS first_batch_day, "
        f"CAST(max(_batch_day) AS INTEGER) AS last_batch_day FROM {n}"
        for n in names
    )


LOAD_SUMMARY_SQL = _load_summary_sql()


def source_freshness_sql(now: str = "2029-12-30 00:00:00") -> str:
    """DuckDB reference SQL of ``source_freshness`` at a UTC instant."""
    latest = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, max(_synced_at) AS max_synced_at FROM {n}" for n in FRESHNESS_TABLES
    )
    errors = ", ".join(f"'{n}'" for n in ERROR_AFTER_HOURS)
    return f"""
SELECT table_name, max_synced_at, age_hours,
       CASE WHEN max_synced_at IS NULL THEN 'error'
            WHEN table_name IN ({errors}) AND age_hours > 72 THEN 'error'
            WHEN age_hours > {WARN_AFTER_HOURS} THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT table_name, max_synced_at,
         (epoch_us(TIMESTAMPTZ '{now}+00') - epoch_us(max_synced_at)) / 3600000000.0 AS age_hours
  FROM ({latest})
)
"""


def check_suite_sql() -> str:
    """DuckDB reference SQL of ``check_suite`` (expects the staging models)."""
    parts = []
    for table, col in STAGING_KEYS:
        parts.append((f"unique:{table}.{col}", "fail",
                      f"SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
                      f"GROUP BY {col} HAVING count(*) > 1)"))
    for table, col in STAGING_KEYS + REQUIRED_COLUMNS:
        parts.append((f"not_null:{table}.{col}", "fail", f"SELECT count(*) FROM {table} WHERE {col} IS NULL"))
    statuses = ", ".join(f"'{v}'" for v in ORDER_STATUSES)
    types = ", ".join(f"'{v}'" for v in EVENT_TYPES)
    parts.append(("accepted_values:stg_orders.status", "fail",
                  f"SELECT count(DISTINCT status) FROM stg_orders WHERE status NOT IN ({statuses})"))
    parts.append(("accepted_values:stg_events.event_type", "warn",
                  f"SELECT count(DISTINCT event_type) FROM stg_events WHERE event_type NOT IN ({types})"))
    rel = [
        ("stg_orders.customer_id", "stg_orders", "customer_id", "stg_customers", "customer_id"),
        ("stg_order_items.order_id", "stg_order_items", "order_id", "stg_orders", "order_id"),
        ("stg_customers.country_code", "stg_customers", "country_code", "country_codes", "country_code"),
        ("stg_payments.payment_method", "stg_payments", "payment_method", "payment_methods", "payment_method"),
    ]
    for name, child, col, parent, pcol in rel:
        parts.append((f"relationships:{name}", "fail",
                      f"SELECT count(DISTINCT {col}) FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
                      f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"))
    for table, col in POSITIVE_COLUMNS:
        parts.append((f"positive_value:{table}.{col}", "fail", f"SELECT count(*) FROM {table} WHERE {col} <= 0"))
    rows = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, CAST(({q}) AS BIGINT) AS failures, '{sev}' AS severity"
        for name, sev, q in parts
    )
    return (
        "SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status "
        f"FROM ({rows})"
    )
