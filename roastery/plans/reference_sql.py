"""DuckDB reference SQL for the models, composed into standalone statements.

Each model's SQL lives beside its Spark code; this module chains them as CTEs
in dependency order, so a statement reads only the raw tables (registered as
views under their own names).  Tests compare the Spark models with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from roastery.plans import intermediate, marts, staging

# The shop's known payment methods, in code-point order, as in the lookup.
PAYMENT_METHODS = ("bank_debit", "card", "instant_transfer", "store_credit", "voucher", "wallet")


def model_ctes(methods: Sequence[str] = PAYMENT_METHODS) -> list[tuple[str, str]]:
    """Every model as (name, SQL), dependencies first."""
    return [
        ("stg_customers", staging.STG_CUSTOMERS_SQL),
        ("stg_orders", staging.STG_ORDERS_SQL),
        ("stg_products", staging.STG_PRODUCTS_SQL),
        ("stg_order_items", staging.STG_ORDER_ITEMS_SQL),
        ("stg_payments", staging.STG_PAYMENTS_SQL),
        ("stg_events", staging.STG_EVENTS_SQL),
        ("int_order_items_enriched", intermediate.INT_ORDER_ITEMS_ENRICHED_SQL),
        ("int_order_payments", intermediate.int_order_payments_sql(methods)),
        ("order_totals", marts.ORDER_TOTALS_SQL),
        ("customer_orders", marts.CUSTOMER_ORDERS_SQL),
        ("customer_lifetime_value", marts.CUSTOMER_LIFETIME_VALUE_SQL),
        ("ltv_quartile", marts.LTV_QUARTILE_SQL),
        ("dim_customers", marts.DIM_CUSTOMERS_SQL),
        ("dim_products", marts.DIM_PRODUCTS_SQL),
        ("fct_orders", marts.FCT_ORDERS_SQL),
        ("fct_order_items", marts.FCT_ORDER_ITEMS_SQL),
        ("fct_events", marts.FCT_EVENTS_SQL),
        ("agg_daily_revenue", marts.AGG_DAILY_REVENUE_SQL),
    ]


def standalone(select_sql: str, methods: Sequence[str] = PAYMENT_METHODS, extra: Sequence[tuple[str, str]] = ()) -> str:
    """``select_sql`` preceded by every model, and the ``extra`` (name, SQL), as CTEs."""
    ctes = ",\n".join(f"{name} AS ({sql.strip()})" for name, sql in [*model_ctes(methods), *extra])
    return f"WITH {ctes}\n{select_sql.strip()}"


def model_sql(name: str, methods: Sequence[str] = PAYMENT_METHODS) -> str:
    """Standalone SQL of one model."""
    return standalone(f"SELECT * FROM {name}", methods)
