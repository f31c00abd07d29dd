"""Declared schemas of the raw sources, the lookups and the published models.

Raw tables are read with these schemas, never inferred: business times are
``timestamp_ntz``, landing time ``_synced_at`` a UTC ``timestamp`` and money
integer cents.  Model contracts are DDL strings so they read like the column
lists they describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Raw tables as the shop's replication lands them.
RAW_DDL = {
    "raw_customers": (
        "id bigint, first_name string, last_name string, email string, "
        "address string, city string, country_code string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, "
        "_synced_at timestamp, _batch_day int"
    ),
    "customer_address_log": (
        "log_id bigint, customer_id bigint, address string, city string, "
        "country_code string, updated_at timestamp_ntz, "
        "_synced_at timestamp, _batch_day int"
    ),
    "raw_products": (
        "id bigint, name string, category string, price_cents int, "
        "created_at timestamp_ntz, _synced_at timestamp, _batch_day int"
    ),
    "raw_orders": (
        "id bigint, customer_id bigint, status string, "
        "ordered_at timestamp_ntz, updated_at timestamp_ntz, "
        "_synced_at timestamp, _batch_day int"
    ),
    "order_status_log": (
        "log_id bigint, order_id bigint, status string, updated_at timestamp_ntz, "
        "_synced_at timestamp, _batch_day int"
    ),
    "raw_order_items": (
        "id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price_cents int, _synced_at timestamp, _batch_day int"
    ),
    "raw_payments": (
        "id bigint, order_id bigint, payment_method string, amount_cents int, "
        "paid_at timestamp_ntz, _synced_at timestamp, _batch_day int"
    ),
    "raw_events": (
        "id bigint, customer_id bigint, event_type string, page string, "
        "event_ts timestamp_ntz, _synced_at timestamp, _batch_day int"
    ),
    "run_results": (
        "result_id bigint, invocation_id string, target_name string, "
        "command string, run_started_at timestamp, node_id string, "
        "resource_type string, status string, execution_seconds double, "
        "rows_affected bigint, message string"
    ),
}

# Lookup tables (seeds) with their declared types.
SEED_DDL = {
    "country_codes": "country_code string, country_name string, region string",
    "payment_methods": (
        "payment_method string, display_name string, fee_percent decimal(5,2)"
    ),
}

# Published column contracts of the models.
MODEL_DDL = {
    "stg_customers": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "address string, city string, country_code string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, synced_at timestamp"
    ),
    "stg_orders": (
        "order_id bigint, customer_id bigint, status string, "
        "ordered_at timestamp_ntz, updated_at timestamp_ntz, synced_at timestamp"
    ),
    "stg_products": (
        "product_id bigint, product_name string, category string, "
        "price decimal(16,2), created_at timestamp_ntz"
    ),
    "stg_order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, "
        "quantity int, unit_price decimal(16,2)"
    ),
    "stg_payments": (
        "payment_id bigint, order_id bigint, payment_method string, "
        "amount decimal(16,2), paid_at timestamp_ntz"
    ),
    "stg_events": (
        "event_id bigint, customer_id bigint, event_type string, page string, "
        "event_ts timestamp_ntz"
    ),
    "dim_customers": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "city string, country_code string, country_name string, region string, "
        "customer_since timestamp_ntz, first_order_at timestamp_ntz, "
        "most_recent_order_at timestamp_ntz, number_of_orders bigint, "
        "lifetime_value decimal(38,2), ltv_quartile int"
    ),
    "dim_products": (
        "product_id bigint, product_name string, category string, "
        "price decimal(16,2), price_tier string, created_at timestamp_ntz"
    ),
    "fct_orders": (
        "order_id bigint, customer_id bigint, status string, "
        "ordered_at timestamp_ntz, updated_at timestamp_ntz, "
        "order_revenue decimal(38,2), item_count bigint, amount_paid decimal(38,2)"
    ),
    "fct_events": (
        "event_id bigint, customer_id bigint, event_type string, page string, "
        "event_ts timestamp_ntz, event_date date"
    ),
}


def struct(ddl: str) -> StructType:
    """Parse a column list written as DDL into a ``StructType``."""
    return StructType.fromDDL(ddl)


def raw_schema(name: str) -> StructType:
    """Declared schema of a raw source or lookup by its logical name."""
    if name in RAW_DDL:
        return struct(RAW_DDL[name])
    if name in SEED_DDL:
        return struct(SEED_DDL[name])
    raise KeyError(f"unknown source table {name!r}")


def model_schema(name: str) -> StructType:
    """Declared column contract of a published model."""
    return struct(MODEL_DDL[name])


def conform(df: DataFrame, model: str) -> DataFrame:
    """Project a stored table onto a model's declared columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in model_schema(model).fields])
