"""The shop's model graph over one landing root.

``Shop`` wires the pure model functions together in dependency order.  Each
property is a lazy DataFrame; nothing runs until an action, and Catalyst sees
the whole graph, pruning columns and pushing filters down to the Parquet
scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roastery.plans import intermediate, marts, staging
from roastery.sources.raw import Sources


class Shop:
    """Staging, intermediate and mart models of the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, sources: Sources | None = None):
        self.spark = spark
        self.root = root
        self.sources = sources or Sources(spark, root)

    def raw(self, name: str) -> DataFrame:
        return self.sources.table(name)

    # -- staging ---------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("raw_customers"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("raw_orders"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw("raw_products"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw("raw_order_items"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw("raw_payments"))

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw("raw_events"))

    # -- intermediate ------------------------------------------------------------
    @cached_property
    def payment_methods(self) -> list[str]:
        """Known payment methods, in code-point order, from the lookup."""
        return intermediate.distinct_values(self.raw("payment_methods"), "payment_method")

    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        return intermediate.int_order_items_enriched(
            self.stg_order_items, self.stg_orders, self.stg_products
        )

    @cached_property
    def int_order_payments(self) -> DataFrame:
        return intermediate.int_order_payments(self.stg_payments, self.payment_methods)

    # -- marts -------------------------------------------------------------------
    @cached_property
    def order_totals(self) -> DataFrame:
        return marts.order_totals(self.int_order_items_enriched)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return marts.customer_orders(self.stg_orders)

    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return marts.customer_lifetime_value(self.stg_orders, self.int_order_payments)

    @cached_property
    def ltv_quartile(self) -> DataFrame:
        return marts.ltv_quartile(self.stg_customers, self.customer_lifetime_value)

    @cached_property
    def customer_profiles(self) -> DataFrame:
        return marts.customer_profiles(
            self.stg_customers,
            self.raw("country_codes"),
            self.customer_orders,
            self.customer_lifetime_value,
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(
            self.stg_customers,
            self.raw("country_codes"),
            self.customer_orders,
            self.customer_lifetime_value,
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.order_totals, self.int_order_payments)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.int_order_items_enriched)

    @cached_property
    def fct_events(self) -> DataFrame:
        return marts.fct_events(self.raw("raw_events"))

    @cached_property
    def agg_daily_revenue(self) -> DataFrame:
        return marts.agg_daily_revenue(self.fct_orders)
