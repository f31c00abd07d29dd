"""What daily runs keep by key, so that a run reads and rewrites what its day touched.

Landed rows are stored twice: by landing day, as they came, and here in folders
of neighbouring keys, one row per key, where an order's lines and payments lie
beside those of its neighbours.  A day's marts then follow from the keys that
the day brought, including orders whose lines, payments or products came late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.functions.money import MONEY
from roastery.plans import intermediate, marts, staging
from roastery.plans.current import LOGGED, SourceCopy
from roastery.plans.orders_incremental import OrderFact, delta_facts, order_month
from roastery.plans.shop import Shop
from roastery.schemas import raw_schema
from roastery.sources.keyed import WIDTH, KeyedTable, reconcile
from roastery.sources.landing import latest_per_key
from roastery.sources.raw import Sources
from roastery.sources.storage import Warehouse

# Landed tables kept by key, and the column that orders their folders.
KEPT = {"raw_orders": "id", "raw_customers": "id", "raw_order_items": "order_id", "raw_payments": "order_id"}


class DailyTables(Sources):
    """The raw tables as they stand after the last day taken in, found by key."""

    def __init__(self, spark: SparkSession, landing_root: str, warehouse: Warehouse, width: int = WIDTH):
        super().__init__(spark, landing_root)
        self.landed = warehouse
        store = Warehouse(spark, f"{warehouse.root}/by_key")
        self.rows = {name: KeyedTable(store, f"{name}_rows", near=near, width=width) for name, near in KEPT.items()}
        self.states = {logged.name: SourceCopy(store, logged, width) for logged in LOGGED}

    def _landed(self, name: str, day: int, only: bool) -> DataFrame:
        """Rows of a table that landed up to ``day``, or only on it."""
        landed = F.col("_batch_day")
        rows = self.landed.read_partitioned(name).where(landed == day if only else landed <= day)
        return rows.select(*raw_schema(name).fieldNames())

    def steps(self, day: int) -> dict[str, Callable[[], int | None]]:
        """The independent steps that take in a landed day, by the raw table each reads.

        What is not stored yet is built from all days landed so far.
        """

        def keep(name: str) -> int | None:
            table = self.rows[name]
            rows = self._landed(name, day, only=table.exists())
            if not table.exists():
                table.replace_all(_latest(rows).withColumn("_seen__synced_at", F.col("_synced_at")))
                return None
            if table.near == table.key:
                return reconcile(table, rows, ["_synced_at"], day)
            # Lines and payments never change; those of a day landed again replace themselves.
            latest, folder = table.warehouse.stage(table.name, _latest(rows).withColumn("_seen__synced_at", F.col("_synced_at")))
            count = latest.count()
            if count:
                table.replace(latest, latest)
            table.warehouse.fs.remove_tree(folder)
            return count

        def follow(copy: SourceCopy) -> int | None:
            if copy.table.exists():
                return copy.apply_day(self._landed(copy.logged.log, day, only=True), day)
            copy.start(self._landed(copy.logged.log, day, only=False), day)
            return None

        steps: dict[str, Callable[[], int | None]] = {name: lambda n=name: keep(n) for name in self.rows}
        return steps | {copy.logged.log: lambda c=copy: follow(c) for copy in self.states.values()}

    def current(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Rows of a table kept by key, all or those near ``keys``; logged columns stand as their log leaves them."""
        table = self.rows[name]
        columns = raw_schema(name).fieldNames()
        rows = (table.read() if keys is None else table.near_keys(keys)).select(*columns)
        if name not in self.states or not self.states[name].table.exists():
            return rows
        copy = self.states[name]
        known = copy.read() if keys is None else copy.table.near_keys(keys)
        followed = (*copy.logged.tracked, "updated_at", "_synced_at")
        known = known.select("id", F.struct(*followed).alias("_state"))
        both = rows.join(known, "id", "left")
        return both.select(*[
            F.when(F.col("_state").isNotNull(), F.col(f"_state.{c}")).otherwise(F.col(c)).alias(c) if c in followed else F.col(c) for c in columns
        ])

    def table(self, name: str) -> DataFrame:
        if name in self.rows:
            return self.current(name)
        if name == "raw_products":
            return _latest(self.landed.read_partitioned(name).select(*raw_schema(name).fieldNames()))
        return super().table(name)

    def touched_orders(self, day: int) -> DataFrame:
        """Ids (order_id) of the orders whose fact rows the landed ``day`` may change."""
        ids = [self._landed("raw_orders", day, only=True).select(F.col("id").alias("order_id"))]
        ids += [self._landed(n, day, only=True).select("order_id") for n in ("order_status_log", "raw_order_items", "raw_payments")]
        products = self._landed("raw_products", day, only=True).select(F.col("id").alias("product_id"))
        if not products.isEmpty():  # rare: the lines that waited for a product, or show its old name
            ids.append(self.rows["raw_order_items"].read().join(products.distinct(), "product_id", "left_semi").select("order_id"))
        return reduce(DataFrame.unionByName, ids).where("order_id IS NOT NULL").distinct()


def _latest(rows: DataFrame) -> DataFrame:
    """Each id's last landed row."""
    return latest_per_key(rows, "id", ["_synced_at", "_batch_day"], [c for c in rows.columns if c != "id"]).select(*rows.columns)


class OrderMarts:
    """The stored marts that follow from orders, updated for the orders a day touched."""

    def __init__(self, tables: DailyTables, warehouse: Warehouse, touched: DataFrame, methods: list[str], width: int = WIDTH):
        self.tables, self.warehouse, self.touched, self.methods = tables, warehouse, touched, methods
        self.fact = OrderFact(warehouse)
        self.lines = line_fact(warehouse, width)
        orders = touched.select(F.col("order_id").alias("id"))
        self.orders = staging.stg_orders(tables.current("raw_orders", orders))
        self.items = staging.stg_order_items(tables.current("raw_order_items", touched))
        self.payments = staging.stg_payments(tables.current("raw_payments", touched))
        self.products = staging.stg_products(tables.table("raw_products"))

    def whole(self) -> Shop:
        """All models over the tables as they stand."""
        return Shop(self.tables.spark, self.tables.root, self.tables)

    def update_orders(self) -> int:
        """Replace the touched orders' fact rows; a fact that is not stored yet is built whole."""
        if not self.fact.exists():
            self.fact.replace_all(self.whole().fct_orders)
            return self.fact.read().count()
        fresh = delta_facts(self.orders, self.items, self.products, self.payments, self.methods).withColumn("order_month", order_month())
        fresh, folder = self.warehouse.stage(self.fact.name, fresh)
        rows = fresh.count()
        self.warehouse.delete_insert_partitions(self.fact.name, fresh, "order_id", "order_month", moves=False)
        self.warehouse.fs.remove_tree(folder)
        return rows

    def update_revenue(self) -> int:
        """Sum up the days again that lie in a month with a touched order; other days stay."""
        fact = self.warehouse.read_partitioned(self.fact.name)
        if self.warehouse.exists("agg_daily_revenue"):
            months = [r[0] for r in self.orders.select(order_month()).distinct().collect()]

            def touched(month: Column) -> Column:
                known = month.isin([m for m in months if m is not None])
                return F.when(month.isNull(), F.lit(None in months)).otherwise(known)

            stored = self.warehouse.read("agg_daily_revenue").where(~touched(order_month("order_date")))
            revenue = stored.unionByName(marts.agg_daily_revenue(fact.where(touched(F.col("order_month")))))
        else:
            revenue = marts.agg_daily_revenue(fact)
        return self.warehouse.publish("agg_daily_revenue", revenue).count()

    def update_lines(self) -> int:
        """Replace the touched orders' lines in the line fact, or build it whole if it is not stored yet."""
        if not self.lines.exists():
            self.lines.replace_all(self.whole().fct_order_items)
            return self.lines.read().count()
        rows = marts.fct_order_items(intermediate.int_order_items_enriched(self.items, self.orders, self.products))
        rows, folder = self.warehouse.stage(self.lines.name, rows)
        self.lines.replace(self.touched, rows)
        count = rows.count()
        self.warehouse.fs.remove_tree(folder)
        return count


def line_fact(warehouse: Warehouse, width: int = WIDTH) -> KeyedTable:
    """The line fact, stored so that an order's lines are found by its id."""
    return KeyedTable(warehouse, "fct_order_items", key="order_id", width=width)


def dim_customers(tables: DailyTables, fact: DataFrame) -> DataFrame:
    """The customer dimension from current customers and the stored order fact, which already holds what each order paid."""
    kept = fact.where(~F.col("status").isin("cancelled", "returned"))
    value = kept.groupBy("customer_id").agg(F.sum("amount_paid").cast(MONEY).alias("lifetime_value"))
    customers = staging.stg_customers(tables.table("raw_customers"))
    return marts.dim_customers(customers, tables.table("country_codes"), marts.customer_orders(fact), value)


class LandedEvents:
    """The landed clickstream, with a small table of the event days that each landing day holds."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.name = "raw_events__event_days"

    def note(self, day: int) -> None:
        """Note the event days of landing day ``day``, and of earlier ones not noted yet."""
        rows = self.warehouse.read_partitioned("raw_events").where(F.col("_batch_day") <= day)
        if self.warehouse.has_partitions(self.name):
            noted = [r[0] for r in self.warehouse.read_partitioned(self.name).select("_batch_day").distinct().collect() if r[0] != day]
            rows = rows.where(~F.col("_batch_day").isin(noted))
        found = rows.select("_batch_day", F.to_date("event_ts").alias("event_date")).distinct()
        self.warehouse.replace_partitions(self.name, found.coalesce(1), "_batch_day")

    def window(self, start: dt.date, end: dt.date) -> DataFrame:
        """Landed rows from the landing days that hold events of ``[start, end)``, however late they came."""
        inside = F.col("event_date").between(start, end - dt.timedelta(days=1))
        days = [r[0] for r in self.warehouse.read_partitioned(self.name).where(inside).select("_batch_day").distinct().collect()]
        return self.warehouse.read_partitioned("raw_events").where(F.col("_batch_day").isin(days)).select(*raw_schema("raw_events").fieldNames())
