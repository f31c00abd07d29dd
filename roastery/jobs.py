"""Runnable jobs: one function per published query, taking (spark, root).

``root`` is the landing folder holding one Parquet table per raw source and
lookup.  Jobs that publish write to the session's warehouse
(``roastery.sources.storage.warehouse_for``) and return the published table;
the others return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import scd2
from roastery.operators.contracts import contract_check
from roastery.operators.microbatch import DayBatchedFact
from roastery.plans import analyses, behaviour, build, current, events, history, intermediate, mart_checks, marts, quality, staging
from roastery.plans.orders_incremental import OrderFact
from roastery.plans.shop import Shop
from roastery.schemas import conform, model_schema
from roastery.session import checkpoint_dir, small_tasks
from roastery.sources.raw import Sources, read_source, source_path
from roastery.sources.seeds import read_seed_parquet, stacked_lookups
from roastery.sources.storage import Warehouse, day_layout, warehouse_for

# Day 1 of the shop's landing calendar.
FIRST_DAY = "2029-10-01"
# Default clock (UTC) for grading source freshness.
FRESHNESS_CLOCK = "2029-12-30 00:00:00"
# Raw tables with landing metadata.
LANDED_TABLES = (
    "raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_payments",
    "raw_events", "customer_address_log", "order_status_log",
)


# -- staging -------------------------------------------------------------------
def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with title-cased names, lower-cased email and upper-cased country code."""
    return Shop(spark, root).stg_customers


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the status lower-cased; update and landing times kept."""
    return Shop(spark, root).stg_orders


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with the price in exact money."""
    return Shop(spark, root).stg_products


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the paid unit price in exact money; orphans kept."""
    return Shop(spark, root).stg_order_items


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with the method lower-cased and the amount in exact money."""
    return Shop(spark, root).stg_payments


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream rows renamed; anonymous events and every delivered copy kept."""
    return Shop(spark, root).stg_events


# -- intermediate --------------------------------------------------------------
def int_order_items_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Order lines joined to their order and product, with line revenue at the price paid."""
    return Shop(spark, root).int_order_items_enriched


def int_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the total paid and one amount column per known payment method."""
    return Shop(spark, root).int_order_payments


# -- marts ---------------------------------------------------------------------
def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per order with lines, its revenue and number of items."""
    return Shop(spark, root).order_totals


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, first and latest order time and order count, cancelled orders excluded."""
    return Shop(spark, root).customer_orders


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, payments on orders neither cancelled nor returned."""
    return Shop(spark, root).customer_lifetime_value


def ltv_quartile(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's lifetime value and spending quartile (1 = top spenders)."""
    return Shop(spark, root).ltv_quartile


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Build, check against the column contract, and publish in full."""
    shop = Shop(spark, root)
    published = warehouse_for(spark).publish(
        "dim_customers",
        shop.dim_customers,
        check=contract_check(model_schema("dim_customers"), ["customer_id"]),
    )
    return published


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with a price tier (premium, standard, budget)."""
    return Shop(spark, root).dim_products


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Build the order fact in full and store it by order month, where daily runs update it."""
    fact = OrderFact(warehouse_for(spark))
    fact.replace_all(Shop(spark, root).fct_orders)
    return fact.read()


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain fact keyed by a stable hash of order and product."""
    return Shop(spark, root).fct_order_items


def fct_events(spark: SparkSession, root: str) -> DataFrame:
    """Build the event fact in full, stored by ``event_date``, where daily runs replace recent days."""
    warehouse = warehouse_for(spark)
    rows = marts.fct_events(Sources(spark, root).table("raw_events"), keep_synced_at=True)
    warehouse.replace_all_partitions("fct_events", rows, "event_date")
    return conform(warehouse.read_partitioned("fct_events"), "fct_events")


def agg_daily_revenue(spark: SparkSession, root: str, on_configuration_change: str = "apply") -> DataFrame:
    """Recompute the daily revenue summary and store it (refresh on demand)."""
    return warehouse_for(spark).refresh(
        "agg_daily_revenue", Shop(spark, root).agg_daily_revenue, "marts.agg_daily_revenue",
        on_configuration_change,
    )


# -- reports -------------------------------------------------------------------
def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest lifetime value."""
    return analyses.top_customers(Shop(spark, root).dim_customers)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status, largest count first."""
    return analyses.status_distribution(Shop(spark, root).stg_orders)


def revenue_by_region_week(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per customer region and Monday-based week."""
    shop = Shop(spark, root)
    regions = analyses.customer_regions(shop.stg_customers, shop.raw("country_codes"))
    return analyses.revenue_by_region_week(shop.fct_orders, regions)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every day from the first to the last order date."""
    return analyses.date_spine(Shop(spark, root).raw("raw_orders"), "ordered_at")


def daily_revenue_filled(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue on a complete calendar, days without orders as zeros."""
    shop = Shop(spark, root)
    spine = analyses.date_spine(shop.stg_orders, "ordered_at")
    return analyses.daily_revenue_filled(spine, shop.agg_daily_revenue)


def category_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and orders per product category and order day."""
    shop = Shop(spark, root)
    return analyses.category_revenue_daily(shop.fct_order_items, shop.stg_orders)


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per product category and calendar month."""
    shop = Shop(spark, root)
    return analyses.revenue_by_category_month(shop.fct_order_items, shop.stg_orders)


def node_timings(spark: SparkSession, root: str) -> DataFrame:
    """Per build node, runs that executed it and its mean and slowest time."""
    return analyses.node_timings(Sources(spark, root).table("run_results"))


def payment_fees_daily(spark: SparkSession, root: str) -> DataFrame:
    """Payments, amount and processing fees per known method and payment day."""
    shop = Shop(spark, root)
    return analyses.payment_fees_daily(shop.stg_payments, shop.raw("payment_methods"))


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, distinct signed-in customers, events and anonymous events."""
    return analyses.daily_active_customers(Shop(spark, root).fct_events)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, an estimate of distinct signed-in customers (about 1% error)."""
    return analyses.approx_daily_visitors(Shop(spark, root).fct_events)


def approx_ltv_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of customer lifetime value."""
    shop = Shop(spark, root)
    values = marts.customer_values(shop.stg_customers, shop.customer_lifetime_value)
    return analyses.approx_quantiles(values, "lifetime_value")


def event_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, signed-in customers reaching view, search, cart and checkout."""
    return analyses.event_funnel_daily(Shop(spark, root).fct_events)


def event_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of signed-in customers, split where they paused for more than half an hour."""
    return behaviour.event_sessions(Shop(spark, root).fct_events)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many first-time buyers of a week order again in each later week, and what they spend."""
    return behaviour.customer_retention(Shop(spark, root).fct_orders)


def revenue_report_as_of(spark: SparkSession, root: str, day: int = 45) -> DataFrame:
    """Weekly revenue by region as reported after landing day ``day``, beside today's figures."""
    return behaviour.revenue_report_as_of(spark, root, day)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status transitions of orders with their count and mean duration in hours."""
    return analyses.order_status_transitions(Shop(spark, root).raw("order_status_log"))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, events that landed on time, a day late, or later."""
    return analyses.late_event_report(Shop(spark, root).raw("raw_events"), FIRST_DAY)


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once, with copies, landings and delivery span."""
    return analyses.duplicate_events(Shop(spark, root).raw("raw_events"))


def union_relations(spark: SparkSession, root: str) -> DataFrame:
    """Current orders and logged status versions stacked by column name."""
    shop = Shop(spark, root)
    return analyses.union_relations(
        [("raw_orders", shop.raw("raw_orders")), ("order_status_log", shop.raw("order_status_log"))],
        ["id", "log_id", "order_id", "customer_id", "status", "ordered_at", "updated_at",
         "_synced_at", "_batch_day"],
    )


def column_values(spark: SparkSession, root: str, fallback: tuple[str, ...] = ()) -> DataFrame:
    """Ordered distinct payment methods of the lookup, numbered from 1 (``fallback`` when empty)."""
    return intermediate.column_values(Shop(spark, root).raw("payment_methods"), "payment_method", fallback)


def dev_row_limit(
    spark: SparkSession, root: str, target: str = "dev", enabled: bool = True, row_limit: int = 1000
) -> DataFrame:
    """The clickstream staging view, capped at ``row_limit`` rows in flagged development runs."""
    return staging.limit_in_dev(Shop(spark, root).stg_events, target, enabled, row_limit)


# -- checks --------------------------------------------------------------------
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Columns that must be filled and hold NULLs, with NULL row counts."""
    return quality.check_not_null(Shop(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the allowed sets of the enumerated columns."""
    return quality.check_accepted_values(Shop(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Child key values without a parent row."""
    return quality.check_relationships(Shop(spark, root))


def check_positive_value(spark: SparkSession, root: str) -> DataFrame:
    """Prices, quantities and payment amounts at or below zero."""
    return quality.check_positive_value(Shop(spark, root))


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Orders with negative revenue."""
    return quality.check_accepted_range(Shop(spark, root).fct_orders)


def check_between(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose paid amount lies outside 0 to 10,000."""
    return quality.check_between(Shop(spark, root).fct_orders)


def check_payments_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders whose item revenue and payments differ by more than a cent."""
    shop = Shop(spark, root)
    return quality.check_payments_reconcile(shop.fct_orders, shop.int_order_payments)


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose last update precedes their placement."""
    return quality.check_expression(Shop(spark, root).stg_orders)


def check_equal_rowcount(spark: SparkSession, root: str) -> DataFrame:
    """A row only when the order fact and staged orders differ in size."""
    shop = Shop(spark, root)
    return quality.check_equal_rowcount(shop.fct_orders, shop.stg_orders)


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every configured check with its failure count and pass, warn or fail."""
    return quality.check_suite(Shop(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values of columns that must be unique, with their number of rows; computed at once."""
    checkpoint_dir(spark)
    with small_tasks(spark):
        return mart_checks.check_unique(Shop(spark, root)).checkpoint()


def check_marts(spark: SparkSession, root: str) -> DataFrame:
    """Every check on the marts with its failure count and status."""
    shop = Shop(spark, root)
    tables = {name: getattr(shop, name) for name in mart_checks.MART_KEYS}
    return mart_checks.check_marts(tables, shop.int_order_payments, shop.stg_customers)


def check_recent_orders(spark: SparkSession, root: str, today: dt.date = dt.date(2029, 12, 30)) -> DataFrame:
    """Orders of the 30 days before ``today`` that break a rule of the order fact."""
    shop = Shop(spark, root)
    return mart_checks.check_recent_orders(shop.fct_orders, shop.stg_customers, today)


def store_failures(spark: SparkSession, root: str) -> DataFrame:
    """Store the failing order statuses as a table, replaced on every run."""
    failures = quality.order_status_failures(Shop(spark, root).stg_orders)
    return warehouse_for(spark).publish(quality.STORED_FAILURES_TABLE, failures)


def source_freshness(spark: SparkSession, root: str, now: str = FRESHNESS_CLOCK) -> DataFrame:
    """Each source graded pass, warn or error by the age of its latest landing."""
    sources = Sources(spark, root)
    return quality.source_freshness({t: sources.table(t) for t in quality.FRESHNESS_TABLES}, now)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and landing days of every raw table."""
    sources = Sources(spark, root)
    return quality.load_summary({t: sources.table(t) for t in LANDED_TABLES})


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Roll node results up per invocation and append them to the run log."""
    audit = quality.run_audit(Sources(spark, root).table("run_results"))
    warehouse = warehouse_for(spark)
    # Stage the roll-up once, so the rows appended and the rows returned carry
    # the same finish time.
    staged = warehouse.publish("run_audit_batch", audit)
    warehouse.append("run_log", staged)
    return staged


def source_scan(spark: SparkSession, root: str, name: str = "raw_orders") -> DataFrame:
    """A raw table read with its declared schema, rows unchanged."""
    return read_source(spark, root, name, check_all_files=True)


def seed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load both lookups with declared types, replacing earlier contents."""
    warehouse = warehouse_for(spark)
    countries = warehouse.publish("country_codes", read_seed_parquet(spark, source_path(root, "country_codes"), "country_codes"))
    methods = warehouse.publish("payment_methods", read_seed_parquet(spark, source_path(root, "payment_methods"), "payment_methods"))
    return stacked_lookups(countries, methods)


# -- history -------------------------------------------------------------------
def _customer_history(spark: SparkSession, root: str) -> DataFrame:
    log = Sources(spark, root).table("customer_address_log")
    return history.snap_customers(log, last_run=history.last_landed_day(log))


def _order_status_history(spark: SparkSession, root: str) -> DataFrame:
    log = Sources(spark, root).table("order_status_log")
    return history.snap_order_status(log, last_run=history.last_landed_day(log))


def _history_store(spark: SparkSession, root: str) -> Warehouse:
    """Where the histories of one landing folder are kept, apart from those of other folders."""
    return Warehouse(spark, f"{warehouse_for(spark).root}/history-{hashlib.md5(root.rstrip('/').encode()).hexdigest()}")


def snap_customers(spark: SparkSession, root: str) -> DataFrame:
    """The stored address history after one more snapshot run; the first call replays the daily runs."""
    return build.capture_customers(spark, root, _history_store(spark, root))


def snap_order_status(spark: SparkSession, root: str) -> DataFrame:
    """The stored status history after one more snapshot run; the first call replays the daily runs."""
    return build.capture_order_statuses(spark, root, _history_store(spark, root))


def scd2_current(spark: SparkSession, root: str) -> DataFrame:
    """The current address version of every customer."""
    return scd2.current_versions(_customer_history(spark, root))


def scd2_open_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Customer address history with open versions ending at 9999-12-31."""
    return scd2.with_open_sentinel(_customer_history(spark, root))


def scd2_as_of(spark: SparkSession, root: str, t: dt.datetime = history.AS_OF) -> DataFrame:
    """Customer addresses as they stood at ``t``, flagged when later superseded."""
    return scd2.as_of(_customer_history(spark, root), t)


def scd2_as_of_summary(spark: SparkSession, root: str, t: dt.datetime = history.AS_OF) -> DataFrame:
    """Customers with an address version valid at ``t``, and how many were later superseded."""
    return history.as_of_summary(scd2.as_of(_customer_history(spark, root), t))


def customer_move_history(spark: SparkSession, root: str) -> DataFrame:
    """Numbered address timelines of customers who moved."""
    return history.customer_move_history(_customer_history(spark, root))


def order_lifecycle_history(spark: SparkSession, root: str) -> DataFrame:
    """Numbered status timelines of orders with at least three versions."""
    return history.order_lifecycle_history(_order_status_history(spark, root))


def orders_with_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the customer address version valid when it was placed."""
    shop = Shop(spark, root)
    return history.orders_with_customer_version(
        shop.stg_orders, history.snap_customers(shop.raw("customer_address_log"))
    )


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose current status differs from the status rebuilt from the change log."""
    shop = Shop(spark, root)
    return history.table_diff(shop.stg_orders, shop.raw("order_status_log"))


def reconcile_sources(spark: SparkSession, root: str, day: int = 75) -> DataFrame:
    """Orders and customers, stored by key and updated in place up to landing day ``day``."""
    warehouse = Warehouse(spark, f"{warehouse_for(spark).root}/current-{uuid.uuid4().hex}")
    return current.reconcile_sources(Sources(spark, root), warehouse, day)


# -- event day batches ---------------------------------------------------------
def _event_fact(spark: SparkSession, name: str) -> DayBatchedFact:
    return DayBatchedFact(
        warehouse_for(spark), name,
        lambda rows: events.event_batches(rows, keep_synced_at=True),
        "event_ts", "event_date", "event_id",
    )


def fct_events_microbatch(
    spark: SparkSession, root: str, begin: dt.date = events.BEGIN, now: dt.datetime = events.NOW
) -> DataFrame:
    """First build of the event fact as one replaceable batch per event day."""
    fact = _event_fact(spark, "fct_events_microbatch")
    fact.build_window(Sources(spark, root).table("raw_events"), begin, now)
    return conform(fact.read(), "fct_events")


def _store_lookback_replay(spark: SparkSession, root: str, name: str) -> DayBatchedFact:
    fact = _event_fact(spark, name)
    raw = Sources(spark, root).table("raw_events")
    last = history.last_landed_day(raw)
    replay = events.lookback_replay(raw, last_run=last, keep_synced_at=True)
    spark_days = [d.isoformat() for d in events.replayed_days(last_run=last)]
    # Staged once, so finding the filled days reads the written rows instead
    # of deduplicating the whole clickstream a second time.
    staged, folder = fact.warehouse.stage(name, replay)
    fact.warehouse.replace_partitions(
        name, day_layout(staged, "event_date"), "event_date", window_values=spark_days
    )
    fact.warehouse.fs.remove_tree(folder)
    return fact


def fct_events_lookback(spark: SparkSession, root: str) -> DataFrame:
    """The event fact after the daily runs with a one-day lookback."""
    fact = _store_lookback_replay(spark, root, "fct_events_lookback")
    return conform(fact.read(), "fct_events")


def fct_events_backfill(
    spark: SparkSession, root: str,
    start: dt.date = dt.date(2029, 11, 1), end: dt.date = dt.date(2029, 11, 8),
) -> DataFrame:
    """Backfill ``[start, end)`` of the daily-run event fact; other days untouched."""
    fact = _store_lookback_replay(spark, root, "fct_events_backfill")
    fact.backfill(Sources(spark, root).table("raw_events"), start, end)
    return conform(fact.read(), "fct_events")


# -- orchestrated runs ---------------------------------------------------------
def full_build(spark: SparkSession, root: str) -> DataFrame:
    """Build everything from the raw tables into the session's warehouse; failed checks are reported and block nothing."""
    return build.full_build(spark, root, warehouse_for(spark), block_on_failures=False)
