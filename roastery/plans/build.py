"""Orchestrated runs: the full build and the daily incremental run.

Models call each other directly; the order here is the dependency order.  A
run records one result per node (model, check, snapshot or load step) and
appends them, and their audit roll-up, to logs in the warehouse.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import scd2
from roastery.operators.contracts import contract_check
from roastery.operators.microbatch import DayBatchedFact, lookback_window
from roastery.plans import daily, history, mart_checks, marts, orders_incremental, quality, staging
from roastery.plans import events as event_plans
from roastery.plans.shop import Shop
from roastery.schemas import model_schema, raw_schema
from roastery.sources.landing import RawTables, latest_per_key
from roastery.sources.raw import Sources
from roastery.sources.storage import Warehouse

# Independent steps of a run are submitted from this many threads; Spark
# schedules their jobs side by side.
THREADS = 4

RESULT_DDL = (
    "result_id bigint, invocation_id string, target_name string, command string, "
    "run_started_at timestamp, node_id string, resource_type string, status string, "
    "execution_seconds double, rows_affected bigint, message string"
)

# Staging tables each published mart reads.
MART_UPSTREAM = {
    "dim_products": ("stg_products",),
    "fct_order_items": ("stg_order_items", "stg_orders", "stg_products"),
    "fct_orders": ("stg_orders", "stg_order_items", "stg_products", "stg_payments"),
    "dim_customers": ("stg_customers", "stg_orders", "stg_payments"),
    "fct_events": ("stg_events",),
    "agg_daily_revenue": ("fct_orders", "stg_orders", "stg_order_items", "stg_products", "stg_payments"),
}

# Raw tables with their row key, as stored by landing day.
RAW_KEYS = {
    "raw_customers": "id", "raw_products": "id", "raw_orders": "id", "raw_order_items": "id",
    "raw_payments": "id", "raw_events": "id", "customer_address_log": "log_id",
    "order_status_log": "log_id",
}


@dataclass
class RunLog:
    """Node results of one invocation."""

    command: str
    target: str = "prod"
    invocation_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    rows: list[tuple] = field(default_factory=list)

    def record(self, node: str, kind: str, status: str, seconds: float | None,
               affected: int | None = None, message: str | None = None) -> None:
        self.rows.append((node, kind, status, seconds, affected, message))

    def timed(self, node: str, kind: str, step: Callable[[], int | None]) -> bool:
        """Run ``step``; record success with its row count, or the error.

        A failing node is logged and reported, not raised, so independent
        nodes of the run still complete; callers skip its dependents.
        """
        t0 = time.monotonic()
        try:
            affected = step()
        except Exception as err:
            kind_of = type(err).__name__
            self.record(node, kind, "error", time.monotonic() - t0, None, f"{kind_of}: {err}")
            return False
        self.record(node, kind, "success", time.monotonic() - t0, affected)
        return True

    def frame(self, spark: SparkSession) -> DataFrame:
        base = int(self.invocation_id[:10], 16) * 1000
        data = [
            (base + i, self.invocation_id, self.target, self.command, self.started_at, *r)
            for i, r in enumerate(self.rows)
        ]
        return spark.createDataFrame(data, RESULT_DDL)

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Append the node results and their audit row to the run logs."""
        results = self.frame(warehouse.spark)
        warehouse.append("run_results", results)
        warehouse.append("run_log", quality.run_audit(results))
        return results


def run_parallel(steps: list[Callable[[], object]], threads: int = THREADS) -> None:
    """Run independent steps from a thread pool and wait for all of them."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def _rows(df: DataFrame) -> int:
    """Row count of a written table, answered from Parquet footers."""
    return df.count()


def _full_order_fact(warehouse: Warehouse, shop: Shop) -> int:
    fact = orders_incremental.OrderFact(warehouse)
    fact.replace_all(shop.fct_orders)
    return _rows(fact.read())


def _full_line_fact(warehouse: Warehouse, shop: Shop) -> int:
    fact = daily.line_fact(warehouse)
    fact.replace_all(shop.fct_order_items)
    return _rows(fact.read())


def _full_event_fact(warehouse: Warehouse, shop: Shop) -> int:
    rows = marts.fct_events(shop.raw("raw_events"), keep_synced_at=True)
    warehouse.replace_all_partitions("fct_events", rows, "event_date")
    return _rows(warehouse.read_partitioned("fct_events"))


def full_build(
    spark: SparkSession, root: str, warehouse: Warehouse, block_on_failures: bool = True,
    threads: int = THREADS, land: bool = False, sources: Sources | None = None,
) -> DataFrame:
    """Build staging views, run the checks, publish the marts, log the run.

    Staging models are temporary views.  The configured checks then run in
    one job; a mart whose staging inputs failed a ``fail`` check is skipped
    (``block_on_failures``), while warnings never block.  Marts are published
    by staged swap; the customer dimension under its column contract.
    With ``land`` the raw tables' landed days are stored in the warehouse too,
    where daily runs go on from them.  The raw tables are read through
    ``sources``, by default from ``root``.
    Snapshots are history and are not rebuilt here.  Independent marts are
    built from ``threads`` threads.  Returns the node results.
    """
    log = RunLog("build")
    sources = sources or Sources(spark, root)
    shop = Shop(spark, root, sources)
    for name in ("stg_customers", "stg_orders", "stg_products", "stg_order_items", "stg_payments", "stg_events"):
        log.timed(name, "model", lambda n=name: getattr(shop, n).createOrReplaceTempView(n))

    t0 = time.monotonic()
    report = quality.check_suite(shop).collect()
    per_check = (time.monotonic() - t0) / max(len(report), 1)
    blocked: set[str] = set()
    for r in report:
        log.record(r["check_name"], "test", r["status"], per_check, r["failures"])
        if r["status"] == "fail":
            blocked.add(r["check_name"].split(":", 1)[1].split(".", 1)[0])
    # Checks configured to keep their failing rows store them for inspection.
    log.timed("store_failures:accepted_values:stg_orders.status", "test", lambda: _rows(
        warehouse.publish(quality.STORED_FAILURES_TABLE, quality.order_status_failures(shop.stg_orders))
    ))

    builders: dict[str, Callable[[], int]] = {
        "dim_products": lambda: _rows(warehouse.publish("dim_products", shop.dim_products)),
        "fct_order_items": lambda: _full_line_fact(warehouse, shop),
        "fct_orders": lambda: _full_order_fact(warehouse, shop),
        "dim_customers": lambda: _rows(warehouse.publish(
            "dim_customers", shop.dim_customers,
            check=contract_check(model_schema("dim_customers"), ["customer_id"]),
        )),
        "fct_events": lambda: _full_event_fact(warehouse, shop),
        "agg_daily_revenue": lambda: _rows(warehouse.publish(
            "agg_daily_revenue", marts.agg_daily_revenue(orders_incremental.OrderFact(warehouse).read())
        )),
    }
    failed: set[str] = set()

    def run_model(name: str) -> None:
        upstream = set(MART_UPSTREAM[name])
        if block_on_failures and upstream & blocked:
            log.record(name, "model", "skipped", None, None, "upstream checks failed: " + ", ".join(sorted(upstream & blocked)))
            failed.add(name)
            return
        if name == "agg_daily_revenue" and "fct_orders" in failed:
            log.record(name, "model", "skipped", None, None, "upstream fct_orders not built")
            failed.add(name)
            return
        if not log.timed(name, "model", builders[name]):
            failed.add(name)

    if land:
        # One range of days for all tables: a day that brought a table no rows is loaded, too.
        last = max(history.last_landed_day(sources.table(name)) for name in RAW_KEYS)

        def land_all(name: str, key: str) -> None:
            RawTables(warehouse, key_col=key).land_bulk(name, sources.table(name), range(1, last + 1))

        run_parallel([lambda n=n, k=k: log.timed(f"load:{n}", "load", lambda: land_all(n, k)) for n, k in RAW_KEYS.items()], threads)

    first_wave = [n for n in builders if n != "agg_daily_revenue"]
    run_parallel([lambda n=n: run_model(n) for n in first_wave], threads)

    def check_built(names: list[str]) -> None:
        """Check the published marts; a failing order fact holds back the revenue table."""
        partitioned = ("fct_orders", "fct_events")
        tables = {n: warehouse.read_partitioned(n) if n in partitioned else warehouse.read(n) for n in names if n not in failed}
        if not tables:
            return
        t0 = time.monotonic()
        found = mart_checks.check_marts(tables, shop.int_order_payments, shop.stg_customers).collect()
        for r in found:
            log.record(r["check_name"], "test", r["status"], (time.monotonic() - t0) / len(found), r["failures"])
            if r["status"] == "fail":
                blocked.add(r["check_name"].split(":", 1)[1].split(".", 1)[0])

    check_built(first_wave)
    run_model("agg_daily_revenue")
    check_built(["agg_daily_revenue"])
    return log.publish(warehouse)


def stored_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The published marts, by name."""
    return {name: warehouse.read_partitioned(name) for name in MART_UPSTREAM if warehouse.has_partitions(name)}


def land_day(sources: Sources, warehouse: Warehouse, day: int, log: RunLog, threads: int = THREADS) -> None:
    """Land one day of every raw table into the warehouse's raw area, tables side by side."""
    steps = []
    for name, key in RAW_KEYS.items():
        tables = RawTables(warehouse, key_col=key)
        steps.append(lambda n=name, t=tables: log.timed(f"load:{n}", "load", lambda: t.land(n, sources.table(n), day)))
    run_parallel(steps, threads)


# Raw tables whose rows change in place at the source.
MUTABLE = ("raw_orders", "raw_customers")
# What each step of the daily run reads.
ORDER_TABLES = ("raw_orders", "order_status_log", "raw_order_items", "raw_payments", "raw_products")
RUN_UPSTREAM = {
    "fct_orders": ORDER_TABLES,
    "fct_order_items": ORDER_TABLES,
    "fct_events": ("raw_events",),
    "dim_products": ("raw_products",),
    "dim_customers": (*ORDER_TABLES, "raw_customers", "customer_address_log"),
}


class LandedSources(Sources):
    """Raw tables from the warehouse's landed copies; lookups from the landing root."""

    def __init__(self, spark: SparkSession, landing_root: str, warehouse: Warehouse):
        super().__init__(spark, landing_root)
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        if name in RAW_KEYS:
            columns = raw_schema(name).fieldNames()
            rows = self.warehouse.read_partitioned(name).select(*columns)
            if name in MUTABLE:  # a changed row lands again; its last landing is the current row
                rows = latest_per_key(rows, "id", ["_synced_at", "_batch_day"], [c for c in columns if c != "id"]).select(*columns)
            return rows
        return super().table(name)


def raw_shop(spark: SparkSession, warehouse: Warehouse, landing_root: str) -> Shop:
    """A ``Shop`` over the warehouse's landed raw tables."""
    return Shop(spark, landing_root, LandedSources(spark, landing_root, warehouse))


def incremental_run(
    spark: SparkSession,
    landing_root: str,
    warehouse: Warehouse,
    day: int,
    first_day: dt.date = event_plans.FIRST_DAY,
    lookback: int = event_plans.LOOKBACK,
    threads: int = THREADS,
    sources: Sources | None = None,
) -> DataFrame:
    """The daily run after landing day ``day``.

    1. land the day's rows of every raw table (replacing that day only);
    2. bring the tables kept by key up to the day: new rows, changed orders and
       customers in place, each order's lines and payments beside it;
    3. replace the fact rows of the orders that the day touched, by their own
       change or by late lines, payments or products, and the revenue of their
       months;
    4. rebuild the current and previous event days of the event fact;
    5. rebuild the dimensions, customers from the stored order fact;
    6. log the run.  Returns the node results.

    Steps side by side; a step whose tables did not load is skipped.  What a
    warehouse does not hold yet is built from everything landed.  The raw tables
    are read through ``sources``, by default from ``landing_root``.
    """
    log = RunLog("run")
    land_day(sources or Sources(spark, landing_root), warehouse, day, log, threads)
    missing = {r[0].removeprefix("load:") for r in log.rows if r[2] == "error"}
    tables = daily.DailyTables(spark, landing_root, warehouse)

    def take_in(name: str, fn: Callable[[], int | None]) -> None:
        if name in missing or not log.timed(f"apply_changes:{name}", "load", fn):
            missing.add(name)

    run_parallel([lambda n=n, f=f: take_in(n, f) for n, f in tables.steps(day).items()], threads)
    failed: set[str] = set()

    def step(node: str, fn: Callable[[], int | None]) -> None:
        if lost := sorted(missing & set(RUN_UPSTREAM[node])):
            log.record(node, "model", "skipped", None, None, "not loaded: " + ", ".join(lost))
            failed.add(node)
        elif not log.timed(node, "model", fn):
            failed.add(node)

    def event_days() -> int | None:
        landed = daily.LandedEvents(warehouse)
        landed.note(day)
        if not warehouse.has_partitions("fct_events"):
            return _full_event_fact(warehouse, Shop(spark, landing_root, LandedSources(spark, landing_root, warehouse)))
        fact = DayBatchedFact(
            warehouse, "fct_events",
            lambda rows: event_plans.event_batches(rows, keep_synced_at=True),
            "event_ts", "event_date", "event_id",
        )
        today = first_day + dt.timedelta(days=day - 1)
        fact.run(landed.window(*lookback_window(today, lookback)), today, lookback)
        return None

    steps = [
        lambda: step("fct_events", event_days),
        lambda: step("dim_products", lambda: _rows(warehouse.publish("dim_products", marts.dim_products(staging.stg_products(tables.table("raw_products")))))),
    ]
    if not missing & set(ORDER_TABLES):
        touched, folder = warehouse.stage("fct_orders", tables.touched_orders(day))
        orders = daily.OrderMarts(tables, warehouse, touched, Shop(spark, landing_root).payment_methods)
        steps += [lambda: step("fct_orders", orders.update_orders), lambda: step("fct_order_items", orders.update_lines)]
        run_parallel(steps, threads)
    else:
        run_parallel([*steps, lambda: step("fct_orders", lambda: None), lambda: step("fct_order_items", lambda: None)], threads)

    if "fct_orders" in failed:
        for node in ("agg_daily_revenue", "dim_customers"):
            log.record(node, "model", "skipped", None, None, "upstream fct_orders not updated")
    else:
        run_parallel([
            lambda: log.timed("agg_daily_revenue", "model", orders.update_revenue),
            lambda: step("dim_customers", lambda: _rows(warehouse.publish(
                "dim_customers", daily.dim_customers(tables, orders.fact.read()), check=contract_check(model_schema("dim_customers"), ["customer_id"]),
            ))),
        ], threads)
        warehouse.fs.remove_tree(folder)
    return log.publish(warehouse)


def capture_customers(
    spark: SparkSession, root: str, warehouse: Warehouse, day: int | None = None, first_run_at: dt.datetime = history.FIRST_RUN_AT,
    hard_deletes: str = "ignore", sources: Sources | None = None,
) -> DataFrame:
    """One more snapshot run of the stored address history; without one, the runs up to ``day`` are replayed to start it.

    ``hard_deletes`` says what happens to customers that left the source (see ``scd2.HARD_DELETE_MODES``).
    """
    rows = (sources or Sources(spark, root)).table("customer_address_log")
    last = history.last_landed_day(rows) if day is None else day
    if warehouse.exists("snap_customers"):
        state = history.latest_states(rows, "customer_id", history.CUSTOMER_COLS, last)
        new = scd2.snapshot_timestamp(
            warehouse.read("snap_customers"), state, "customer_id", list(history.CUSTOMER_COLS),
            run_at=first_run_at + dt.timedelta(days=last), hard_deletes=hard_deletes,
        )
    else:
        new = history.snap_customers(rows, last_run=last)
    return warehouse.publish("snap_customers", new)


def capture_order_statuses(
    spark: SparkSession, root: str, warehouse: Warehouse, day: int | None = None, first_run_at: dt.datetime = history.FIRST_RUN_AT,
    hard_deletes: str = "ignore", sources: Sources | None = None,
) -> DataFrame:
    """The same for the stored status history."""
    rows = (sources or Sources(spark, root)).table("order_status_log")
    last = history.last_landed_day(rows) if day is None else day
    if warehouse.exists("snap_order_status"):
        state = history.latest_states(rows, "order_id", history.ORDER_STATUS_COLS, last)
        new = scd2.snapshot_check(
            warehouse.read("snap_order_status"), state, "order_id", list(history.ORDER_STATUS_COLS),
            ["status"], first_run_at + dt.timedelta(days=last), hard_deletes,
        )
    else:
        new = history.snap_order_status(rows, first_run_at, last_run=last)
    return warehouse.publish("snap_order_status", new)


def snapshot_run(
    spark: SparkSession, root: str, warehouse: Warehouse, day: int | None = None,
    first_run_at: dt.datetime = history.FIRST_RUN_AT,
) -> DataFrame:
    """Capture both histories after landing day ``day`` (never part of a full build).

    A stored history gets one more snapshot run over the logs' state as of
    that day (``day`` omitted: everything landed).  Returns the node results.
    """
    log = RunLog("snapshot")
    run_parallel([
        lambda: log.timed("snap_customers", "snapshot", lambda: _rows(capture_customers(spark, root, warehouse, day))),
        lambda: log.timed("snap_order_status", "snapshot", lambda: _rows(capture_order_statuses(spark, root, warehouse, day, first_run_at))),
    ])
    return log.publish(warehouse)
