"""Customer behaviour over time: visits, repeat purchases, and reports as they stood on an earlier day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.functions.dates import epoch_micros, week_start
from roastery.functions.money import money
from roastery.plans import analyses, history
from roastery.plans.shop import Shop
from roastery.sources.raw import Sources

# A longer pause between two events starts a new visit.
IDLE_MINUTES = 30


def event_sessions(events_fact: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Visits of signed-in customers: span, number of events, and whether one was a checkout.

    Events within one clock slot of ``idle_minutes`` always belong to the same
    visit.  They are added up first, so the window that looks for pauses holds
    one row per customer and slot, however busy a customer is.
    """
    idle = idle_minutes * 60_000_000
    slots = (
        events_fact.where("customer_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy("customer_id", F.floor(epoch_micros("event_ts") / F.lit(idle)).alias("slot"))
        .agg(
            F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count("*").alias("events"),
            F.max(F.coalesce(F.lower("event_type") == "checkout", F.lit(False))).alias("checked_out"),
        )
    )
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    pause = epoch_micros("first") - epoch_micros(F.lag("last").over(in_order))
    numbered = slots.withColumn("starts", F.coalesce((pause > idle).cast("int"), F.lit(1))).withColumn(
        "session", F.sum("starts").over(in_order)
    )
    return numbered.groupBy("customer_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").alias("events"), F.max("checked_out").alias("checked_out"),
    ).drop("session")


def customer_retention(orders_fact: DataFrame) -> DataFrame:
    """Per week of first purchase and later week: customers who ordered, their orders and revenue.

    Orders are added up per customer and week first, so a customer with many
    orders is one row a week in everything that follows.
    """
    weekly = (
        orders_fact.where("customer_id IS NOT NULL AND ordered_at IS NOT NULL AND status != 'cancelled'")
        .groupBy("customer_id", week_start("ordered_at").alias("week"))
        .agg(F.count("*").alias("orders"), F.sum("order_revenue").alias("revenue"))
    )
    joined = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    cohorts = joined.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), money(F.sum("revenue")).alias("revenue")
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return cohorts.select("cohort_week", "weeks_later", size.alias("cohort_size"), "customers", "orders", "revenue")


class LandedBy(Sources):
    """Raw tables as they stood after landing day ``day``: order lines landed by then, orders with their status of that day."""

    def __init__(self, spark: SparkSession, root: str, day: int):
        super().__init__(spark, root)
        self.day = day

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name == "raw_order_items":
            return rows.where(F.col("_batch_day") <= self.day)
        if name == "raw_orders":
            then = history.latest_states(super().table("order_status_log"), "order_id", ("status",), self.day)
            return rows.drop("status").join(then.withColumnRenamed("order_id", "id"), "id").select(*rows.columns)
        return rows


def revenue_report_as_of(spark: SparkSession, root: str, day: int) -> DataFrame:
    """Weekly revenue by region as it stood after landing day ``day``, beside today's figures for the same weeks."""
    then, now = Shop(spark, root, LandedBy(spark, root, day)), Shop(spark, root)
    addresses = history.latest_states(now.raw("customer_address_log"), "customer_id", ("country_code",), day)
    regions = analyses.customer_regions(addresses.withColumn("country_code", F.upper("country_code")), now.raw("country_codes"))
    old = analyses.revenue_by_region_week(then.fct_orders.where("ordered_at IS NOT NULL"), regions)
    current = analyses.revenue_by_region_week(now.fct_orders, analyses.customer_regions(now.stg_customers, now.raw("country_codes")))
    current = current.toDF("_region", "_week", "orders_now", "revenue_now")
    return old.join(current, F.col("region").eqNullSafe(F.col("_region")) & (F.col("week_start") == F.col("_week")), "left").select(
        "region", "week_start", "orders", "revenue",
        F.coalesce("orders_now", F.lit(0)).alias("orders_now"), money(F.coalesce("revenue_now", F.lit(0))).alias("revenue_now"),
    )


# DuckDB reference SQL; each expects the models as views or CTEs.
EVENT_SESSIONS_SQL = """
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS events, coalesce(bool_or(lower(event_type) = 'checkout'), false) AS checked_out
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM (
    SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM fct_events WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
  )
) GROUP BY customer_id, session
"""

CUSTOMER_RETENTION_SQL = """
SELECT cohort_week, weeks_later,
       CAST((SELECT count(DISTINCT f.customer_id) FROM firsts f WHERE f.cohort_week = w.cohort_week) AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(order_revenue) AS DECIMAL(38,2)) AS revenue
FROM (
  SELECT b.*, f.cohort_week, CAST((b.week - f.cohort_week) / 7 AS INTEGER) AS weeks_later
  FROM bought b JOIN firsts f ON b.customer_id = f.customer_id
) w GROUP BY cohort_week, weeks_later
"""

# What CUSTOMER_RETENTION_SQL reads besides the models.
CUSTOMER_RETENTION_PARTS = (
    ("bought", "SELECT *, CAST(date_trunc('week', ordered_at) AS DATE) AS week FROM fct_orders "
               "WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL AND status <> 'cancelled'"),
    ("firsts", "SELECT customer_id, min(week) AS cohort_week FROM bought GROUP BY customer_id"),
)

REVENUE_REPORT_AS_OF_SQL = """
SELECT t.region, t.week_start, t.orders, t.revenue, CAST(coalesce(n.orders, 0) AS BIGINT) AS orders_now,
       CAST(coalesce(n.revenue, 0) AS DECIMAL(38,2)) AS revenue_now
FROM (
  SELECT g.region, CAST(date_trunc('week', o.ordered_at) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS orders,
         CAST(sum(coalesce(l.revenue, 0)) AS DECIMAL(38,2)) AS revenue
  FROM raw_orders o
  JOIN (SELECT order_id, lower(status) AS status FROM order_status_log WHERE _batch_day <= 45
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, log_id DESC) = 1) s ON s.order_id = o.id
  LEFT JOIN (SELECT customer_id, upper(country_code) AS country_code FROM customer_address_log WHERE _batch_day <= 45
             QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, log_id DESC) = 1) a
    ON a.customer_id = o.customer_id
  LEFT JOIN country_codes g ON g.country_code = a.country_code
  LEFT JOIN (SELECT i.order_id, CAST(sum(i.quantity * i.unit_price_cents) * 0.01 AS DECIMAL(38,2)) AS revenue
             FROM raw_order_items i JOIN stg_products p ON p.product_id = i.product_id
             WHERE i._batch_day <= 45 GROUP BY i.order_id) l ON l.order_id = o.id
  WHERE o.ordered_at IS NOT NULL AND s.status <> 'cancelled' GROUP BY 1, 2
) t LEFT JOIN ({today}) n ON n.region IS NOT DISTINCT FROM t.region AND n.week_start = t.week_start
""".replace("{today}", analyses.REVENUE_BY_REGION_WEEK_SQL)
