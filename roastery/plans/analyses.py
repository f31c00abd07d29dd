"""Reports over the marts: rankings, distributions, calendars and clickstream
metrics.

Distinct counts are pre-aggregated to one row per (group, member) before the
final count, so a very active customer costs one row per task, not one per
event; partial aggregation does the collapsing on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.dates import day_number, hours_between, week_start
from roastery.functions.money import MONEY, money
from roastery.operators.rollup import metric_rollup

# Funnel steps in order, with the event types that reach them.
FUNNEL_STEPS = (
    ("viewers", "page_view"),
    ("searchers", "search"),
    ("carters", "add_to_cart"),
    ("buyers", "checkout"),
)

# Percentiles reported for customer lifetime value.
LTV_PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def top_customers(dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime value (ties by id).

    Planned as ``TakeOrderedAndProject``: every task keeps its own top ``n``
    and only those reach the final merge.
    """
    return dim.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc()).limit(n).select(
        "customer_id", "first_name", "last_name", "country_name", "number_of_orders",
        "lifetime_value", "ltv_quartile",
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per status (NULL is a status), largest count first."""
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col("status").asc_nulls_last())
    )


def customer_regions(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Region of each customer by exact country code (NULL when unknown)."""
    geo = countries.select("country_code", "region")
    return customers.select("customer_id", "country_code").join(geo, "country_code", "left").select(
        "customer_id", "region"
    )


def revenue_by_region_week(orders_fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders and revenue per customer region and Monday-based week.

    Orders are first rolled up per (customer, week), so the join to the
    customer dimension carries one row per active customer-week, and a
    customer with a huge share of orders is one row per week, not a skewed
    join key.
    """
    per_customer_week = (
        orders_fact.where(F.col("status") != F.lit("cancelled"))
        .groupBy("customer_id", week_start("ordered_at").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").alias("revenue"))
    )
    return (
        per_customer_week.join(regions, "customer_id", "left")
        .groupBy("region", "week_start")
        .agg(F.sum("orders").cast("bigint").alias("orders"), money(F.sum("revenue")).alias("revenue"))
    )


def date_spine(dates: DataFrame, column: str) -> DataFrame:
    """Every day from the first to the last date of ``column`` (end included).

    The bounds come from one aggregate row; the calendar is generated with
    ``sequence`` and exploded, one row per day.  No dates, no rows.
    """
    bounds = dates.agg(
        F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi")
    ).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day"))


def daily_revenue_filled(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily revenue on the calendar; days without orders are zeros."""
    return spine.join(daily, spine["date_day"] == daily["order_date"], "left").select(
        F.col("date_day").alias("order_date"),
        F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce("amount_paid", F.lit(0)).cast(MONEY).alias("amount_paid"),
        F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
    )


def category_revenue_daily(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, revenue and orders per category and order day, cancelled excluded.

    Lines are joined to their order's status; ``status <> 'cancelled'`` also
    drops NULL statuses.  Orders are counted distinct per (day, category).
    """
    kept = lines.join(orders.select("order_id", "status"), "order_id").where(
        F.col("status") != F.lit("cancelled")
    )
    per_order = kept.groupBy(
        F.to_date("ordered_at").alias("order_date"), "category", "order_id"
    ).agg(F.sum("quantity").alias("units"), F.sum("item_revenue").alias("revenue"))
    return per_order.groupBy("order_date", "category").agg(
        F.sum("units").cast("bigint").alias("units"),
        money(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def revenue_by_category_month(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line revenue and units per product category and calendar month.

    The revenue measure of the line fact, cancelled (and NULL-status) orders
    excluded, rolled up by category and month; NULL categories form a group.
    """
    kept = lines.join(orders.select("order_id", "status"), "order_id").where(
        F.col("status") != F.lit("cancelled")
    )
    return metric_rollup(
        kept, "ordered_at", "month", ["category"],
        [money(F.sum("item_revenue")).alias("revenue"), F.sum("quantity").cast("bigint").alias("units")],
        period_col="month_start",
    ).select("category", "month_start", "revenue", "units")


def node_timings(results: DataFrame) -> DataFrame:
    """Per node and resource type: runs that executed it, mean and slowest seconds.

    Skipped nodes have no execution time and do not count as runs.
    """
    return results.groupBy("node_id", "resource_type").agg(
        F.count("execution_seconds").alias("runs"),
        F.avg("execution_seconds").alias("avg_seconds"),
        F.max("execution_seconds").alias("max_seconds"),
    )


def payment_fees_daily(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Payments, amount and fees per known method and payment day.

    Each payment's fee is ``amount * fee_percent / 100`` rounded to cents,
    halves away from zero, then summed.  Unknown, blank-padded and NULL
    methods fail the exact-match join and are left out.
    """
    fees = methods.select("payment_method", "fee_percent")
    fee = F.round(F.col("amount") * F.col("fee_percent") / F.lit(100), 2)
    return (
        payments.join(fees, "payment_method")
        .groupBy(F.to_date("paid_at").alias("paid_date"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            money(F.sum("amount")).alias("amount"),
            money(F.sum(fee)).alias("fee"),
        )
    )


def daily_active_customers(events: DataFrame) -> DataFrame:
    """Per event day: distinct signed-in customers, events and anonymous events."""
    dated = events.where(F.col("event_date").isNotNull())
    per_customer = dated.groupBy("event_date", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("event_date").agg(
        F.count("customer_id").alias("active_customers"),
        F.sum("n").cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("anonymous_events"),
    )


def approx_daily_visitors(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct signed-in customers per event day (HyperLogLog++).

    The sketch has a relative standard deviation of ``relative_error``; it is
    mergeable, so each task sketches its share and only sketches shuffle.
    """
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("customer_id", relative_error).cast("double").alias("approx_customers"))
    )


def approx_quantiles(
    values: DataFrame, column: str, percentiles: Sequence[float] = LTV_PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of ``column`` (rank error about 1 / ``accuracy``).

    ``percentile_approx`` merges per-task summaries, so no task sees all
    values; each result is a value of the column.
    """
    ps = [float(p) for p in percentiles]
    return values.agg(
        F.percentile_approx(column, ps, accuracy).alias("vals")
    ).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("vals").alias("value"))).alias("z")
    ).select(F.col("z.p").cast("double").alias("p"), F.col("z.value").cast(MONEY).alias("value"))


def event_funnel_daily(events: DataFrame) -> DataFrame:
    """Signed-in customers per day reaching each step, and checkout rate.

    One pass flags each (day, customer) with the steps reached (event type
    compared lower-cased, other types ignored); a second sums the flags.
    """
    step_of = F.lower(F.col("event_type"))
    known = [t for _, t in FUNNEL_STEPS]
    flagged = (
        events.where(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())
        .where(step_of.isin(*known))
        .groupBy("event_date", "customer_id")
        .agg(*[F.max((step_of == F.lit(t)).cast("int")).alias(name) for name, t in FUNNEL_STEPS])
    )
    out = flagged.groupBy("event_date").agg(
        *[F.sum(name).cast("bigint").alias(name) for name, _ in FUNNEL_STEPS]
    )
    return out.withColumn(
        "checkout_rate",
        F.when(F.col("viewers") > 0, F.col("buyers").cast("double") / F.col("viewers").cast("double")),
    )


def order_status_transitions(status_log: DataFrame) -> DataFrame:
    """Count status transitions and their mean duration in hours.

    Identical copies of a log row count once.  Each row is paired with the
    previous one of its order by (``updated_at``, ``log_id``).
    """
    single = status_log.select("order_id", "log_id", "status", "updated_at").distinct()
    in_order = Window.partitionBy("order_id").orderBy("updated_at", "log_id")
    before = F.lag(F.struct("status", "updated_at")).over(in_order)
    pairs = single.withColumn("_from", before).where("_from IS NOT NULL").select(
        F.col("_from.status").alias("from_status"), F.col("status").alias("to_status"),
        F.col("_from.updated_at").alias("_from_ts"), F.col("updated_at").alias("_to_ts"),
    )
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg(hours_between("_to_ts", "_from_ts")).alias("avg_hours"),
    )


def late_event_report(raw_events: DataFrame, first_day: str) -> DataFrame:
    """Per event day: events landed the same day, a day late, or later.

    Per event id, the first landing is the smallest ``_batch_day`` of its
    copies and the event time comes from the earliest delivery.
    """
    per_event = raw_events.groupBy("id").agg(
        F.min_by("event_ts", "_synced_at").alias("event_ts"),
        F.min("_batch_day").alias("first_landing"),
    )
    dated = per_event.where(F.col("event_ts").isNotNull()).select(
        F.to_date("event_ts").alias("event_date"),
        (F.col("first_landing") - day_number("event_ts", first_day)).alias("delay"),
    )
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") == 0).alias("same_day"),
        F.count_if(F.col("delay") == 1).alias("next_day"),
        F.count_if(F.col("delay") > 1).alias("later"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def duplicate_events(raw_events: DataFrame) -> DataFrame:
    """Events delivered more than once: copies, distinct landings and span.

    Copies are first counted per (id, landing time) with map-side combining,
    so even an event delivered a huge number of times shuffles one row per
    task and landing; the per-event roll-up then reads those counts.
    """
    per_landing = (
        raw_events.select("id", "_synced_at")
        .groupBy("id", "_synced_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_landing.groupBy("id")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("landings"),
            F.min("_synced_at").alias("first_synced_at"),
            F.max("_synced_at").alias("last_synced_at"),
        )
        .where(F.col("copies") >= 2)
        .withColumnRenamed("id", "event_id")
    )


def union_relations(relations: Sequence[tuple[str, DataFrame]], columns: Sequence[str]) -> DataFrame:
    """Stack relations by column name, NULL-filling missing columns.

    Each row is tagged with its relation's name in ``source_relation``;
    ``columns`` fixes the output order.
    """
    stacked = None
    for name, df in relations:
        tagged = df.withColumn("source_relation", F.lit(name))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return stacked.select("source_relation", *columns)


# DuckDB reference SQL; each expects the models as views or CTEs.
TOP_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, country_name, number_of_orders, lifetime_value, ltv_quartile
FROM dim_customers ORDER BY lifetime_value DESC, customer_id LIMIT 10
"""

STATUS_DISTRIBUTION_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS orders FROM stg_orders GROUP BY status
"""

REVENUE_BY_REGION_WEEK_SQL = """
SELECT g.region,
       CAST(date_trunc('week', CAST(o.ordered_at AS DATE)) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.order_revenue) AS DECIMAL(38,2)) AS revenue
FROM fct_orders o
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN country_codes g ON c.country_code = g.country_code
WHERE o.status <> 'cancelled'
GROUP BY 1, 2
"""

DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS date_day
FROM (SELECT min(CAST(ordered_at AS DATE)) AS lo, max(CAST(ordered_at AS DATE)) AS hi FROM raw_orders) b,
     LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d)
WHERE b.lo IS NOT NULL
"""

DAILY_REVENUE_FILLED_SQL = f"""
SELECT s.date_day AS order_date,
       CAST(coalesce(a.orders_count, 0) AS BIGINT) AS orders_count,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(a.amount_paid, 0) AS DECIMAL(38,2)) AS amount_paid,
       CAST(coalesce(a.items_sold, 0) AS BIGINT) AS items_sold
FROM ({DATE_SPINE_SQL}) s LEFT JOIN agg_daily_revenue a ON s.date_day = a.order_date
"""

CATEGORY_REVENUE_DAILY_SQL = """
SELECT CAST(i.ordered_at AS DATE) AS order_date, i.category,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.item_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders
FROM fct_order_items i JOIN stg_orders o ON i.order_id = o.order_id
WHERE o.status <> 'cancelled'
GROUP BY 1, 2
"""

REVENUE_BY_CATEGORY_MONTH_SQL = """
SELECT i.category, CAST(date_trunc('month', i.ordered_at) AS DATE) AS month_start,
       CAST(sum(i.item_revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(i.quantity) AS BIGINT) AS units
FROM fct_order_items i JOIN stg_orders o ON i.order_id = o.order_id
WHERE o.status <> 'cancelled'
GROUP BY 1, 2
"""

NODE_TIMINGS_SQL = """
SELECT node_id, resource_type, CAST(count(execution_seconds) AS BIGINT) AS runs,
       avg(execution_seconds) AS avg_seconds, max(execution_seconds) AS max_seconds
FROM run_results GROUP BY node_id, resource_type
"""

PAYMENT_FEES_DAILY_SQL = """
SELECT CAST(p.paid_at AS DATE) AS paid_date, p.payment_method,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(p.amount) AS DECIMAL(38,2)) AS amount,
       CAST(sum(round(p.amount * m.fee_percent / 100, 2)) AS DECIMAL(38,2)) AS fee
FROM stg_payments p JOIN payment_methods m ON p.payment_method = m.payment_method
GROUP BY 1, 2
"""

DAILY_ACTIVE_CUSTOMERS_SQL = """
SELECT event_date, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS anonymous_events
FROM fct_events WHERE event_date IS NOT NULL GROUP BY event_date
"""

EVENT_FUNNEL_DAILY_SQL = """
SELECT event_date,
       CAST(count(DISTINCT customer_id) FILTER (WHERE lower(event_type) = 'page_view') AS BIGINT) AS viewers,
       CAST(count(DISTINCT customer_id) FILTER (WHERE lower(event_type) = 'search') AS BIGINT) AS searchers,
       CAST(count(DISTINCT customer_id) FILTER (WHERE lower(event_type) = 'add_to_cart') AS BIGINT) AS carters,
       CAST(count(DISTINCT customer_id) FILTER (WHERE lower(event_type) = 'checkout') AS BIGINT) AS buyers,
       CASE WHEN count(DISTINCT customer_id) FILTER (WHERE lower(event_type) = 'page_view') > 0
            THEN CAST(count(DISTINCT customer_id) FILTER (WHERE lower(event_type) = 'checkout') AS DOUBLE)
                 / count(DISTINCT customer_id) FILTER (WHERE lower(event_type) = 'page_view') END AS checkout_rate
FROM fct_events
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
  AND lower(event_type) IN ('page_view', 'search', 'add_to_cart', 'checkout')
GROUP BY event_date
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH single AS (SELECT DISTINCT * FROM order_status_log),
pairs AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status,
         lag(updated_at) OVER w AS from_ts, updated_at AS to_ts, lag(log_id) OVER w AS from_log
  FROM single WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, log_id)
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
       avg(epoch_us(to_ts) - epoch_us(from_ts)) / 3600000000.0 AS avg_hours
FROM pairs WHERE from_log IS NOT NULL GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = """
WITH per_event AS (
  SELECT id, arg_min_null(event_ts, _synced_at) AS event_ts, min(_batch_day) AS first_landing
  FROM raw_events GROUP BY id
), dated AS (
  SELECT CAST(event_ts AS DATE) AS event_date,
         first_landing - (CAST(event_ts AS DATE) - DATE '2029-10-01' + 1) AS delay
  FROM per_event WHERE event_ts IS NOT NULL
)
SELECT event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE delay = 0) AS BIGINT) AS same_day,
       CAST(count(*) FILTER (WHERE delay = 1) AS BIGINT) AS next_day,
       CAST(count(*) FILTER (WHERE delay > 1) AS BIGINT) AS later,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM dated GROUP BY event_date
"""

DUPLICATE_EVENTS_SQL = """
SELECT id AS event_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT _synced_at) AS BIGINT) AS landings,
       min(_synced_at) AS first_synced_at, max(_synced_at) AS last_synced_at
FROM raw_events GROUP BY id HAVING count(*) >= 2
"""

UNION_RELATIONS_SQL = """
SELECT 'raw_orders' AS source_relation, id, CAST(NULL AS BIGINT) AS log_id,
       CAST(NULL AS BIGINT) AS order_id, customer_id, status, ordered_at, updated_at,
       _synced_at, _batch_day
FROM raw_orders
UNION ALL
SELECT 'order_status_log', NULL, log_id, order_id, NULL, status, NULL, updated_at,
       _synced_at, _batch_day
FROM order_status_log
"""
