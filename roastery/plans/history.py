"""The shop's type-2 history: customer addresses and order statuses.

Snapshots read the landed change logs, not staging.  Customer addresses use
the timestamp rule (versions start at the business update time); order
statuses use the check rule on ``status`` (versions start at the daily run
time).  Daily runs 1..90 happen after each landing day; the histories are
replayed from the logs in one pass (see ``roastery.operators.scd2``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.operators import scd2
from roastery.operators.compare import multiset_diff

# Tracked columns of the two histories.
CUSTOMER_COLS = ("address", "city", "country_code", "updated_at")
ORDER_STATUS_COLS = ("status", "updated_at")
# Run n of the daily snapshot happens at FIRST_RUN_AT + n days.
FIRST_RUN_AT = dt.datetime(2029, 10, 1)
LAST_RUN = 90
# Default instant for as-of reads.
AS_OF = dt.datetime(2029, 11, 15, 12, 0)


def last_landed_day(log: DataFrame) -> int:
    """The latest landing day of a change log, 0 when it is empty."""
    return log.agg(F.max("_batch_day")).first()[0] or 0


def snap_customers(address_log: DataFrame, last_run: int = LAST_RUN) -> DataFrame:
    """Customer address versions captured by the daily runs (timestamp rule)."""
    return scd2.replay_timestamp_snapshots(
        address_log, "customer_id", CUSTOMER_COLS, last_run=last_run
    )


def snap_order_status(
    status_log: DataFrame, first_run_at: dt.datetime = FIRST_RUN_AT, last_run: int = LAST_RUN
) -> DataFrame:
    """Order status versions captured by the daily runs (check rule on status)."""
    return scd2.replay_check_snapshots(
        status_log, "order_id", ORDER_STATUS_COLS, ["status"], first_run_at, last_run=last_run
    )


def latest_states(log: DataFrame, key: str, cols: tuple[str, ...], at_or_before_day: int | None = None) -> DataFrame:
    """Each key's landed row with the largest (``updated_at``, ``log_id``).

    With ``at_or_before_day`` only rows landed by that day count.
    """
    rows = log if at_or_before_day is None else log.where(F.col("_batch_day") <= at_or_before_day)
    order = ["updated_at", "log_id"]
    rest = [c for c in cols if c not in order]
    latest = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_s"))
    return latest.select(key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def customer_move_history(history: DataFrame) -> DataFrame:
    """Timelines of customers with more than one captured address version."""
    return scd2.numbered_versions(history, "customer_id", 2)


def order_lifecycle_history(history: DataFrame) -> DataFrame:
    """Timelines of orders with at least three captured status versions."""
    return scd2.numbered_versions(history, "order_id", 3)


def orders_with_customer_version(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the customer address version valid when it was placed."""
    return scd2.point_in_time_join(
        orders.select("order_id", "customer_id", "ordered_at"),
        history, "customer_id", "ordered_at", ["address", "city", "country_code", "scd_id"],
    )


def as_of_summary(history_at: DataFrame) -> DataFrame:
    """How many keys had a valid version at the instant, and how many of those were later superseded."""
    return history_at.agg(
        F.count(F.lit(1)).alias("customers_as_of"),
        F.count_if(F.col("superseded")).alias("superseded"),
    )


def status_from_log(status_log: DataFrame) -> DataFrame:
    """Each order's latest logged status (lower-cased) and its time."""
    latest = latest_states(status_log, "order_id", ("status", "updated_at"))
    return latest.select("order_id", F.lower("status").alias("status"), "updated_at")


def table_diff(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Orders whose current status differs from the one rebuilt from the log."""
    current = orders.select("order_id", "status", "updated_at")
    return multiset_diff(current, status_from_log(status_log), "only_current", "only_log")


# DuckDB reference SQL: a brute-force replay that computes every run's state.
def snap_customers_sql(last_run: int = LAST_RUN) -> str:
    return f"""
WITH runs AS (SELECT range AS n FROM range(1, {last_run + 1})),
state AS (
  SELECT r.n, l.customer_id,
         max(struct_pack(u := l.updated_at, i := l.log_id, address := l.address, city := l.city,
                         country_code := l.country_code)) AS st
  FROM runs r JOIN customer_address_log l ON greatest(l._batch_day, 1) <= r.n
  GROUP BY r.n, l.customer_id
),
seq AS (
  SELECT n, customer_id, st, lag(st.u) OVER (PARTITION BY customer_id ORDER BY n) AS prev_u FROM state
),
opened AS (
  SELECT customer_id, st.address AS address, st.city AS city, st.country_code AS country_code,
         st.u AS updated_at, st.u AS valid_from
  FROM seq WHERE prev_u IS NULL OR st.u > prev_u
)
SELECT customer_id, address, city, country_code, updated_at, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       md5(CAST(customer_id AS VARCHAR) || '-' || CAST(epoch_us(valid_from) AS VARCHAR)) AS scd_id
FROM opened
"""


def snap_order_status_sql(last_run: int = LAST_RUN) -> str:
    return f"""
WITH runs AS (SELECT range AS n FROM range(1, {last_run + 1})),
state AS (
  SELECT r.n, l.order_id, max(struct_pack(u := l.updated_at, i := l.log_id, status := l.status)) AS st
  FROM runs r JOIN order_status_log l ON greatest(l._batch_day, 1) <= r.n
  GROUP BY r.n, l.order_id
),
seq AS (
  SELECT n, order_id, st,
         lag(st.status) OVER (PARTITION BY order_id ORDER BY n) AS prev_status,
         lag(n) OVER (PARTITION BY order_id ORDER BY n) AS prev_n
  FROM state
),
opened AS (
  SELECT order_id, st.status AS status, st.u AS updated_at,
         TIMESTAMP '2029-10-01 00:00:00' + n * INTERVAL 1 DAY AS valid_from
  FROM seq WHERE prev_n IS NULL OR st.status IS DISTINCT FROM prev_status
)
SELECT order_id, status, updated_at, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to,
       md5(CAST(order_id AS VARCHAR) || '-' || CAST(epoch_us(valid_from) AS VARCHAR)) AS scd_id
FROM opened
"""


SNAP_CUSTOMERS_SQL = snap_customers_sql()
SNAP_ORDER_STATUS_SQL = snap_order_status_sql()

SCD2_CURRENT_SQL = f"SELECT * FROM ({SNAP_CUSTOMERS_SQL}) WHERE valid_to IS NULL"

SCD2_OPEN_SENTINEL_SQL = f"""
SELECT customer_id, address, city, country_code, updated_at, valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, scd_id
FROM ({SNAP_CUSTOMERS_SQL})
"""

SCD2_AS_OF_SQL = f"""
SELECT valid_to IS NOT NULL AS superseded, *
FROM ({SNAP_CUSTOMERS_SQL})
WHERE valid_from <= TIMESTAMP '2029-11-15 12:00:00'
  AND (valid_to > TIMESTAMP '2029-11-15 12:00:00' OR valid_to IS NULL)
"""

SCD2_AS_OF_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS customers_as_of,
       CAST(count(*) FILTER (WHERE superseded) AS BIGINT) AS superseded
FROM ({SCD2_AS_OF_SQL})
"""

CUSTOMER_MOVE_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS INTEGER) AS version_number,
       * EXCLUDE (n)
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM ({SNAP_CUSTOMERS_SQL}))
WHERE n > 1
"""

ORDER_LIFECYCLE_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (PARTITION BY order_id ORDER BY valid_from) AS INTEGER) AS version_number,
       * EXCLUDE (n)
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM ({SNAP_ORDER_STATUS_SQL}))
WHERE n >= 3
"""

ORDERS_WITH_CUSTOMER_VERSION_SQL = f"""
SELECT o.id AS order_id, o.customer_id, o.ordered_at, h.address, h.city, h.country_code, h.scd_id
FROM raw_orders o
LEFT JOIN ({SNAP_CUSTOMERS_SQL}) h
  ON o.customer_id = h.customer_id AND h.valid_from <= o.ordered_at
 AND (o.ordered_at < h.valid_to OR h.valid_to IS NULL)
"""

TABLE_DIFF_SQL = """
WITH a AS (SELECT id AS order_id, lower(status) AS status, updated_at FROM raw_orders),
b AS (
  SELECT order_id, lower(st.status) AS status, st.u AS updated_at
  FROM (SELECT order_id, max(struct_pack(u := updated_at, i := log_id, status := status)) AS st
        FROM order_status_log GROUP BY order_id)
)
SELECT 'only_current' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'only_log' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""
