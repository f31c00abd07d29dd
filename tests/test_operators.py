"""Relational operators on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roastery.operators import checks
from roastery.operators.compare import multiset_diff
from roastery.operators.dedupe import earliest_copy
from roastery.operators.pivot import pivot_sum
from roastery.operators.ranking import global_ntile
from roastery.plans import marts, quality
from roastery.session import SMALL_TASKS, small_tasks

D = Decimal


def test_pivot_split_payment_golden_case(spark):
    rows = [
        (1, "card", D("30.00")), (1, "wallet", D("20.00")),
        (2, "crypto_token", D("5.00")), (2, " card", D("1.00")), (2, None, D("2.00")),
        (3, "card", None), (None, "voucher", D("7.00")),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, payment_method string, amount decimal(16,2)")
    methods = ["bank_debit", "card", "instant_transfer", "store_credit", "voucher", "wallet"]
    out = {r["order_id"]: r.asDict() for r in pivot_sum(df, "order_id", "payment_method", "amount", methods).collect()}
    assert out[1]["total_amount"] == D("50.00")
    assert out[1]["card_amount"] == D("30.00") and out[1]["wallet_amount"] == D("20.00")
    assert out[1]["bank_debit_amount"] == 0 and out[1]["voucher_amount"] == 0
    # Unlisted, blank-padded and NULL methods count in the total only.
    assert out[2]["total_amount"] == D("8.00") and out[2]["card_amount"] == 0
    # All amounts NULL: total NULL, method columns 0.
    assert out[3]["total_amount"] is None and out[3]["card_amount"] == 0
    assert out[None]["voucher_amount"] == D("7.00")


def test_pivot_with_no_methods_keeps_total(spark):
    df = spark.createDataFrame([(1, "card", D("3.00"))], "order_id bigint, payment_method string, amount decimal(16,2)")
    out = pivot_sum(df, "order_id", "payment_method", "amount", [])
    assert out.columns == ["order_id", "total_amount"]
    assert out.first()["total_amount"] == D("3.00")


def _brute_ntile(values, k):
    ordered = sorted(values, key=lambda t: (-t[1], t[0]))
    n = len(ordered)
    q, r = divmod(n, k)
    out, i = {}, 0
    for tile in range(1, k + 1):
        size = q + 1 if tile <= r else q
        for _ in range(size):
            out[ordered[i][0]] = tile
            i += 1
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 8, 13, 40])
def test_global_ntile_matches_definition(spark, n):
    # Many ties on the value, split by id across tile boundaries.
    values = [(i, (i * 7) % 3) for i in range(1, n + 1)]
    df = spark.createDataFrame(values, "id bigint, v int")
    got = global_ntile(df, [F.col("v").desc(), F.col("id").asc()], 4, "tile", partitions=3)
    assert {r["id"]: r["tile"] for r in got.collect()} == _brute_ntile(values, 4)


def test_global_ntile_of_one_hot_value(spark):
    values = [(i, 0) for i in range(1, 101)]
    df = spark.createDataFrame(values, "id bigint, v int")
    got = global_ntile(df, [F.col("v").desc(), F.col("id").asc()], 4, "tile", partitions=4)
    sizes = got.groupBy("tile").count().orderBy("tile").collect()
    assert [r["count"] for r in sizes] == [25, 25, 25, 25]


def test_earliest_copy_keeps_first_delivery(spark):
    t = dt.datetime
    rows = [
        (1, "late", t(2029, 10, 3)), (1, "first", t(2029, 10, 1)), (1, "first", t(2029, 10, 1)),
        (2, None, t(2029, 10, 2)),
    ]
    df = spark.createDataFrame(rows, "id bigint, v string, synced timestamp")
    got = {r["id"]: r["v"] for r in earliest_copy(df, "id", "synced").collect()}
    assert got == {1: "first", 2: None}


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, status string, updated_at timestamp_ntz")


def test_multiset_diff_counts_repeats_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k bigint, v string")
    b = spark.createDataFrame([(1, None), (2, "y")], "k bigint, v string")
    out = sorted(tuple(r) for r in multiset_diff(a, b, "left", "right").collect())
    assert out == [("left", 1, None), ("left", 2, "x"), ("right", 2, "y")]


def test_reconcile_tolerance_boundary(spark):
    facts = spark.createDataFrame(
        [(1, D("10.00")), (2, D("10.00")), (3, D("10.00")), (4, D("10.00"))],
        "order_id bigint, order_revenue decimal(38,2)",
    )
    paid = spark.createDataFrame(
        [(1, D("10.01")), (2, D("10.02")), (3, None)], "order_id bigint, total_amount decimal(38,2)"
    )
    bad = [r["order_id"] for r in quality.check_payments_reconcile(facts, paid).collect()]
    assert bad == [2]


def test_range_checks_allow_bounds_and_null(spark):
    df = spark.createDataFrame(
        [(1, D("0.00")), (2, D("10000.00")), (3, D("-0.01")), (4, D("10000.01")), (5, None)],
        "order_id bigint, amount_paid decimal(38,2)",
    )
    assert sorted(r["order_id"] for r in quality.check_between(df).collect()) == [3, 4]


def test_equal_rowcount_reports_only_a_difference(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    assert checks.equal_rowcount(a, a, "a", "b").count() == 0
    row = checks.equal_rowcount(a, b, "a", "b").first()
    assert (row["count_a"], row["count_b"], row["difference"]) == (2, 1, 1)
    row = checks.equal_rowcount(a.limit(0), b, "a", "b").first()
    assert row["difference"] == -1


def test_relationships_and_accepted_values(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (None,)], "k bigint")
    orphans = checks.relationships(child, "c", "k", parent, "k").collect()
    assert [(r["value"], r["n_records"]) for r in orphans] == [("2", 2)]
    enum = spark.createDataFrame([("a",), ("A",), ("a ",), (None,)], "v string")
    bad = sorted((r["value"], r["n_records"]) for r in checks.accepted_values(enum, "t", "v", ["a"]).collect())
    assert bad == [("A", 1), ("a ", 1)]


def test_price_tier_boundaries(spark):
    prices = [(1, D("14.99")), (2, D("15.00")), (3, D("49.99")), (4, D("50.00")), (5, None), (6, D("0.00")), (7, D("-1.00"))]
    df = spark.createDataFrame(prices, "product_id bigint, price decimal(16,2)").select(
        "product_id", F.lit("p").alias("product_name"), F.lit("c").alias("category"), "price",
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    tiers = {r["product_id"]: r["price_tier"] for r in marts.dim_products(df).collect()}
    assert tiers == {1: "budget", 2: "standard", 3: "standard", 4: "premium", 5: "budget", 6: "budget", 7: "budget"}


def test_freshness_limits_are_strict_and_empty_tables_error(spark):
    now = "2029-12-30 00:00:00"
    schema = "_synced_at timestamp"
    tables = {
        "raw_orders": spark.createDataFrame([(dt.datetime(2029, 12, 27, 0, 0),)], schema),    # exactly 72 h
        "raw_events": spark.createDataFrame([(dt.datetime(2029, 12, 26, 23, 59),)], schema),  # just over 72 h
        "raw_payments": spark.createDataFrame([(dt.datetime(2029, 12, 29, 0, 0),)], schema),  # exactly 24 h
        "raw_customers": spark.createDataFrame([(dt.datetime(2029, 12, 20),)], schema),       # never errors
        "order_status_log": spark.createDataFrame([], schema),
    }
    got = {r["table_name"]: (r["status"], r["age_hours"]) for r in quality.source_freshness(tables, now).collect()}
    assert got["raw_orders"] == ("warn", 72.0)
    assert got["raw_events"][0] == "error"
    assert got["raw_payments"] == ("pass", 24.0)
    assert got["raw_customers"][0] == "warn"
    assert got["order_status_log"] == ("error", None)


def test_run_audit_counts_outcomes(spark):
    t = dt.datetime(2029, 12, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a", "prod", "build", t, "success"), ("a", "prod", "build", t, "pass"), ("a", "prod", "build", t, "warn"),
        ("a", "prod", "build", t, "error"), ("a", "prod", "build", t, "fail"), ("a", "prod", "build", t, "skipped"),
        ("b", "dev", "test", t, "Pass"),
    ]
    df = spark.createDataFrame(rows, "invocation_id string, target_name string, command string, run_started_at timestamp, status string")
    got = {r["invocation_id"]: (r["node_count"], r["ok_count"], r["error_count"]) for r in quality.run_audit(df).collect()}
    assert got == {"a": (6, 3, 2), "b": (1, 0, 0)}


def test_metric_rollup_grains(spark):
    from roastery.operators.rollup import metric_rollup, period_start

    df = spark.createDataFrame(
        [(dt.datetime(2029, 10, 7, 23, 59), "a", D("1.00")), (dt.datetime(2029, 10, 8, 0, 0), "a", D("2.00")),
         (dt.datetime(2029, 11, 30, 12), None, D("4.00"))],
        "ts timestamp_ntz, dim string, v decimal(16,2)",
    )
    starts = {g: [r[0] for r in df.select(period_start("ts", g)).collect()] for g in ("day", "week", "month", "quarter", "year")}
    assert starts["week"] == [dt.date(2029, 10, 1), dt.date(2029, 10, 8), dt.date(2029, 11, 26)]
    assert starts["month"] == [dt.date(2029, 10, 1), dt.date(2029, 10, 1), dt.date(2029, 11, 1)]
    assert starts["quarter"] == [dt.date(2029, 10, 1)] * 3 and starts["year"] == [dt.date(2029, 1, 1)] * 3
    assert starts["day"] == [dt.date(2029, 10, 7), dt.date(2029, 10, 8), dt.date(2029, 11, 30)]
    out = {(r["dim"], r["period_start"]): r["total"] for r in metric_rollup(df, "ts", "month", ["dim"], [F.sum("v").alias("total")]).collect()}
    assert out == {("a", dt.date(2029, 10, 1)): D("3.00"), (None, dt.date(2029, 11, 1)): D("4.00")}
    with pytest.raises(ValueError):
        period_start("ts", "fortnight")


def test_small_tasks_bound_the_keys_a_task_groups(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}

    def most_keys_in_a_task() -> int:
        groups = spark.range(12_000_000).repartition("id").checkpoint()
        return groups.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    with small_tasks(spark):
        assert most_keys_in_a_task() < 2_500_000
    assert {key: spark.conf.get(key, None) for key in SMALL_TASKS} == before
