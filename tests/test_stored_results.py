"""Stored results: histories go on, first builds replace, incomplete files and refused tables leave nothing behind."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roastery import jobs
from roastery.operators import scd2
from roastery.plans import build, history
from roastery.sources.raw import SchemaMismatch, read_source
from roastery.sources.storage import Warehouse
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.fixture
def warehouse(spark, scratch):
    before = spark.conf.get("roastery.warehouse.dir", None)
    spark.conf.set("roastery.warehouse.dir", scratch)
    yield Warehouse(spark, scratch)
    spark.conf.unset("roastery.warehouse.dir") if before is None else spark.conf.set("roastery.warehouse.dir", before)


def test_closed_versions_stay_closed_when_history_is_captured_again(spark, warehouse):
    root = data_dir("sf0.001")
    first = jobs.snap_customers(spark, root)
    assert rows_of_spark(jobs.snap_customers(spark, root)) == rows_of_spark(first)
    store = jobs._history_store(spark, root)
    gone = scd2.snapshot_timestamp(
        first, first.where("valid_to IS NULL AND customer_id % 7 != 0").select("customer_id", *history.CUSTOMER_COLS),
        "customer_id", list(history.CUSTOMER_COLS), run_at=dt.datetime(2029, 12, 31), hard_deletes="invalidate",
    )
    store.publish("snap_customers", gone)
    closed = "valid_to = TIMESTAMP_NTZ '2029-12-31 00:00:00'"
    before = store.read("snap_customers").where(closed).count()
    assert before > 0
    assert jobs.snap_customers(spark, root).where(closed).count() == before


@pytest.mark.parametrize("name", ["snap_customers", "snap_order_status"])
def test_capturing_unchanged_logs_again_changes_nothing(spark, warehouse, name):
    job, root = getattr(jobs, name), data_dir("odd")
    assert rows_of_spark(job(spark, root)) == rows_of_spark(job(spark, root))


def test_one_file_without_a_column_fails_the_read(spark, scratch):
    rows = read_source(spark, data_dir("sf0.001"), "raw_orders")
    path = os.path.join(scratch, "raw_orders.parquet")
    rows.limit(5).coalesce(1).write.parquet(path)
    assert read_source(spark, scratch, "raw_orders", check_all_files=True).count() == 5
    rows.limit(5).drop("status").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column status"):
        read_source(spark, scratch, "raw_orders", check_all_files=True)


def test_a_first_build_keeps_only_its_own_days(spark, warehouse):
    root = data_dir("sf0.001")
    jobs.fct_events_microbatch(spark, root)
    few = jobs.fct_events_microbatch(spark, root, dt.date(2029, 11, 1), dt.datetime(2029, 11, 3))
    assert {r[0] for r in few.select("event_date").distinct().collect()} == {dt.date(2029, 11, 1), dt.date(2029, 11, 2)}


def test_a_refused_table_leaves_no_files(spark, warehouse):
    def refuse(rows):
        raise ValueError("refused for the test")

    with pytest.raises(ValueError, match="refused"):
        warehouse.publish("t", spark.range(3).toDF("k"), check=refuse)
    assert not warehouse.exists("t") and not warehouse.fs.list_dirs(warehouse.table_path("t"))


def test_a_build_reports_checks_of_its_marts(spark, warehouse):
    found = {r["node_id"]: r["status"] for r in build.full_build(spark, data_dir("sf0.001"), warehouse, block_on_failures=False).collect()}
    assert found["unique:fct_events.event_id"] == "pass"
    assert found["not_null:agg_daily_revenue.order_date"] in ("pass", "fail")
    assert found["agg_daily_revenue"] == "success"
