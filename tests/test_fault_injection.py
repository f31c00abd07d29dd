"""Injected faults: each check must find exactly what was planted.

The landing folder is a copy of the sf0.001 tables with rows made up for the
test added to it (an impossible order status, an unknown event type).
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roastery import jobs
from roastery.plans import quality
from roastery.sources.raw import SOURCE_TABLES, read_source
from tests.conftest import data_dir

T = dt.datetime


@pytest.fixture(scope="module")
def faulty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("faulty"))
    base = data_dir("sf0.001")
    for name in SOURCE_TABLES:
        df = read_source(spark, base, name)
        if name == "raw_orders":
            # Made-up order with an impossible status.
            extra = spark.createDataFrame(
                [(999999, 1, "teleported", T(2029, 12, 1, 10), T(2029, 12, 1, 10),
                  T(2029, 12, 1, 10, tzinfo=dt.timezone.utc), 62)],
                df.schema,
            )
            df = df.unionByName(extra)
        if name == "raw_events":
            # Made-up event of a type the clickstream does not know.
            extra = spark.createDataFrame(
                [(99999999, None, "hologram_view", "/x", T(2029, 12, 2, 1), T(2029, 12, 2, 1, tzinfo=dt.timezone.utc), 63)],
                df.schema,
            )
            df = df.unionByName(extra)
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    spark.conf.set("roastery.warehouse.dir", os.path.join(root, "_warehouse"))
    return root


def _suite(spark, root):
    return {r["check_name"]: (r["failures"], r["status"]) for r in jobs.check_suite(spark, root).collect()}


def test_bad_status_fails_and_is_stored(spark, faulty_root):
    clean = _suite(spark, data_dir("sf0.001"))
    faulty = _suite(spark, faulty_root)
    name = "accepted_values:stg_orders.status"
    assert faulty[name][0] == clean[name][0] + 1 and faulty[name][1] == "fail"
    stored = {r["value_field"]: r["n_records"] for r in jobs.store_failures(spark, faulty_root).collect()}
    assert stored["teleported"] == 1
    with pytest.raises(quality.ChecksFailed):
        quality.gate(jobs.check_suite(spark, faulty_root).collect())


def test_unknown_event_type_only_warns(spark, faulty_root):
    faulty = _suite(spark, faulty_root)
    failures, status = faulty["accepted_values:stg_events.event_type"]
    assert failures >= 1 and status == "warn"
    bad = {r["value"] for r in jobs.check_accepted_values(spark, faulty_root).where("column_name = 'event_type'").collect()}
    assert "hologram_view" in bad


def test_stale_source_errors_then_passes_after_a_fresh_sync(spark, faulty_root):
    latest = read_source(spark, faulty_root, "raw_orders").agg(F.max("_synced_at")).first()[0]
    stale_clock = (latest + dt.timedelta(hours=72, seconds=1)).astimezone(dt.timezone.utc)
    fresh_clock = (latest + dt.timedelta(hours=1)).astimezone(dt.timezone.utc)
    stale = {r["table_name"]: r["status"] for r in jobs.source_freshness(spark, faulty_root, stale_clock).collect()}
    fresh = {r["table_name"]: r["status"] for r in jobs.source_freshness(spark, faulty_root, fresh_clock).collect()}
    assert stale["raw_orders"] == "error"
    assert fresh["raw_orders"] == "pass"
