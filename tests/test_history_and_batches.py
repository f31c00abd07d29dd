"""Type-2 history, day batches, landing and storage on small hand-built tables.

Every replay computed in one pass is checked against running the one-run
operators day by day.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roastery.operators import scd2
from roastery.plans import history
from roastery.sources.storage import DefinitionChanged, Warehouse

T = dt.datetime
ADDRESS_LOG = (
    "log_id bigint, customer_id bigint, address string, city string, country_code string, "
    "updated_at timestamp_ntz, _synced_at timestamp, _batch_day int"
)
STATUS_LOG = "log_id bigint, order_id bigint, status string, updated_at timestamp_ntz, _synced_at timestamp, _batch_day int"


def _address_log(spark):
    s = T(2029, 10, 1)
    rows = [
        # customer 42 moves Lisbon -> Porto; the Porto row is delivered twice
        (1, 42, "Rua A", "Lisbon", "PT", T(2029, 10, 1, 9, 14), s, 1),
        (2, 42, "Rua B", "Porto", "PT", T(2029, 10, 3, 16, 2), s, 3),
        (3, 42, "Rua B", "Porto", "PT", T(2029, 10, 3, 16, 2), s, 3),
        (3, 42, "Rua B", "Porto", "PT", T(2029, 10, 3, 16, 2), s, 3),
        # customer 7: two versions on one day (only the later is captured), a late
        # older row that changes nothing, and a NULL city
        (10, 7, "A", "X", "ES", T(2029, 10, 1), s, 1),
        (11, 7, "B", "Y", "ES", T(2029, 10, 2, 8), s, 2),
        (12, 7, "C", None, "ES", T(2029, 10, 2, 9), s, 2),
        (13, 7, "Old", "Z", "ES", T(2029, 9, 30), s, 4),
        # customer 9: same update time, larger log id, lands later: no new version
        (20, 9, "P", "Q", "FR", T(2029, 10, 1), s, 1),
        (21, 9, "P2", "Q", "FR", T(2029, 10, 1), s, 2),
    ]
    return spark.createDataFrame(rows, ADDRESS_LOG)


def _loop_timestamp_runs(log, last_run):
    cols = list(history.CUSTOMER_COLS)
    hist = None
    for n in range(1, last_run + 1):
        state = history.latest_states(log.where(F.greatest("_batch_day", F.lit(1)) <= n), "customer_id", history.CUSTOMER_COLS)
        if hist is None:
            hist = scd2.empty_history(state, "customer_id", cols)
        hist = scd2.snapshot_timestamp(hist, state, "customer_id", cols).cache()
    return hist


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_timestamp_replay_matches_daily_runs(spark):
    log = _address_log(spark)
    replay = history.snap_customers(log, last_run=5)
    looped = _loop_timestamp_runs(log, 5).select(*replay.columns)
    assert _rows(replay) == _rows(looped)
    got = {(r["customer_id"], r["address"]): (r["valid_from"], r["valid_to"]) for r in replay.collect()}
    assert got[(42, "Rua A")] == (T(2029, 10, 1, 9, 14), T(2029, 10, 3, 16, 2))
    assert got[(42, "Rua B")] == (T(2029, 10, 3, 16, 2), None)
    assert (7, "B") not in got and got[(7, "C")][1] is None
    assert (9, "P2") not in got


def test_history_intervals_adjoin_and_rerun_is_noop(spark):
    log = _address_log(spark)
    hist = history.snap_customers(log, last_run=5)
    state = history.latest_states(log, "customer_id", history.CUSTOMER_COLS)
    rerun = scd2.snapshot_timestamp(hist, state, "customer_id", list(history.CUSTOMER_COLS))
    assert _rows(rerun.select(*hist.columns)) == _rows(hist)
    ordered = {}
    for r in hist.orderBy("customer_id", "valid_from").collect():
        ordered.setdefault(r["customer_id"], []).append((r["valid_from"], r["valid_to"]))
    for versions in ordered.values():
        for (f1, t1), (f2, _) in zip(versions, versions[1:]):
            assert t1 == f2
        assert versions[-1][1] is None
    assert hist.select("scd_id").distinct().count() == hist.count()


def test_check_replay_matches_daily_runs_with_a_b_a(spark):
    s = T(2029, 10, 1)
    rows = [
        (1, 5, "placed", T(2029, 10, 1, 8), s, 1),
        (2, 5, "shipped", T(2029, 10, 2, 8), s, 2),
        (3, 5, "placed", T(2029, 10, 3, 8), s, 3),
        (3, 5, "placed", T(2029, 10, 3, 8), s, 3),
        (4, 6, None, T(2029, 10, 1, 9), s, 1),
        (5, 6, None, T(2029, 10, 2, 9), s, 2),
        (6, 6, "Shipped", T(2029, 10, 4, 9), s, 4),
        (7, 6, "late", T(2029, 9, 1), s, 5),
    ]
    log = spark.createDataFrame(rows, STATUS_LOG)
    replay = history.snap_order_status(log, last_run=5)
    hist = None
    cols = list(history.ORDER_STATUS_COLS)
    for n in range(1, 6):
        state = history.latest_states(log.where(F.col("_batch_day") <= n), "order_id", history.ORDER_STATUS_COLS)
        if hist is None:
            hist = scd2.empty_history(state, "order_id", cols)
        hist = scd2.snapshot_check(hist, state, "order_id", cols, ["status"], T(2029, 10, 1) + dt.timedelta(days=n)).cache()
    assert _rows(replay) == _rows(hist.select(*replay.columns))
    statuses = [r["status"] for r in replay.where("order_id = 5").orderBy("valid_from").collect()]
    assert statuses == ["placed", "shipped", "placed"]
    assert replay.where("order_id = 6").count() == 2


def test_hard_deletes_invalidate_closes_open_versions(spark):
    log = _address_log(spark)
    hist = history.snap_customers(log, last_run=5)
    state = history.latest_states(log, "customer_id", history.CUSTOMER_COLS).where("customer_id <> 42")
    run_at = T(2029, 10, 10)
    out = scd2.snapshot_timestamp(hist, state, "customer_id", list(history.CUSTOMER_COLS), run_at=run_at, hard_deletes="invalidate")
    assert out.count() == hist.count()
    closed = out.where("customer_id = 42 AND address = 'Rua B'").first()
    assert closed["valid_to"] == run_at
    assert out.where("customer_id = 7 AND valid_to IS NULL").count() == 1


def test_readers_accept_null_or_sentinel(spark):
    hist = history.snap_customers(_address_log(spark), last_run=5)
    sentinel = scd2.with_open_sentinel(hist)
    assert sentinel.where(F.col("valid_to").isNull()).count() == 0
    assert _rows(scd2.current_versions(hist)) == _rows(
        scd2.current_versions(sentinel).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    )
    edge = T(2029, 10, 3, 16, 2)
    at = {r["address"]: r["superseded"] for r in scd2.as_of(hist, edge).where("customer_id = 42").collect()}
    assert at == {"Rua B": False}
    at_s = {r["address"]: r["superseded"] for r in scd2.as_of(sentinel, edge).where("customer_id = 42").collect()}
    assert at_s == {"Rua B": False}


def test_point_in_time_join_boundaries(spark):
    hist = history.snap_customers(_address_log(spark), last_run=5)
    orders = spark.createDataFrame(
        [(1, 42, T(2029, 10, 3, 16, 2)), (2, 42, T(2029, 10, 1, 9, 13)), (3, None, T(2029, 10, 2)),
         (4, 42, T(2029, 10, 2)), (5, 999, T(2029, 10, 2))],
        "order_id bigint, customer_id bigint, ordered_at timestamp_ntz",
    )
    got = {r["order_id"]: r["address"] for r in history.orders_with_customer_version(orders, hist).collect()}
    assert got == {1: "Rua B", 2: None, 3: None, 4: "Rua A", 5: None}


EVENTS = "id bigint, customer_id bigint, event_type string, page string, event_ts timestamp_ntz, _synced_at timestamp, _batch_day int"


def _events(spark):
    rows = []
    for i in range(1, 31):
        day = 1 + i % 5
        ts = T(2029, 10, 1) + dt.timedelta(days=day - 1, hours=i % 24)
        delay = 0 if i % 4 else (1 if i % 8 else 3)
        synced = ts + dt.timedelta(days=delay)
        rows.append((i, i % 3 or None, "page_view", "/p", ts, synced, day + delay))
    rows.append((5, 2, "page_view", "/p", rows[4][4], rows[4][5] + dt.timedelta(days=1), rows[4][6] + 1))
    rows.append((31, None, "search", "/s", T(2029, 10, 1, 0, 0), T(2029, 10, 1, 0, 0), 1))
    return spark.createDataFrame(rows, EVENTS)


def test_publish_refusal_keeps_the_previous_version(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = spark.createDataFrame([(1,)], "x int")
    wh.publish("t", first)

    def refuse(df):
        raise ValueError("refused")

    with pytest.raises(ValueError):
        wh.publish("t", spark.createDataFrame([(2,)], "x int"), check=refuse)
    assert [r[0] for r in wh.read("t").collect()] == [1]
    wh.publish("t", spark.createDataFrame([(3,)], "x int"))
    assert [r[0] for r in wh.read("t").collect()] == [3]


def test_partition_delete_insert_moves_keys_and_clears_empty_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    ddl = "k bigint, v string, p int"
    wh.delete_insert_partitions("t", spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], ddl), "k", "p")
    # Key 3 moves from partition 2 to 1 (partition 2 empties); key 4 is new.
    touched = wh.delete_insert_partitions("t", spark.createDataFrame([(3, "c2", 1), (4, "d", 3)], ddl), "k", "p")
    assert sorted(touched) == [1, 2, 3]
    got = sorted(tuple(r) for r in wh.read_partitioned("t").select("k", "v", "p").collect())
    assert got == [(1, "a", 1), (2, "b", 1), (3, "c2", 1), (4, "d", 3)]
    again = wh.delete_insert_partitions("t", spark.createDataFrame([(3, "c2", 1), (4, "d", 3)], ddl), "k", "p")
    assert sorted(again) == [1, 3]
    assert sorted(tuple(r) for r in wh.read_partitioned("t").select("k", "v", "p").collect()) == got


def test_refresh_notices_a_changed_filter_but_not_new_rows(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    for day, rows in enumerate([[(1, 5), (2, 7)], [(1, 6), (3, 9)]]):
        spark.createDataFrame(rows, "k int, v int").write.parquet(f"{scratch}/day{day}")
    totals = lambda day, least: spark.read.parquet(f"{scratch}/day{day}").where(f"k >= {least}").groupBy("k").sum("v")
    wh.refresh("totals", totals(0, 1), "totals")
    assert sorted(map(tuple, wh.refresh("totals", totals(1, 1), "totals", "fail").collect())) == [(1, 6), (3, 9)]
    with pytest.raises(DefinitionChanged):
        wh.refresh("totals", totals(1, 2), "totals", "fail")
    assert wh.refresh("totals", totals(1, 2), "totals", "continue").count() == 2
    assert [tuple(r) for r in wh.refresh("totals", totals(1, 2), "totals", "apply").collect()] == [(3, 9)]


def test_refresh_applies_keeps_or_refuses_a_changed_definition(spark, scratch):
    wh = Warehouse(spark, scratch)
    v1 = spark.createDataFrame([(1,)], "x int")
    wh.refresh("daily", v1, "sum of x")
    wh.refresh("daily", spark.createDataFrame([(2,)], "x int"), "sum of x")
    assert [r[0] for r in wh.read("daily").collect()] == [2]
    changed = spark.createDataFrame([(3, 4)], "x int, y int")
    assert [tuple(r) for r in wh.refresh("daily", changed, "x and y", "continue").collect()] == [(2,)]
    with pytest.raises(DefinitionChanged):
        wh.refresh("daily", changed, "x and y", "fail")
    assert [tuple(r) for r in wh.refresh("daily", changed, "x and y", "apply").collect()] == [(3, 4)]


def test_deleted_customer_that_returns_opens_a_new_version(spark):
    log = _address_log(spark)
    cols = list(history.CUSTOMER_COLS)
    hist = history.snap_customers(log, last_run=5)
    state = history.latest_states(log, "customer_id", history.CUSTOMER_COLS)
    gone = scd2.snapshot_timestamp(
        hist, state.where("customer_id <> 9"), "customer_id", cols, run_at=T(2029, 10, 10), hard_deletes="invalidate"
    )
    back = state.where("customer_id = 9").withColumn("updated_at", F.lit(T(2029, 10, 12)).cast("timestamp_ntz"))
    returned = scd2.snapshot_timestamp(gone, back.unionByName(state.where("customer_id <> 9")), "customer_id", cols)
    versions = returned.where("customer_id = 9").orderBy("valid_from").collect()
    assert [(v["valid_from"], v["valid_to"]) for v in versions] == [
        (T(2029, 10, 1), T(2029, 10, 10)), (T(2029, 10, 12), None),
    ]


def test_hard_deletes_new_record_adds_a_deletion_version_and_reopens(spark):
    log = _address_log(spark)
    cols = list(history.CUSTOMER_COLS)
    hist = history.snap_customers(log, last_run=5)
    state = history.latest_states(log, "customer_id", history.CUSTOMER_COLS)
    run_at = T(2029, 10, 10)
    gone = scd2.snapshot_timestamp(
        hist, state.where("customer_id <> 42"), "customer_id", cols, run_at=run_at, hard_deletes="new_record"
    )
    v42 = gone.where("customer_id = 42").orderBy("valid_from").collect()
    assert [(v["address"], v["valid_to"], v["is_deleted"]) for v in v42] == [
        ("Rua A", T(2029, 10, 3, 16, 2), False), ("Rua B", run_at, False), ("Rua B", None, True),
    ]
    # Still missing at the next run: nothing changes.
    again = scd2.snapshot_timestamp(
        gone, state.where("customer_id <> 42"), "customer_id", cols, run_at=T(2029, 10, 11), hard_deletes="new_record"
    )
    assert _rows(again) == _rows(gone)
    back = scd2.snapshot_timestamp(gone, state, "customer_id", cols, run_at=T(2029, 10, 12), hard_deletes="new_record")
    v42 = back.where("customer_id = 42").orderBy("valid_from").collect()
    assert v42[-1]["is_deleted"] is False and v42[-1]["valid_to"] is None
    assert v42[-2]["is_deleted"] is True and v42[-2]["valid_to"] == v42[-1]["valid_from"]


def test_snapshot_run_extends_stored_history_by_one_run(spark, scratch):
    from roastery.plans import build
    from tests.conftest import data_dir

    root = data_dir("sf0.001")
    wh = Warehouse(spark, scratch)
    build.snapshot_run(spark, root, wh, day=40)
    results = build.snapshot_run(spark, root, wh, day=41).collect()
    assert {r["status"] for r in results} == {"success"}
    log = spark.read.parquet(os.path.join(root, "customer_address_log.parquet"))
    status_log = spark.read.parquet(os.path.join(root, "order_status_log.parquet"))
    assert _rows(wh.read("snap_customers")) == _rows(history.snap_customers(log, last_run=41))
    assert _rows(wh.read("snap_order_status")) == _rows(history.snap_order_status(status_log, last_run=41))


def test_full_refresh_of_a_partitioned_table_drops_vanished_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    ddl = "k bigint, v string, p int"
    wh.replace_all_partitions("t", spark.createDataFrame([(1, "a", 1), (2, "b", 2)], ddl), "p")
    wh.replace_all_partitions("t", spark.createDataFrame([(1, "a2", 1), (3, "c", 3)], ddl), "p")
    assert sorted(tuple(r) for r in wh.read_partitioned("t").select("k", "v", "p").collect()) == [
        (1, "a2", 1), (3, "c", 3),
    ]
