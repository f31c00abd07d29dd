"""The streaming event merge: restarts, replays and late files."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from roastery.plans.history import snap_order_status
from roastery.plans.marts import fct_events
from roastery.schemas import raw_schema
from roastery.session import SMALL_TASKS
from roastery.sources.raw import Sources
from roastery.sources.storage import Warehouse
from roastery.streaming.events import EventFactSink, run_until_caught_up, stream_events
from roastery.streaming.order_status import StatusHistorySink, stream_order_status
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

T = dt.datetime


def _batch(spark, rows):
    return spark.createDataFrame(rows, raw_schema("raw_events"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_merges_restarts_and_ignores_replays(spark, scratch):
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    sink = EventFactSink(Warehouse(spark, os.path.join(scratch, "wh")), "events", "counts")
    first = [
        (1, 7, "page_view", "/a", T(2029, 10, 1, 10), T(2029, 10, 1, 11), 1),
        (2, None, "search", "/s", T(2029, 10, 1, 12), T(2029, 10, 1, 13), 1),
        (2, None, "search", "/s", T(2029, 10, 1, 12), T(2029, 10, 1, 13), 1),
        (3, 7, None, "/c", T(2029, 10, 2, 9), T(2029, 10, 2, 9), 2),
    ]
    _batch(spark, first).coalesce(1).write.mode("append").parquet(landing)
    run_until_caught_up(stream_events(spark, landing, sink, checkpoint))

    # A later file re-delivers event 1 and brings an event three weeks late.
    second = [
        (1, 7, "page_view", "/a", T(2029, 10, 1, 10), T(2029, 10, 4, 0), 4),
        (4, 8, "checkout", "/k", T(2029, 10, 1, 23), T(2029, 10, 22, 0), 22),
    ]
    _batch(spark, second).coalesce(1).write.mode("append").parquet(landing)
    run_until_caught_up(stream_events(spark, landing, sink, checkpoint))

    expected = fct_events(_batch(spark, first + second), keep_synced_at=True)
    cols = expected.columns
    assert _rows(sink.read().select(*cols)) == _rows(expected)

    # Replaying a processed file under a new name merges to the same rows.
    processed = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))[0]
    shutil.copy(os.path.join(landing, processed), os.path.join(landing, "replayed-" + processed))
    run_until_caught_up(stream_events(spark, landing, sink, checkpoint))
    assert _rows(sink.read().select(*cols)) == _rows(expected)

    counts = {(r["event_date"], r["event_type"]): r["events"] for r in sink.read_counts().collect()}
    assert counts[(dt.date(2029, 10, 1), "page_view")] == 1
    assert counts[(dt.date(2029, 10, 1), "checkout")] == 1
    assert counts[(dt.date(2029, 10, 2), None)] == 1


def test_out_of_order_delivery_and_compaction(spark, scratch):
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    sink = EventFactSink(Warehouse(spark, os.path.join(scratch, "wh")), "events")
    late_copy = [(1, 7, "page_view", "/late", T(2029, 10, 1, 10), T(2029, 10, 3, 0), 3)]
    _batch(spark, late_copy).coalesce(1).write.mode("append").parquet(landing)
    run_until_caught_up(stream_events(spark, landing, sink, checkpoint))
    # A file landing later carries the earlier delivery of the same event.
    first_copy = [(1, 7, "page_view", "/first", T(2029, 10, 1, 10), T(2029, 10, 1, 11), 1),
                  (2, 8, "search", "/s", T(2029, 10, 1, 12), T(2029, 10, 1, 12), 1)]
    _batch(spark, first_copy).coalesce(1).write.mode("append").parquet(landing)
    run_until_caught_up(stream_events(spark, landing, sink, checkpoint))
    pages = {r["event_id"]: r["page"] for r in sink.read().collect()}
    assert pages == {1: "/first", 2: "/s"}
    before = _rows(sink.read())
    sink.compact([dt.date(2029, 10, 1)])
    assert _rows(sink.read()) == before


def test_an_event_delivered_again_with_another_day_stays_one_row(spark, scratch):
    """Made-up deliveries of one event that disagree about its day."""
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    sink = EventFactSink(Warehouse(spark, os.path.join(scratch, "wh")), "events", "counts", width=2)
    waves = [
        [(1, 7, "search", "/a", T(2029, 10, 5, 10), T(2029, 10, 5, 11), 5), (9, 7, "search", "/b", T(2029, 10, 5, 10), T(2029, 10, 5, 11), 5)],
        [(1, 7, "search", "/later", T(2029, 10, 6, 10), T(2029, 10, 6, 11), 6)],
        [(1, 7, "search", "/first", T(2029, 10, 4, 10), T(2029, 10, 4, 11), 4)],
        [(1, 7, "search", "/later", T(2029, 10, 7, 10), T(2029, 10, 7, 11), 7)],
    ]
    found = []
    for rows in waves:
        _batch(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        run_until_caught_up(stream_events(spark, landing, EventFactSink(sink.warehouse, "events", "counts", width=2), checkpoint))
        found.append({r["event_id"]: r["page"] for r in sink.read().collect()})
        assert sink.read().count() == 2
    assert found == [{1: "/a", 9: "/b"}, {1: "/a", 9: "/b"}, {1: "/first", 9: "/b"}, {1: "/first", 9: "/b"}]
    assert {str(r["event_date"]): r["events"] for r in sink.read_counts().collect()} == {"2029-10-04": 1, "2029-10-05": 1}


def test_a_batch_repeated_after_a_failure_adds_nothing(spark, scratch, monkeypatch):
    sink = EventFactSink(Warehouse(spark, scratch), "events")
    rows = _batch(spark, [(1, 7, "search", "/a", T(2029, 10, 5, 10), T(2029, 10, 5, 11), 5)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sink.index, "append", _fail)
        sink.merge(rows)
    for _ in range(2):
        sink.merge(rows)
    assert (sink.read().count(), sink.index.read().count()) == (1, 1)


def _fail(rows) -> None:
    raise OSError("made-up failure for the test")


LOG = "order_status_log"


def _status_rows(root: str, spark) -> list[tuple]:
    return [tuple(r) for r in Sources(spark, root).table(LOG).where("order_id % 5 = 0").orderBy("_batch_day", "log_id").collect()]


def test_streamed_status_history_equals_the_daily_runs(spark, scratch):
    """Batches that hold several days, parts of a day, and rows already processed."""
    rows = _status_rows(data_dir("sf0.001"), spark)
    # Made-up days on which later files of the same day take a new status back, or change it again.
    at = T(2029, 12, 1)
    back = [(-1, -1, "placed", at, at, 60), (-2, -1, "shipped", T(2029, 12, 2), at, 61), (-3, -1, "placed", T(2029, 12, 2, 1), at, 61),
            (-4, -1, "shipped", T(2029, 12, 3), at, 62), (-5, -1, "returned", T(2029, 12, 3, 1), at, 62), (-6, -1, "late", T(2029, 12, 2), at, 63)]
    rows = sorted(rows + back, key=lambda r: r[5])
    log = spark.createDataFrame(rows, raw_schema(LOG))
    sink = StatusHistorySink(Warehouse(spark, scratch), "statuses", width=20)
    cuts = [0, len(rows) // 3, *[i for i, r in enumerate(rows) if r[1] == -1 and r[0] in (-3, -5)], len(rows)]
    for number, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        part = spark.createDataFrame(rows[start:stop], raw_schema(LOG))
        sink.merge(part, number)
        if number == 1:
            sink.merge(part, number)
    sink.merge(log.where("_batch_day < 30"), 99)
    assert_same_rows(rows_of_spark(sink.read()), rows_of_spark(snap_order_status(log)))


def test_status_stream_restarts_from_its_checkpoint(spark, scratch):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    sink = StatusHistorySink(Warehouse(spark, os.path.join(scratch, "wh")), "statuses")
    log = Sources(spark, data_dir("sf0.001")).table(LOG)
    for days in ("_batch_day <= 30", "_batch_day > 30"):
        log.where(days).coalesce(1).write.mode("append").parquet(landing)
        run_until_caught_up(stream_order_status(spark, landing, sink, checkpoint))
    assert_same_rows(rows_of_spark(sink.read()), rows_of_spark(snap_order_status(log)))


def test_status_batches_are_dealt_to_small_tasks(spark, scratch):
    sizes = []

    class Watched(Warehouse):
        def stage(self, name, df):
            sizes.extend(s.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") for s in (df.sparkSession, self.spark))
            return super().stage(name, df)

    landing = os.path.join(scratch, "landing")
    Sources(spark, data_dir("sf0.001")).table(LOG).coalesce(1).write.parquet(landing)
    run_until_caught_up(stream_order_status(spark, landing, StatusHistorySink(Watched(spark, os.path.join(scratch, "wh")), "statuses")))
    assert sizes and set(sizes) == {SMALL_TASKS["spark.sql.adaptive.advisoryPartitionSizeInBytes"]}
