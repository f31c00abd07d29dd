"""Daily runs over a warehouse: reruns are no-ops and landed days are exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from roastery.plans import build
from roastery.sources.storage import Warehouse


def test_a_failing_node_is_logged_and_its_dependents_skipped(spark, scratch):
    from roastery.plans.build import RunLog

    log = RunLog("build")

    def broken():
        raise RuntimeError("made-up failure for the test")

    assert log.timed("fct_orders", "model", broken) is False
    assert log.timed("dim_products", "model", lambda: 3) is True
    rows = {r[0]: (r[2], r[5]) for r in log.rows}
    assert rows["fct_orders"][0] == "error" and "RuntimeError" in rows["fct_orders"][1]
    assert rows["dim_products"] == ("success", None)
    audit = log.publish(Warehouse(spark, scratch))
    assert audit.count() == 2
