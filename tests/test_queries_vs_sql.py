"""Every job with a reference SQL statement, compared with DuckDB as multisets.

Runs on the sf0.01 tables and on the small tables with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from roastery import jobs
from roastery.plans import  quality
from roastery.plans import reference_sql as ref
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck_for

MODELS = [name for name, _ in ref.model_ctes()]

CASES = {name: (getattr(jobs, name), ref.model_sql(name)) for name in MODELS}


@pytest.fixture(scope="module")
def warehouse_dir(spark, tmp_path_factory):
    spark.conf.set("roastery.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    return True


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, warehouse_dir, scale, name):
    root = data_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck_for(root), sql))


def test_contract_columns(spark, warehouse_dir):
    root = data_dir("sf0.001")
    from roastery.schemas import model_schema

    for name in ("dim_customers", "fct_orders", "fct_events", "stg_customers", "stg_orders"):
        df = getattr(jobs, name)(spark, root)
        got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        want = [(f.name, f.dataType.simpleString()) for f in model_schema(name).fields]
        assert got == want, name


def test_approximations_stay_within_bounds(spark, warehouse_dir):
    root = data_dir("sf0.01")
    exact = {r["event_date"]: r["active_customers"] for r in jobs.daily_active_customers(spark, root).collect()}
    for r in jobs.approx_daily_visitors(spark, root).collect():
        assert abs(r["approx_customers"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]
    values = sorted(r["lifetime_value"] for r in jobs.ltv_quartile(spark, root).collect())
    n = len(values)
    for r in jobs.approx_ltv_quantiles(spark, root).collect():
        v, p = r["value"], r["p"]
        assert v in values
        assert sum(1 for x in values if x <= v) >= (p - 0.01) * n
        assert sum(1 for x in values if x < v) <= (p + 0.01) * n


def test_top_customers_and_row_limit(spark, warehouse_dir):
    root = data_dir("sf0.01")
    dim = {r["customer_id"]: r["lifetime_value"] for r in jobs.dim_customers(spark, root).collect()}
    top = jobs.top_customers(spark, root).collect()
    assert len(top) == 10
    cut = min(r["lifetime_value"] for r in top)
    chosen = {r["customer_id"] for r in top}
    assert all(cid in chosen for cid, v in dim.items() if v > cut)
    stg = rows_of_spark(jobs.stg_events(spark, root))
    limited = rows_of_spark(jobs.dev_row_limit(spark, root))
    assert sum(limited.values()) == 1000 and not (limited - stg)
    assert jobs.dev_row_limit(spark, root, row_limit=0).count() == 0
    assert jobs.dev_row_limit(spark, root, target="prod").count() == sum(stg.values())


def test_quartiles_have_equal_sizes_and_respect_order(spark, warehouse_dir):
    rows = jobs.ltv_quartile(spark, data_dir("odd")).collect()
    n = len(rows)
    sizes = [sum(1 for r in rows if r["ltv_quartile"] == q) for q in (1, 2, 3, 4)]
    assert sizes == [n // 4 + (1 if q < n % 4 else 0) for q in range(4)]
    by_tile = {q: [r["lifetime_value"] for r in rows if r["ltv_quartile"] == q] for q in (1, 2, 3, 4)}
    for q in (1, 2, 3):
        assert min(by_tile[q]) >= max(by_tile[q + 1])


def test_run_audit_matches_sql_and_appends(spark, warehouse_dir):
    root = data_dir("sf0.01")
    got = jobs.run_audit(spark, root).drop("finished_at")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck_for(root), quality.RUN_AUDIT_SQL))
    from roastery.sources.storage import warehouse_for

    logged = warehouse_for(spark).read_log("run_log").select(*got.columns)
    assert not (rows_of_spark(got) - rows_of_spark(logged))


def test_seed_load_is_typed_and_replaces(spark, warehouse_dir):
    from roastery.sources.seeds import STACKED_LOOKUPS_SQL

    root = data_dir("sf0.01")
    first = rows_of_spark(jobs.seed_load(spark, root))
    second = rows_of_spark(jobs.seed_load(spark, root))
    assert first == second
    assert_same_rows(second, rows_of_duck(duck_for(root), STACKED_LOOKUPS_SQL))
