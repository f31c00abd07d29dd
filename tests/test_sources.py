"""Declared-schema reads of raw tables and typed lookup loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roastery.sources.raw import SchemaMismatch, read_source
from roastery.sources.seeds import read_seed_csv, stacked_lookups
from tests.conftest import data_dir


def test_source_scan_keeps_declared_types(spark):
    df = read_source(spark, data_dir("sf0.001"), "raw_orders")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["ordered_at"] == "timestamp_ntz" and types["_synced_at"] == "timestamp"
    assert types["id"] == "bigint" and types["_batch_day"] == "int"


def test_source_scan_refuses_missing_or_retyped_columns(spark, scratch):
    raw = read_source(spark, data_dir("sf0.001"), "raw_orders")
    raw.drop("status").write.parquet(os.path.join(scratch, "raw_orders.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column status"):
        read_source(spark, scratch, "raw_orders")
    other = os.path.join(scratch, "retyped")
    raw.withColumn("customer_id", F.col("customer_id").cast("string")).write.parquet(
        os.path.join(other, "raw_orders.parquet")
    )
    with pytest.raises(SchemaMismatch, match="customer_id"):
        read_source(spark, other, "raw_orders")


def test_seed_csv_is_typed_and_fails_on_a_bad_value(spark, scratch):
    good = os.path.join(scratch, "methods.csv")
    with open(good, "w") as fh:
        fh.write("payment_method,display_name,fee_percent\ncard,Card,1.40\n wallet,Wallet,0.00\n")
    df = read_seed_csv(spark, good, "payment_methods")
    assert df.schema["fee_percent"].dataType.simpleString() == "decimal(5,2)"
    assert sorted(r["payment_method"] for r in df.collect()) == [" wallet", "card"]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("payment_method,display_name,fee_percent\ncard,Card,abc\n")
    with pytest.raises(Exception):
        read_seed_csv(spark, bad, "payment_methods").collect()


def test_lookups_stack_without_changes(spark):
    countries = read_source(spark, data_dir("sf0.001"), "country_codes")
    methods = read_source(spark, data_dir("sf0.001"), "payment_methods")
    stacked = stacked_lookups(countries, methods)
    assert stacked.count() == countries.count() + methods.count()
    assert stacked.where("lookup = 'payment_methods' AND region IS NOT NULL").count() == 0
