"""Scalar expressions: title case, money, hashed keys and calendar helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roastery.functions.dates import day_number, hours_between, week_start
from roastery.functions.keys import surrogate_key
from roastery.functions.money import cents_to_dollars
from roastery.functions.text import title_case


def test_title_case_words_start_after_any_separator(spark):
    rows = [
        ("o'NEIL ana-LU",), ("  mary  JANE ",), ("élodie VAN der berg",), ("ÅSA öberg",),
        ("",), (None,), ("x2b y",), ("--",),
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [
        "O'Neil Ana-Lu", "  Mary  Jane ", "Élodie Van Der Berg", "Åsa Öberg", "", None, "X2b Y", "--",
    ]


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("o'NEIL ana-LU",), ("mAcDonald",)], "s string")
    once = df.select(title_case("s").alias("s"))
    twice = once.select(title_case("s").alias("s"))
    assert once.collect() == twice.collect()


def test_cents_to_dollars_is_exact(spark):
    df = spark.createDataFrame([(1499,), (-250,), (0,), (None,), (2147483647,)], "c int")
    out = df.select(cents_to_dollars("c").alias("d"))
    assert out.schema["d"].dataType.simpleString() == "decimal(16,2)"
    assert [r[0] for r in out.collect()] == [
        Decimal("14.99"), Decimal("-2.50"), Decimal("0.00"), None, Decimal("21474836.47"),
    ]


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (1, 2)], "a bigint, b bigint")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert len(set(keys)) == 3
    import hashlib

    assert keys[2] == hashlib.md5(b"1-2").hexdigest()


def test_week_start_is_monday(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2029, 10, 1, 8),), (dt.datetime(2029, 10, 7, 23),), (dt.datetime(2029, 10, 8, 0),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(week_start("t")).collect()]
    assert got == [dt.date(2029, 10, 1), dt.date(2029, 10, 1), dt.date(2029, 10, 8)]


def test_day_number_and_hours(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2029, 10, 1, 0, 0), dt.datetime(2029, 10, 2, 12, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(day_number("b", "2029-10-01"), hours_between("b", "a"), F.lit(1)).first()
    assert row[0] == 2
    assert row[1] == 36.0
