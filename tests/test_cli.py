"""The command line and the lookup column listing with its fallback."""

from __future__ import annotations

from roastery.__main__ import main
from roastery.plans.intermediate import column_values
from tests.conftest import data_dir


def test_checks_command_exits_nonzero_on_failures(spark, capsys):
    code = main(["checks", "--root", data_dir("sf0.001"), "--master", "local[2]"])
    out = capsys.readouterr().out
    assert "unique:stg_orders.order_id\t0\tpass" in out
    assert code == (1 if "\tfail" in out else 0)


def test_column_values_falls_back_when_empty(spark):
    empty = spark.createDataFrame([(None,), (None,)], "payment_method string")
    got = [tuple(r) for r in column_values(empty, "payment_method", ["card", "voucher"]).collect()]
    assert got == [(1, "card"), (2, "voucher")]
    assert column_values(empty, "payment_method").count() == 0
    mixed = spark.createDataFrame([("b",), ("B",), (" a",), (None,), ("b",)], "payment_method string")
    assert [tuple(r) for r in column_values(mixed, "payment_method").collect()] == [(1, " a"), (2, "B"), (3, "b")]
