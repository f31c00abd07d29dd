"""What changed between two builds of a table, for systems that keep a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers of ``after`` that are new or differ from ``before`` in any column, with their values in ``after``.

    ``changed_columns`` names what differs, in the order of the columns; it is
    NULL for a new customer.  NULL equals NULL, case and blanks count.  Applied
    to ``before``, the rows give ``after``: customers never vanish.
    """
    columns = [c for c in after.columns if c != "customer_id"]
    old = before.select("customer_id", F.struct(*columns).alias("_old"))
    both = after.join(old, "customer_id", "left")
    differ = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), c) for c in columns]))
    new = F.col("_old").isNull()
    found = both.select(
        F.when(new, "insert").otherwise("update").alias("change"), F.when(~new, differ).alias("changed_columns"), *after.columns
    )
    return found.where("change = 'insert' OR size(changed_columns) > 0")
