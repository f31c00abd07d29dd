"""Type-2 history (slowly changing dimensions).

A version carries the tracked columns, ``updated_at``, its validity interval
``[valid_from, valid_to)`` (NULL ``valid_to`` = current) and a text id
``scd_id``.  Two change rules:

* timestamp: a key changed iff its ``updated_at`` moved forward; versions
  start at that business time;
* check: a key changed iff a checked column differs (NULL equals NULL);
  versions start at the snapshot run's time.

``snapshot_timestamp`` / ``snapshot_check`` apply one run to stored history.
``replay_*`` compute, in one pass, the history that daily runs over a change
log landed by day would have captured: each key's log rows are reduced to one
state per landing day with windows partitioned by the key, so the work is a
single shuffle and no run loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.dates import epoch_micros, to_ntz

# Far-future end of open versions, for readers that cannot handle NULL.
OPEN_SENTINEL = dt.datetime(9999, 12, 31)
HISTORY_COLS = ("valid_from", "valid_to", "scd_id")
# What a snapshot run does with open versions whose key left the source:
# keep them open, close them at the run time, or close them and add a
# version flagged ``is_deleted``.
HARD_DELETE_MODES = ("ignore", "invalidate", "new_record")


def version_id(key: str, valid_from: str = "valid_from") -> Column:
    """Stable text id of a version: MD5 of the key and start (epoch micros)."""
    return F.md5(F.concat_ws("-", F.col(key).cast("string"), epoch_micros(valid_from).cast("string")))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


# -- one snapshot run over stored history -----------------------------------------
def _split(history: DataFrame):
    open_ = history.where(F.col("valid_to").isNull() | (F.col("valid_to") == to_ntz(OPEN_SENTINEL)))
    closed = history.where(F.col("valid_to").isNotNull() & (F.col("valid_to") != to_ntz(OPEN_SENTINEL)))
    return open_, closed


def _snapshot(
    history: DataFrame,
    source: DataFrame,
    key: str,
    cols: Sequence[str],
    changed: Column,
    starts_at: Column,
    run_at: dt.datetime | None,
    hard_deletes: str,
) -> DataFrame:
    if hard_deletes not in HARD_DELETE_MODES:
        raise ValueError(f"unknown hard_deletes mode {hard_deletes!r}")
    if hard_deletes != "ignore" and run_at is None:
        raise ValueError(f"hard_deletes={hard_deletes} needs run_at")
    flagged = hard_deletes == "new_record" or "is_deleted" in history.columns
    if flagged and "is_deleted" not in history.columns:
        history = history.withColumn("is_deleted", F.lit(False))
    out_cols = [key, *cols, *HISTORY_COLS] + (["is_deleted"] if flagged else [])
    open_, closed = _split(history)
    src = source.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_present"))
    joined = open_.join(src, key, "full_outer")
    has_old = F.col("scd_id").isNotNull()
    has_new = F.col("_present").isNotNull()
    was_deleted = F.coalesce(F.col("is_deleted"), F.lit(False)) if flagged else F.lit(False)
    run_at_col = to_ntz(run_at) if run_at is not None else F.lit(None).cast("timestamp_ntz")

    # Each joined row emits up to two versions in one pass: the old open
    # version (kept, closed by a change, or closed because its key vanished)
    # and a newly opened one (a change, a new or returning key, or a
    # deletion record).  A key returning after a deletion record reopens.
    changed_now = has_old & has_new & (changed | was_deleted)
    vanished_now = has_old & ~has_new & ~was_deleted
    # A key returning after a deletion record starts no earlier than this
    # run, so the deletion version and the new one adjoin.
    returning = has_old & has_new & was_deleted
    starts_at = F.when(
        returning, F.greatest(starts_at, F.coalesce(run_at_col, F.col("valid_from")))
    ).otherwise(starts_at)
    closes_on_delete = vanished_now & F.lit(hard_deletes != "ignore")
    old_end = (
        F.when(changed_now, starts_at)
        .when(closes_on_delete, run_at_col)
        .otherwise(F.col("valid_to"))
    )
    extra_old = [F.col("is_deleted").alias("is_deleted")] if flagged else []
    old_row = F.struct(
        has_old.alias("_keep"), F.col(key).alias(key), *[F.col(c).alias(c) for c in cols],
        F.col("valid_from").alias("valid_from"), old_end.alias("valid_to"), F.col("scd_id").alias("scd_id"),
        *extra_old,
    )
    opens = has_new & (~has_old | changed_now)
    extra_new = [F.lit(False).alias("is_deleted")] if flagged else []
    new_row = F.struct(
        opens.alias("_keep"), F.col(key).alias(key), *[F.col(f"_n_{c}").alias(c) for c in cols],
        starts_at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(None).cast("string").alias("scd_id"), *extra_new,
    )
    versions = [old_row, new_row]
    if hard_deletes == "new_record":
        versions.append(F.struct(
            vanished_now.alias("_keep"), F.col(key).alias(key), *[F.col(c).alias(c) for c in cols],
            run_at_col.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            F.lit(None).cast("string").alias("scd_id"), F.lit(True).alias("is_deleted"),
        ))
    emitted = joined.select(
        F.explode(F.filter(F.array(*versions), lambda r: r["_keep"])).alias("_v")
    ).select("_v.*").drop("_keep")
    emitted = emitted.withColumn("scd_id", F.coalesce(F.col("scd_id"), version_id(key)))
    return closed.select(*out_cols).unionByName(emitted.select(*out_cols))


def snapshot_timestamp(
    history: DataFrame,
    source: DataFrame,
    key: str,
    cols: Sequence[str],
    updated_at: str = "updated_at",
    run_at: dt.datetime | None = None,
    hard_deletes: str = "ignore",
) -> DataFrame:
    """One timestamp-strategy run: ``source`` holds one current row per key.

    ``cols`` must include ``updated_at``.  A key whose ``updated_at`` moved
    forward closes its open version at the new ``updated_at`` and opens one
    from it; a new key opens a version from its ``updated_at``.  Keys missing
    from the source stay open (``ignore``), close at ``run_at``
    (``invalidate``), or close and gain an open ``is_deleted`` version from
    ``run_at`` (``new_record``).
    """
    changed = F.col(f"_n_{updated_at}") > F.col(updated_at)
    return _snapshot(history, source, key, cols, changed, F.col(f"_n_{updated_at}"), run_at, hard_deletes)


def snapshot_check(
    history: DataFrame,
    source: DataFrame,
    key: str,
    cols: Sequence[str],
    check_cols: Sequence[str],
    run_at: dt.datetime,
    hard_deletes: str = "ignore",
) -> DataFrame:
    """One check-strategy run at ``run_at``: versions start at the run time."""
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | _differs(F.col(f"_n_{c}"), F.col(c))
    return _snapshot(history, source, key, cols, changed, to_ntz(run_at), run_at, hard_deletes)


def empty_history(source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """A history with no versions and the columns ``source`` would give it."""
    return source.select(
        key, *cols,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(None).cast("string").alias("scd_id"),
    ).limit(0)


# -- replaying daily runs over a landed change log ------------------------------
def _day_states(log: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                landing_col: str, last_run: int) -> DataFrame:
    """Per (key, landing day): the day's latest row by ``order``.

    Rows landed before the first run count as day 1; rows after ``last_run``
    are never seen.  Identical copies do not matter to a maximum, so they need
    no separate pass.  Partial aggregation reduces a very active key to one
    row per landing day and task before the shuffle; the windows that follow
    see at most one row per key and day.
    """
    day = F.greatest(F.col(landing_col), F.lit(1))
    return (
        log.withColumn("_day", day)
        .where(F.col("_day") <= F.lit(last_run))
        .groupBy(key, "_day")
        .agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])).alias("_s"))
    )


def replay_timestamp_snapshots(
    log: DataFrame,
    key: str,
    cols: Sequence[str],
    updated_at: str = "updated_at",
    tiebreak: str = "log_id",
    landing_col: str = "_batch_day",
    last_run: int = 90,
) -> DataFrame:
    """History captured by runs 1..``last_run`` of the timestamp strategy.

    The state a run sees is each key's landed row with the largest
    (``updated_at``, ``tiebreak``).  As landed rows only accumulate, that
    state's ``updated_at`` never falls, so run n opens a version exactly when
    day n's latest row is later than every row landed before day n; versions
    superseded between two runs are never captured.
    """
    states = _day_states(log, key, [updated_at, tiebreak], cols, landing_col, last_run)
    w = Window.partitionBy(key).orderBy("_day")
    before = F.max(F.col(f"_s.{updated_at}")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = states.withColumn("_before", before).where(
        F.col("_before").isNull() | (F.col(f"_s.{updated_at}") > F.col("_before"))
    )
    versions = opened.select(
        key, *[F.col(f"_s.{c}").alias(c) for c in cols],
        F.col(f"_s.{updated_at}").alias("valid_from"), "_day",
    )
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "scd_id", version_id(key)
    ).select(key, *cols, *HISTORY_COLS)


def replay_check_snapshots(
    log: DataFrame,
    key: str,
    cols: Sequence[str],
    check_cols: Sequence[str],
    first_run_at: dt.datetime,
    updated_at: str = "updated_at",
    tiebreak: str = "log_id",
    landing_col: str = "_batch_day",
    last_run: int = 90,
) -> DataFrame:
    """History captured by runs 1..``last_run`` of the check strategy.

    Run n happens at ``first_run_at + n days`` and sees each key's landed row
    with the largest (``updated_at``, ``tiebreak``).  The state after day n is
    the running maximum of the per-day latest rows; a version opens at run n
    when a checked column differs from the previous state (A, B, A gives
    three versions).
    """
    states = _day_states(log, key, [updated_at, tiebreak], cols, landing_col, last_run)
    w = Window.partitionBy(key).orderBy("_day")
    running = states.withColumn(
        "_state", F.max("_s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    changed = F.lag(F.lit(1)).over(w).isNull()
    for c in check_cols:
        changed = changed | _differs(F.col(f"_state.{c}"), F.lag(F.col(f"_state.{c}")).over(w))
    run_at = F.timestamp_add("DAY", F.col("_day"), to_ntz(first_run_at))
    opened = running.withColumn("_open", changed).where(F.col("_open")).select(
        key, *[F.col(f"_state.{c}").alias(c) for c in cols], run_at.alias("valid_from"), "_day"
    )
    return opened.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "scd_id", version_id(key)
    ).select(key, *cols, *HISTORY_COLS)


# -- readers ----------------------------------------------------------------------
def is_open(valid_to: str = "valid_to") -> Column:
    """Open versions: NULL ``valid_to`` or the far-future sentinel."""
    return F.col(valid_to).isNull() | (F.col(valid_to) == to_ntz(OPEN_SENTINEL))


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(is_open())


def with_open_sentinel(history: DataFrame, sentinel: dt.datetime = OPEN_SENTINEL) -> DataFrame:
    """Open versions end at ``sentinel`` instead of NULL."""
    return history.withColumn("valid_to", F.coalesce(F.col("valid_to"), to_ntz(sentinel)))


def as_of(history: DataFrame, t: dt.datetime) -> DataFrame:
    """Versions valid at ``t`` (``valid_from <= t < valid_to``), flagged if later superseded."""
    at = to_ntz(t)
    valid = history.where((F.col("valid_from") <= at) & ((F.col("valid_to") > at) | F.col("valid_to").isNull()))
    return valid.select((~is_open()).alias("superseded"), *history.columns)


def numbered_versions(history: DataFrame, key: str, min_versions: int) -> DataFrame:
    """Versions of keys with at least ``min_versions``, numbered by ``valid_from``.

    Both the count and the numbering are windows over the key, so they share
    one shuffle; the final listing is a distributed sort.
    """
    w = Window.partitionBy(key)
    numbered = (
        history.withColumn("_versions", F.count(F.lit(1)).over(w))
        .where(F.col("_versions") >= min_versions)
        .withColumn("version_number", F.row_number().over(w.orderBy("valid_from")).cast("int"))
        .drop("_versions")
    )
    return numbered.select("version_number", *history.columns).orderBy(key, "valid_from")


def point_in_time_join(
    facts: DataFrame, history: DataFrame, key: str, ts_col: str, cols: Sequence[str]
) -> DataFrame:
    """Attach to each fact the version of its key valid at ``ts_col``.

    An equi-join on the key with the validity interval as a residual
    condition; facts without a valid version keep NULLs.  A hot key is split
    by AQE's skew-join handling, each split carrying that key's few versions.
    """
    h = history.select(
        F.col(key).alias("_k"), "valid_from", "valid_to", *[F.col(c).alias(f"_v_{c}") for c in cols]
    )
    cond = (
        (facts[key] == h["_k"])
        & (h["valid_from"] <= facts[ts_col])
        & ((facts[ts_col] < h["valid_to"]) | h["valid_to"].isNull())
    )
    joined = facts.join(h, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_v_{c}").alias(c) for c in cols])
