"""Published tables of a warehouse folder.

Built-in Parquet tables have no row-level DELETE, UPDATE or MERGE, and a table
cannot be overwritten while it is being read.  So a full publish writes a new
version folder, checks it, and then swaps a small pointer file to it (a staged
swap); readers follow the pointer.  Event facts are stored partitioned by day
and replace whole day partitions.  Logs are append-only.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT-"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DEFINITION = "_DEFINITION"


class DefinitionChanged(RuntimeError):
    """A stored result's definition changed and the policy refuses to apply it."""


class _FS:
    """The few Hadoop FileSystem calls the warehouse needs."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: write a sibling, then rename over."""
        p, fs = self._path(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p):
            fs.delete(p, False)
        if not fs.rename(tmp, p):
            raise OSError(f"could not publish pointer {path}")

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def remove_tree(self, path: str) -> None:
        """Remove a folder; callers pass only folders they created in this run."""
        p, fs = self._path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def create_empty(self, path: str) -> None:
        p, fs = self._path(path)
        fs.create(p, False).close()

    def list_files(self, path: str) -> list[str]:
        p, fs = self._path(path)
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def query_text(df: DataFrame) -> str:
    """What ``df`` computes, as text that is the same in every session.

    This is the analyzed plan with column ids numbered by first appearance.  It
    names columns, conditions and literals but no input folders or rows.
    """
    conf, limit = df.sparkSession.conf, "spark.sql.debug.maxToStringFields"
    before, printed = conf.get(limit), io.StringIO()
    conf.set(limit, str((1 << 31) - 1))  # long column lists are shortened otherwise
    try:
        with contextlib.redirect_stdout(printed):
            df.explain(extended=True)
    finally:
        conf.set(limit, before)
    plan = printed.getvalue().partition("== Analyzed Logical Plan ==")[2].partition("== Optimized Logical Plan ==")[0]
    numbers: dict[str, int] = {}
    return re.sub(r"(#|\b[xyz]_)(\d+)", lambda m: f"{m[1]}{numbers.setdefault(m[0], len(numbers))}", plan)


def warehouse_for(spark: SparkSession) -> "Warehouse":
    """The warehouse under the session's table folder.

    ``roastery.warehouse.dir`` wins when set; otherwise a ``roastery`` folder
    under ``spark.sql.warehouse.dir`` is used.
    """
    root = spark.conf.get("roastery.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/roastery"
    return Warehouse(spark, root)


def day_layout(df: DataFrame, day_col: str) -> DataFrame:
    """Lay ``df`` out for a write partitioned by ``day_col``.

    Rows of a day go together; adaptive execution then splits large days over
    several tasks and joins small ones, by the session's advisory partition
    size, so no task has to write a whole large day.
    """
    return df.hint("rebalance", F.col(day_col))


class Warehouse:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FS(spark)

    # -- full tables, published by staged swap ---------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return bool(self._pointers(name))

    def current_version(self, name: str) -> str:
        return max(self._pointers(name)).removeprefix(POINTER)

    def _pointers(self, name: str) -> list[str]:
        return [f for f in self.fs.list_files(self.table_path(name)) if f.startswith(POINTER)]

    def _make_current(self, name: str, version: str) -> None:
        """Point the table to ``version``: versions sort by time, and the newest pointer counts.

        Nothing is deleted or renamed, so the table is never without a current version.
        """
        self.fs.create_empty(f"{self.table_path(name)}/{POINTER}{version}")

    def read(self, name: str) -> DataFrame:
        """The published version of ``name``."""
        version = self.current_version(name)
        return self.spark.read.parquet(f"{self.table_path(name)}/{version}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        partition_by: Iterable[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a new version, check it, then make it current.

        ``check`` runs on the staged copy and raises to refuse the publish; the
        previous version then stays current and the staged copy is removed.
        Returns the published table.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"v{stamp}-{uuid.uuid4().hex[:8]}"
        staged = f"{self.table_path(name)}/{version}"
        writer = df.write.mode("errorifexists")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(staged)
        written = self.spark.read.parquet(staged)
        if check is not None:
            try:
                check(written)
            except Exception:
                self.fs.remove_tree(staged)
                raise
        self._make_current(name, version)
        return written

    def refresh(
        self,
        name: str,
        df: DataFrame,
        definition: str,
        on_configuration_change: str = "apply",
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Recompute a stored result, applying a changed definition by policy.

        ``definition`` names the query that computes the result; with its
        output schema and ``query_text`` it forms a fingerprint stored beside
        the table, so a changed filter is a changed definition.  When
        the fingerprint differs from the stored one: ``apply`` republishes
        under the new definition, ``continue`` keeps the stored result as it
        is, ``fail`` raises ``DefinitionChanged``.  An unchanged definition
        is simply recomputed.
        """
        fingerprint = hashlib.md5(f"{definition}\n{df.schema.json()}\n{query_text(df)}".encode()).hexdigest()
        marker = f"{self.table_path(name)}/{DEFINITION}"
        if self.exists(name) and self.fs.exists(marker):
            stored = self.fs.read_text(marker).strip()
            if stored != fingerprint:
                if on_configuration_change == "continue":
                    return self.read(name)
                if on_configuration_change == "fail":
                    raise DefinitionChanged(f"{name}: definition changed; refresh refused")
                if on_configuration_change != "apply":
                    raise ValueError(f"unknown on_configuration_change {on_configuration_change!r}")
        published = self.publish(name, df, check=check)
        self.fs.write_text(marker, fingerprint)
        return published

    # -- day-partitioned facts -------------------------------------------------
    def partitioned_path(self, name: str) -> str:
        """Folder of a partitioned table: its current version after a full
        refresh, else the folder that partition writes and appends build up."""
        if self.exists(name):
            return f"{self.table_path(name)}/{self.current_version(name)}"
        return f"{self.table_path(name)}/data"

    def has_partitions(self, name: str) -> bool:
        return self.fs.exists(self.partitioned_path(name))

    def read_partitioned(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.partitioned_path(name))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        window_values: Iterable[str] | None = None,
        filled_values: Iterable[str] | None = None,
    ) -> None:
        """Replace the day partitions present in ``df``; leave all others alone.

        Spark's dynamic partition overwrite rewrites exactly the partitions that
        receive rows.  A partition of ``window_values`` that receives none
        would keep stale rows, so each such partition is overwritten with an
        empty batch (Spark's static overwrite of that one partition folder).
        ``filled_values`` names the partitions ``df`` fills; when omitted it is
        computed from ``df`` (a distinct over the partition column, at most one
        row per partition of the window).
        """
        path = self.partitioned_path(name)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
        if window_values is None:
            return
        wanted = {str(v) for v in window_values}
        if not wanted:
            return
        if filled_values is None:
            filled_values = [
                r[0] for r in df.select(partition_col).distinct().collect()
            ]
        filled = {NULL_PARTITION if v is None else str(v) for v in filled_values}
        stored = set(self.fs.list_dirs(path))
        empty_batch = df.limit(0).drop(partition_col)
        for value in sorted(wanted - filled):
            folder = f"{partition_col}={value}"
            if folder in stored:
                empty_batch.write.mode("overwrite").parquet(f"{path}/{folder}")

    def delete_insert_partitions(
        self, name: str, fresh: DataFrame, key: str, partition_col: str, moves: bool = True
    ) -> list:
        """Replace the rows of ``fresh``'s keys, rewriting only touched partitions.

        A partition is touched when it holds a stored row with one of the
        fresh keys, or receives a fresh row.  Finding stored rows reads only
        the key and partition columns.  The touched partitions are rebuilt
        (stored rows minus the fresh keys, plus the fresh rows) into a staging
        folder first, so the rewrite never reads the files it replaces; a
        partition left empty is cleared.  Returns the touched partition values.
        Where rows never move to another partition (``moves`` false), only the
        fresh rows' own are touched, and no other is looked at.

        ``fresh`` is read three times (keys, touched partitions, rebuild); when
        it is an expensive plan, pass a copy written with ``stage`` instead.
        """
        keys = fresh.select(key).distinct()
        touched_rows = fresh.select(partition_col)
        if moves and self.has_partitions(name):
            stored = self.read_partitioned(name)
            touched_rows = touched_rows.unionByName(
                stored.select(key, partition_col).join(keys, key, "left_semi").select(partition_col)
            )
        touched = [r[0] for r in touched_rows.distinct().collect()]
        if not touched:
            return []
        rebuilt = fresh
        if self.has_partitions(name):
            known = [v for v in touched if v is not None]
            in_touched = F.col(partition_col).isin(known) if known else F.lit(False)
            if None in touched:
                in_touched = in_touched | F.col(partition_col).isNull()
            kept = self.read_partitioned(name).where(in_touched).select(*fresh.columns)
            rebuilt = kept.join(keys, key, "left_anti").unionByName(fresh)
        staged = f"{self.table_path(name)}/_staging/{uuid.uuid4().hex}"
        rebuilt.write.partitionBy(partition_col).parquet(staged)
        restaged = self.spark.read.parquet(staged).select(*fresh.columns)
        self.replace_partitions(
            name, day_layout(restaged, partition_col), partition_col,
            window_values=[NULL_PARTITION if v is None else str(v) for v in touched],
        )
        self.fs.remove_tree(staged)
        return touched

    def stage(self, name: str, df: DataFrame) -> tuple[DataFrame, str]:
        """Write ``df`` once to a new staging folder of table ``name``.

        Returns the written rows, read back, and the folder, which the caller
        removes when done.  Later steps then read the staged rows instead of
        recomputing ``df``'s plan, and its lineage is cut on shared storage.
        """
        folder = f"{self.table_path(name)}/_staging/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return self.spark.read.parquet(folder).select(*df.columns), folder

    def replace_all_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Full refresh of a partitioned table: exactly ``df`` afterwards.

        ``df`` is written once, partitioned, into a new version folder, and the
        table's pointer is swapped to it; later partition replacements work
        inside that version.  Readers never see a half-written table.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"v{stamp}-{uuid.uuid4().hex[:8]}"
        day_layout(df, partition_col).write.partitionBy(partition_col).parquet(
            f"{self.table_path(name)}/{version}"
        )
        self._make_current(name, version)

    # -- append-only logs ------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.partitioned_path(name))

    def read_log(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.partitioned_path(name))
