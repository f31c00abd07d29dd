"""The order-status history kept current as files of the status log arrive.

Each landing day is one snapshot run: a version opens when an order's newest
status differs from its open version's.  An order's open version and the one
before it are stored by key and carry the newest log row seen; older versions
cannot change any more and are only appended.  So a micro-batch reads the tail
of the orders it holds, whatever the length of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.functions.dates import to_ntz
from roastery.operators.scd2 import HISTORY_COLS, version_id
from roastery.plans.history import FIRST_RUN_AT, ORDER_STATUS_COLS
from roastery.schemas import raw_schema
from roastery.session import checkpoint_dir, small_tasks
from roastery.sources.keyed import WIDTH, KeyedTable
from roastery.sources.storage import Warehouse
from roastery.streaming.events import FILES_PER_BATCH

STORED = ("order_id", *ORDER_STATUS_COLS, "valid_from", "valid_to", "_seen_at", "_seen_log_id")


class StatusHistorySink:
    """``foreachBatch`` target that runs the snapshots of the landing days in a batch.

    A day's files may be spread over several batches: the version that the day
    opened then changes with its later rows, or goes if they bring the former
    status back.  A batch processed twice, and rows older than one already seen,
    leave everything as it is.
    """

    def __init__(self, warehouse: Warehouse, name: str, first_run_at: dt.datetime = FIRST_RUN_AT, width: int = WIDTH):
        self.warehouse, self.name, self.first_run_at = warehouse, name, first_run_at
        self.tail = KeyedTable(warehouse, f"{name}_tail", key="order_id", width=width)
        self.closed = f"{name}_closed"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        # A stream's batches belong to a session of their own, stored tables to the warehouse's.
        with small_tasks(batch.sparkSession), small_tasks(self.warehouse.spark):
            self._merge(batch, batch_id)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        newest = F.max(F.struct(F.col("updated_at").alias("at"), "log_id", "status", F.col("updated_at").alias("shown")))
        landed = batch.groupBy("order_id", F.greatest("_batch_day", F.lit(1)).alias("_day")).agg(newest.alias("_row"))
        landed, folder = self.warehouse.stage(self.name, landed)
        states = landed
        if self.tail.exists():
            tail = self.tail.near_keys(landed)
            day = F.datediff("valid_from", to_ntz(self.first_run_at))
            last = tail.where("valid_to IS NULL").select("order_id", F.struct("_seen_at", "_seen_log_id").alias("_seen"), day.alias("_opened"))
            later = F.col("_seen").isNull() | (F.struct(F.col("_row.at").alias("_seen_at"), F.col("_row.log_id").alias("_seen_log_id")) > F.col("_seen"))
            fresh = landed.join(last, "order_id", "left").where(later).select("order_id", F.greatest("_day", "_opened").alias("_day"), "_row")
            stored = F.struct(F.col("_seen_at").alias("at"), F.col("_seen_log_id").alias("log_id"), "status", F.col("updated_at").alias("shown"))
            old = tail.join(fresh.select("order_id").distinct(), "order_id", "left_semi").select("order_id", day.alias("_day"), stored.alias("_row"))
            states = fresh.unionByName(old).groupBy("order_id", "_day").agg(F.max("_row").alias("_row"))
        versions, versions_folder = self.warehouse.stage(self.name, self._versions(states))
        if not versions.isEmpty():
            closed = versions.where("_from_last > 2").select(*STORED, F.lit(batch_id).alias("_batch"))
            self.warehouse.replace_partitions(self.closed, closed, "_batch")
            self.tail.replace(versions.select("order_id").distinct(), versions.where("_from_last <= 2").select(*STORED))
        self.warehouse.fs.remove_tree(versions_folder)
        self.warehouse.fs.remove_tree(folder)

    def _versions(self, states: DataFrame) -> DataFrame:
        """The versions that follow from an order's newest row of each day, with their number from the last."""
        days = Window.partitionBy("order_id").orderBy("_day")
        running = states.withColumn("_row", F.max("_row").over(days)).withColumn("_end", F.max("_row").over(Window.partitionBy("order_id")))
        before = F.lag("_row").over(days)
        opened = running.withColumn("_opens", before.isNull() | ~F.col("_row.status").eqNullSafe(before["status"])).where("_opens")
        at = F.timestamp_add("DAY", F.col("_day"), to_ntz(self.first_run_at))
        versions = opened.withColumn("valid_from", at).withColumn("valid_to", F.lead("valid_from").over(days))
        seen = F.when(F.col("valid_to").isNull(), F.col("_end")).otherwise(F.col("_row"))
        return versions.select(
            "order_id", "_row.status", F.col("_row.shown").alias("updated_at"), "valid_from", "valid_to",
            seen["at"].alias("_seen_at"), seen["log_id"].alias("_seen_log_id"),
            F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("_day"))).alias("_from_last"),
        )

    def read(self) -> DataFrame:
        """Every version of every order, open ones with NULL ``valid_to``."""
        rows = self.tail.read()
        if self.warehouse.has_partitions(self.closed) and self.warehouse.fs.list_dirs(self.warehouse.partitioned_path(self.closed)):
            rows = rows.select(*STORED).unionByName(self.warehouse.read_partitioned(self.closed).select(*STORED))
        return rows.withColumn("scd_id", version_id("order_id")).select("order_id", *ORDER_STATUS_COLS, *HISTORY_COLS)


def stream_order_status(
    spark: SparkSession, landing_dir: str, sink: StatusHistorySink, checkpoint: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Start a stream that takes in every status-log file present, in landing order, then stops.

    Restarting with the same ``checkpoint`` continues after the last committed batch.
    """
    return (
        spark.readStream.schema(raw_schema("order_status_log"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .writeStream.foreachBatch(sink.merge)
        .option("checkpointLocation", checkpoint or f"{checkpoint_dir(spark)}/streams/{sink.name}")
        .trigger(availableNow=True)
        .start()
    )
