"""Keeping the event fact current as clickstream files arrive.

The raw clickstream is read as a file stream with its declared schema.  Each
micro-batch is merged into the day-partitioned event fact: the batch is
reduced to one row per event id, and an index from event id to event day tells
which events are stored already, on whatever day.  The copy that landed first
wins.  There is no watermark and no late-row cut-off: an event arriving weeks
late still lands in its day.  Progress is saved in a checkpoint folder; a batch replayed
after a restart merges to the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.operators.dedupe import earliest_copy
from roastery.plans.marts import fct_events
from roastery.schemas import raw_schema
from roastery.session import checkpoint_dir
from roastery.sources.keyed import WIDTH, KeyedTable
from roastery.sources.storage import NULL_PARTITION, Warehouse, day_layout

# Files a micro-batch takes at most, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000


class EventFactSink:
    """``foreachBatch`` target that merges batches into a stored event fact.

    Events not yet stored are appended to their day partitions; days are
    rewritten only when a batch brings an earlier delivery of an event that is
    already stored (files arriving out of landing order), which may name another
    day.  The index of stored events lies in folders of neighbouring ids; ids
    rise with time, so a batch reads few of them.  Late events thus
    cost an append to their day, not a rewrite of every day they touch, and a
    replayed batch finds nothing new.  ``compact`` rewrites a day's files into
    a few larger ones.  With ``counts_name`` a per-(day, type) count table is
    kept too, recomputed for the touched days from two narrow fact columns.
    """

    def __init__(self, warehouse: Warehouse, name: str, counts_name: str | None = None, width: int = WIDTH):
        self.warehouse = warehouse
        self.name = name
        self.counts_name = counts_name
        self.index = KeyedTable(warehouse, f"{name}_ids", key="event_id", width=width)

    def _staging(self) -> str:
        return f"{self.warehouse.table_path(self.name)}/_staging/{uuid.uuid4().hex}"

    @staticmethod
    def _days_filter(days: list) -> Column:
        known = [d for d in days if d is not None]
        touched = F.col("event_date").isin(known) if known else F.lit(False)
        if None in days:
            touched = touched | F.col("event_date").isNull()
        return touched

    def _replace_days(self, rows: DataFrame, days: list) -> None:
        """Replace the partitions of ``days`` with exactly ``rows``.

        Staged first, so the rewrite never reads the files it replaces.
        """
        staged = self._staging()
        day_layout(rows, "event_date").write.partitionBy("event_date").parquet(staged)
        restaged = rows.sparkSession.read.parquet(staged).select(*rows.columns)
        names = [NULL_PARTITION if d is None else str(d) for d in days]
        self.warehouse.replace_partitions(self.name, day_layout(restaged, "event_date"), "event_date", window_values=names)
        self.warehouse.fs.remove_tree(staged)

    def _rewrite(self, fresh: DataFrame, days: list) -> None:
        """Merge ``fresh`` into the stored ``days`` (first delivery wins) and rewrite them."""
        touched = self._days_filter(days)
        stored = self.warehouse.read_partitioned(self.name).where(touched).select(*fresh.columns)
        self._replace_days(earliest_copy(stored.unionByName(fresh), "event_id", "synced_at"), days)

    def _known(self, fresh: DataFrame) -> DataFrame:
        """``fresh`` with the landing time and day of the stored copy of each event, NULL for new ones."""
        if not self.index.exists() and self.warehouse.has_partitions(self.name):
            self.index.replace_all(self.read().select("event_id", "synced_at", "event_date"))
        if not self.index.exists():
            return fresh.withColumn("_stored_at", F.lit(None).cast("timestamp")).withColumn("_stored_day", F.lit(None).cast("date"))
        stored = self.index.near_keys(fresh).select("event_id", F.col("synced_at").alias("_stored_at"), F.col("event_date").alias("_stored_day"))
        return fresh.join(stored, "event_id", "left")

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge one batch.  The fact is written before the index, so a batch repeated after a failure in between finds its rows by their day."""
        fresh = fct_events(batch, keep_synced_at=True).persist()
        seen = self._known(fresh).persist()
        try:
            new = seen.where(F.col("_stored_at").isNull()).drop("_stored_at", "_stored_day")
            earlier = seen.where(F.col("synced_at") < F.col("_stored_at"))
            days = [r[0] for r in new.select("event_date").distinct().collect()]
            if days:
                added = new
                if self.warehouse.has_partitions(self.name):
                    stored = self.warehouse.read_partitioned(self.name).where(self._days_filter(days)).select("event_id")
                    added = new.join(stored, "event_id", "left_anti")
                day_layout(added, "event_date").write.mode("append").partitionBy("event_date").parquet(self.warehouse.partitioned_path(self.name))
                self.index.append(new.select("event_id", "synced_at", "event_date"))
            moved = [r[0] for r in earlier.select(F.explode(F.array("event_date", "_stored_day"))).distinct().collect()]
            if moved:
                rows = earlier.drop("_stored_at", "_stored_day")
                self._rewrite(rows, moved)
                self.index.replace(rows, rows.select("event_id", "synced_at", "event_date"))
            if self.counts_name and (days or moved):
                touched = list(set(days + moved))
                fact = self.warehouse.read_partitioned(self.name).where(self._days_filter(touched))
                counts = fact.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))
                names = [NULL_PARTITION if d is None else str(d) for d in touched]
                self.warehouse.replace_partitions(self.counts_name, counts, "event_date", window_values=names)
        finally:
            seen.unpersist()
            fresh.unpersist()

    def compact(self, days: list) -> None:
        """Rewrite the given days into few files; rows unchanged."""
        if days and self.warehouse.has_partitions(self.name):
            self._replace_days(self.warehouse.read_partitioned(self.name).where(self._days_filter(days)), days)

    def read(self) -> DataFrame:
        return self.warehouse.read_partitioned(self.name)

    def read_counts(self) -> DataFrame:
        return self.warehouse.read_partitioned(self.counts_name)


def stream_events(
    spark: SparkSession,
    landing_dir: str,
    sink: EventFactSink,
    checkpoint: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a stream merging every available landed file into ``sink``.

    Runs with ``availableNow``: all files present at start are processed in
    micro-batches, then the query stops.  Restarting with the same
    ``checkpoint`` continues after the last committed batch.
    """
    location = checkpoint or f"{checkpoint_dir(spark)}/streams/{sink.name}"
    return (
        spark.readStream.schema(raw_schema("raw_events"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .writeStream.foreachBatch(sink.merge)
        .option("checkpointLocation", location)
        .trigger(availableNow=True)
        .start()
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
