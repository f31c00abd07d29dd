"""The tables the text operators read, and where they keep intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.session import checkpoint_dir
from roastery.sources.storage import Warehouse


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/pages.parquet")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column, NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def held_out(buckets: int, part: int) -> Column:
    """Whether a row is kept from training: CRC32 of its doc_id written as text, modulo ``buckets``, is ``part``.  Rows without an id are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets == part, F.lit(False))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, so that later steps neither recompute it nor lose it with an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back, for wide rows of which later steps need few columns.

    Writing and reading hold a whole row group in memory, by default at least a
    hundred rows; ``rows_at_once`` bounds it for rows of megabytes.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed at the end of the block; nothing read from them may outlive it."""
    root = scratch_folder(spark, "passing")
    count = iter(range(1 << 30))

    def store(df: DataFrame, purpose: str) -> DataFrame:
        folder = f"{root}/{next(count)}-{purpose}"
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    try:
        yield store
    finally:
        Warehouse(spark, root).fs.remove_tree(root)
