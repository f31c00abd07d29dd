"""Exact duplicates found by a stream that remembers every text it has seen."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.inputs import cut, scratch_folder
from roastery.sources.storage import Warehouse

# State on disk; no space is set aside in advance, which with many partitions takes more than the state itself.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FILES_PER_BATCH = 1000
HOT_SHARE = 1000  # a digest is hot if more than one row in so many has it; there are fewer hot ones than this
PARTS = 64  # into which the rows of a hot digest are dealt


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one blank; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _rows(files: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    body = normalised(F.col("text"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return files.select("doc_id", place.alias("place"), digest(body).alias("digest"), body.alias("body"))


def remember(spark: SparkSession, path: str, memory: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take the files under ``path`` that are new to ``memory`` into its state, and return all it holds.

    One row for each digest: the smallest doc_id with the place of its text
    (file and row), and the number of rows seen.  The state lies on the
    executors' disks and in the folder ``memory``, never expires, and a later
    call with the same folder goes on from it.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    folder, _, name = path.rstrip("/").rpartition("/")
    either = f"{folder}/{{{name}}}"  # as a pattern, the path may be a folder or a single file
    arriving = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(either)
    seen = _rows(arriving, digest).groupBy("digest").agg(F.min("place").alias("keeper"), F.count("*").alias("size"))
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", memory).trigger(availableNow=True).start().awaitTermination()
        held = spark.read.format("statestore").load(memory)
        return cut(held.select("key.digest", F.col("value.min").alias("keeper"), F.col("value.count").alias("size")))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _earlier_texts(spark: SparkSession, wanted: DataFrame) -> DataFrame:
    """(digest, kept_body) of ``wanted`` (digest, keeper) texts, read from the files and rows where they were seen; lost files give none."""
    files = Warehouse(spark, "").fs
    # As many names as files were taken in, which Spark lists on the driver to read them at all.
    there = [r["file"] for r in wanted.select("keeper.file").distinct().collect() if files.exists(r["file"])]
    if not there:
        return spark.createDataFrame([], "digest string, kept_body string")
    texts = spark.read.schema("text string").parquet(*there).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), normalised(F.col("text")).alias("kept_body")
    )
    return texts.join(wanted.select("digest", "keeper.file", "keeper.row"), ["file", "row"]).select("digest", "kept_body")


def exact_duplicates(spark: SparkSession, path: str, memory: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of the Parquet files under ``path`` (doc_id, text).

    Texts are equal when they are after ``normalised``.  The row with the
    smallest doc_id stays; of rows with that same id, the first by file and
    place.  Rows without an id stay only among themselves.  NULL and empty texts
    are equal; other columns are ignored.

    A row whose digest was seen before is compared byte by byte with the text
    at the remembered place.  Should two texts share a digest, those unlike the
    remembered one are grouped by their bytes.

    With the ``memory`` of earlier calls, rows are also compared with the texts
    seen then, and sizes count those.  Where the file of a remembered text is
    gone, equal digests count as equal texts.
    """
    held = remember(spark, path, memory or scratch_folder(spark, "seen-texts"), digest)
    total = held.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    is_hot = F.col("size") * HOT_SHARE > total
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    hot = F.broadcast(held.where(is_hot).select("digest", F.lit(True).alias("hot")))
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("place"), F.lit(PARTS)).cast("int")).otherwise(0)
    rows = _rows(spark.read.parquet(path), digest).join(hot, "digest", "left").withColumn("part", part)
    # Only rows of repeated digests keep their text.
    marked = cut(rows.join(held.withColumn("part", F.explode(parts)), ["digest", "part"]).select(
        "doc_id", "place", "keeper", "size", "digest", "part", sha256(F.col("body")).alias("text_sha256"), F.when(F.col("size") > 1, F.col("body")).alias("body")
    ))
    single = marked.where("size = 1").select("doc_id", "place", "keeper", "size", "text_sha256")
    hits = marked.where("size > 1")
    remembered = hits.where("place = keeper").select("digest", "size", F.col("body").alias("kept_body"))
    if memory:
        elsewhere = cut(hits.groupBy("digest").agg(F.first("keeper").alias("keeper"), F.first("size").alias("size")).join(remembered, "digest", "left_anti"))
        remembered = remembered.unionByName(_earlier_texts(spark, elsewhere).join(elsewhere.select("digest", "size"), "digest"))
    dealt = remembered.select("digest", "kept_body", F.explode(parts).alias("part"))
    alike = F.coalesce(F.col("body") == F.col("kept_body"), F.lit(True))
    compared = hits.join(dealt, ["digest", "part"], "left").withColumn("alike", alike).drop("kept_body")
    other = compared.where("NOT alike").groupBy("digest", "body").agg(F.min("place").alias("other_keeper"), F.count("*").alias("other_size"), F.first("size").alias("size"))
    unlike = other.groupBy("digest").agg(F.sum("other_size").alias("unlike"), F.first("size").alias("size")).select("digest", "unlike", F.explode(parts).alias("part"))
    alike = compared.where("alike").join(unlike, ["digest", "part"], "left").select(
        "doc_id", "place", "keeper", (F.col("size") - F.coalesce("unlike", F.lit(0))).alias("size"), "text_sha256"
    )
    apart = compared.where("NOT alike").drop("size").join(other, ["digest", "body"]).select(
        "doc_id", "place", F.col("other_keeper").alias("keeper"), F.col("other_size").alias("size"), "text_sha256"
    )
    return single.unionByName(alike).unionByName(apart).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("size").alias("group_size"), (F.col("place") == F.col("keeper")).alias("kept"), "text_sha256"
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates in the whole ``documents`` table."""
    return exact_duplicates(spark, f"{root}/documents.parquet")
