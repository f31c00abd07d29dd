"""Prepares ``documents`` for training: known languages, no repeated lines, no near copies, packed token sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which ``run``
writes and reads again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm import fuzzy_lines, language, packing, simhash
from roastery.llm.inputs import documents, scratch_folder, stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go.

    NULL and empty texts go, too.  Repeated rows are judged alike, and columns of
    any name stay as they are.
    """
    profiles = language.learn_profiles(language.training_rows(docs))
    judged = language.identify_language(docs.select("text", F.struct(*docs.columns).alias("doc")), profiles)
    return judged.where(judged.lang_pred != language.UNKNOWN).select("doc.*")


def distinct_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier document or line holds already.

    Every row stays, a NULL text as it is, and one that held nothing of its own
    as an empty text.  Rows that share a doc_id, or have none, are documents of
    their own; rows equal in doc_id and text keep the same lines.  Columns of any
    name stay as they are.
    """
    return fuzzy_lines.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id.

    Rows without a doc_id stay only if their group has no other; of rows that
    repeat a doc_id in one group, one stays.  NULL and empty texts are near copies
    of each other.  Columns of any name stay as they are.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def token_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 4096 tokens.

    A NULL or empty text is its end token alone; repeated rows are packed
    repeatedly; columns other than doc_id and text go.
    """
    return packing.pack_documents(docs, packing.tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near copies", distinct_documents),
    ("packing", token_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs, folder = documents(spark, root), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
