"""Document fingerprints from closed syncmers: word sequences chosen by their own content alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.llm.inputs import documents

K = 5
INNER = 2


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column, k: int = K, inner: int = INNER) -> Column:
    """Array of (position, hash) of the closed syncmers of a text.

    A run of ``k`` words is chosen if, of the runs of ``inner`` words in it, the
    one with the smallest hash is the first or the last.  The choice depends on
    nothing outside the run, so a passage gives the same anchors wherever it
    stands.  A text of fewer than ``k`` words is one anchor; one without words
    has none.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    last = k - inner

    def runs(hashes: Column, length: int) -> Column:
        out = hashes
        for j in range(1, length):
            count = F.greatest(F.size(hashes) - j, F.lit(0))
            out = F.zip_with(F.slice(out, F.lit(1), count), F.slice(hashes, F.lit(j + 1), count), lambda a, b: F.xxhash64(a, b))
        return out

    def choose(hashes: Column) -> Column:
        def closed(small: Column) -> Column:
            places = F.filter(
                F.sequence(F.lit(0), F.size(hashes) - k),
                lambda i: F.least(*[F.get(small, i + j) for j in range(last + 1)]) == F.least(F.get(small, i), F.get(small, i + last)),
            )
            return F.transform(places, lambda i: F.struct(i.alias("position"), F.xxhash64(*[F.get(hashes, i + j) for j in range(k)]).alias("hash")))

        short = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(hashes).alias("hash")))
        return F.when(F.size(hashes) >= k, _with(runs(hashes, inner), closed)).when(F.size(hashes) > 0, short).otherwise(F.slice(short, 1, 0))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), choose)


def spaced(found: Column) -> Column:
    """A number for each anchor: its hash together with its distance in words from the anchor before.  It is the same wherever a passage stands."""

    def apart(a: Column, i: Column) -> Column:
        return F.xxhash64(a["hash"], F.when(i > 0, a["position"] - F.get(found, i - 1)["position"]).otherwise(0))

    return F.transform(found, apart)


def likeness(a: Column, b: Column) -> Column:
    """Share of common numbers among all distinct ones of two texts (see ``spaced``).  Two texts without words are alike."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def as_text(found: Column) -> Column:
    """All anchors in the order of the text, each as 8 hexadecimal digits of its position and 16 of its hash."""
    return F.lower(F.array_join(F.transform(found, lambda a: F.concat(F.lpad(F.hex(a["position"]), 8, "0"), F.lpad(F.hex(a["hash"]), 16, "0"))), ""))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next`` of ``columns`` from the row with the next doc_id; the first follows the last.

    Rows lie in ranges of ids, each ordered on its own.  The first row of the
    following range is added to each, so no task orders all rows.  Of rows with
    one id, those with the smaller ``columns`` come first; rows without an id
    come last.  If no row has an id, the last row has no next.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(ranges)], 100 * ranges)).first()[0]
    starts = sorted(set(found or []))
    at = F.greatest(F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("doc_id"))) - 1, F.lit(0)) if starts else F.lit(0)
    placed = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), max(len(starts) - 1, 0)).otherwise(at)).withColumn("_guest", F.lit(False))
    guests = placed.where(F.col("doc_id").isin(starts)).withColumn("_guest", F.lit(True)).withColumn("_range", F.pmod(F.col("_range") - 1, F.lit(max(len(starts), 1))))
    order = Window.partitionBy("_range").orderBy("_guest", F.asc_nulls_last("doc_id"), *columns)
    return placed.unionByName(guests).withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT _guest").drop("_range", "_guest")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text), of the text with its second half replaced, and their likeness.

    A fingerprint holds every anchor with its position, so any changed run of
    words that is or was an anchor shows, however long the text.

    The replacement is the beginning of the next document (see ``with_next``).
    A NULL text counts as empty; a text without words has an empty fingerprint;
    repeated rows are separate documents; other columns are ignored.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    # Anchors are found again for the next text, since they take more space than the texts when rows are moved.
    edited = with_next(own, ["text"]).select("doc_id", "text", F.coalesce("next.text", "text").alias("next_text")).select(
        "*", F.concat(F.substr("text", F.lit(1), F.char_length("text") - half), F.substr("next_text", F.lit(1), half)).alias("edited")
    )
    marked = edited.select("*", anchors(F.col("text")).alias("marks"), anchors(F.col("edited")).alias("edited_marks"), anchors(F.col("next_text")).alias("next_marks"))
    placed = marked.select("*", *[spaced(F.col(c)).alias(f"{c}_spaced") for c in ("marks", "edited_marks", "next_marks")])
    return placed.select(
        "doc_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"), as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks_spaced"), F.col("edited_marks_spaced")).alias("near_edited"),
        likeness(F.col("marks_spaced"), F.col("next_marks_spaced")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_edits(documents(spark, root))
