"""Near-duplicate documents by exact comparison of SimHash fingerprints in tiles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.components import connected_components, merge_labels
from roastery.llm.inputs import cut, documents, text_bytes

SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
TILE_ROWS = 4096
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, repeats counted.

    A-Z are lower-cased, words are what ASCII white space separates.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    total = max(len(words) - shingle + 1, 1)
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, 1 << 15):
        part = words[start : min(start + (1 << 15), total) + shingle - 1]
        grams = map(b" ".join, zip(*(itertools.islice(part, k, None) for k in range(shingle)), strict=False))
        if total == 1:
            grams = [b" ".join(words)]
        hashes = np.array([digest(g, SEED) for g in grams], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits bigint) for every row of ``docs``; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["body"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("body")).mapInArrow(run, "doc_id bigint, bits bigint")


def _segment_counts(bits: Column) -> list[Column]:
    mask = F.lit((1 << SEGMENT_BITS) - 1)
    return [F.bit_count(F.shiftrightunsigned(bits, k * SEGMENT_BITS).bitwiseAND(mask)) for k in range(SEGMENTS)]


def _steps(radius: int) -> list[list[int]]:
    """Differences of segment counts that ``radius`` changed bits can cause, one of each opposite pair."""
    reach = range(-radius, radius + 1)
    return [list(d) for d in itertools.product(reach, repeat=SEGMENTS) if sum(map(abs, d)) <= radius and d >= (0,) * SEGMENTS]


def _links(left: np.ndarray, right: np.ndarray, same: bool, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what pairs of fingerprints within ``radius`` connect, at most one for each fingerprint."""
    nodes = left if same else np.concatenate([left, right])
    labels, shift = np.arange(len(nodes)), 0 if same else len(left)
    for start in range(0, len(left), 256):
        near = np.bitwise_count(left[start : start + 256, None] ^ right[None, :]) <= radius
        i, j = np.nonzero(near)
        labels = merge_labels(labels, i + start, j + shift)
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return nodes[moved], nodes[labels[moved]]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) connecting all fingerprints ``bits`` that differ in at most ``radius`` bits, directly or through others.

    Fingerprints are laid out in tiles by the number of set bits in each
    quarter.  A changed bit moves one of these counts by one, so only tiles
    whose counts differ by ``radius`` or less in total are compared, each pair
    exactly.  A tile holds about TILE_ROWS fingerprints; a count pattern with
    more of them is cut into several tiles, all of which are compared.
    """
    keyed = distinct.select("bits", F.array(_segment_counts(F.col("bits"))).alias("counts"))
    # At most 17^4 count patterns exist, so this table is small whatever the input.
    slices = keyed.groupBy("counts").agg(F.ceil(F.count("*") / TILE_ROWS).alias("slices"))
    tiles = (
        keyed.join(F.broadcast(slices), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("bits"), "slices").alias("slice"))
        .agg(F.collect_list("bits").alias("rows"))
    )
    tiles = cut(tiles)
    steps = F.array(*[F.array(*map(F.lit, d)) for d in _steps(radius)])
    left = tiles.withColumn("step", F.explode(steps)).select(
        F.zip_with("counts", "step", lambda c, d: (c + d).cast("int")).alias("counts"),
        F.col("slice").alias("left_slice"), F.col("rows").alias("left"),
        (F.aggregate("step", F.lit(0), lambda s, d: s + F.abs(d)) == 0).alias("home"),
    )
    pairs = left.join(tiles, "counts").where("NOT home OR left_slice <= slice").select(
        "left", F.col("rows").alias("right"), (F.col("home") & (F.col("left_slice") == F.col("slice"))).alias("same")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _links(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), same.as_py(), radius)
                for a, b, same in zip(batch["left"], batch["right"], batch["same"], strict=True)
            ]
            a, b = (np.concatenate([f[k] for f in found]).view(np.int64) if found else np.zeros(0, np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id reachable over links.  Equal
    fingerprints link without being compared, so copies cost nothing.  NULL and
    empty texts have fingerprint 0 and link like any other; repeated rows stay
    repeated; an empty table gives an empty result; other columns are ignored.
    """
    marked = cut(fingerprints(docs, shingle))
    distinct = cut(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = cut(connected_components(near_links(distinct, radius))).withColumnRenamed("node", "bits")
    rooted = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: three-word shingles, two bits."""
    return near_duplicates(documents(spark, root))
