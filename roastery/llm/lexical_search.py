"""Ranked full-text search for a set of items: the documents' texts are scanned for all items' terms at once."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.llm.inputs import documents, scratch_folder, text_bytes

# Most (item, term) pairs one scan looks for; more items take further scans, so an automaton's size has a bound.
BLOCK_PAIRS = 100_000
# Most (document, item, term) matches held at once.
SCORED_PAIRS = 1 << 21
# Groups an item's candidates are reduced in before its final ranking.
RANK_GROUPS = 64

# Lower-cases A-Z and blanks out ASCII that is neither letter nor digit; bytes of other characters belong to terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

COUNTS = "term int, docs bigint, places bigint"
FOUND = "item int, doc_id bigint, score bigint"


@dataclass
class ItemBlock:
    """Items searched in one scan, and the terms that each holds.

    ``members[starts[t]:starts[t + 1]]`` are the items that hold term t.
    """

    ids: list[int | None]
    terms: list[bytes]
    starts: np.ndarray
    members: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        """Finds every term between two blanks, whatever other terms it overlaps; bytes stand for themselves as Latin-1."""
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found


def item_blocks(items: DataFrame, block_pairs: int) -> Iterator[ItemBlock]:
    """The items in blocks of at most ``block_pairs`` terms, or one item; rows that share an id are one item."""

    def block(held: dict[int | None, set[bytes]]) -> ItemBlock:
        numbers: dict[bytes, int] = {}
        pairs = sorted((numbers.setdefault(t, len(numbers)), i) for i, terms in enumerate(held.values()) for t in sorted(terms))
        counts = np.bincount([t for t, _ in pairs], minlength=len(numbers)) if pairs else np.zeros(0, np.int64)
        return ItemBlock(list(held), list(numbers), np.concatenate([[0], counts.cumsum()]), np.array([i for _, i in pairs], np.int64))

    held: dict[int | None, set[bytes]] = {}
    size = 0
    for item_id, text in items.select(F.col("item_id").cast("bigint"), text_bytes()).orderBy("item_id").toLocalIterator():
        terms = set(bytes(text).translate(TERM_BYTES).split())
        if item_id not in held and size + len(terms) > block_pairs and held:
            yield block(held)
            held, size = {}, 0
        held.setdefault(item_id, set()).update(terms)
        size += len(terms)
    if held:
        yield block(held)


class TextScan:
    """Term counts of the texts of a batch."""

    def __init__(self, automaton: ahocorasick.Automaton, texts: pa.Array):
        self.sizes = np.zeros(len(texts), np.int64)
        docs, terms = [], []
        for at, text in enumerate(texts):
            line = text.as_py().translate(TERM_BYTES)
            self.sizes[at] = len(line.split())
            found = [term for _, term in automaton.iter(f" {line.decode('latin-1')} ")]
            terms += found
            docs.append(len(found))
        pairs = np.repeat(np.arange(len(texts)), docs) << 32 | np.array(terms, np.int64)
        pairs, self.tf = np.unique(pairs, return_counts=True)
        self.doc, self.term = pairs >> 32, pairs & 0xFFFFFFFF


class BestDocuments:
    """The ``limit`` best documents of each item seen so far."""

    def __init__(self, items: int, limit: int):
        self.limit = limit
        self.floor = np.zeros(items, np.int64)  # a score below this cannot enter any more
        self.item = self.doc = self.score = np.zeros(0, np.int64)
        self.nameless = np.zeros(0, bool)

    def add(self, item: np.ndarray, doc: np.ndarray, nameless: np.ndarray, score: np.ndarray) -> None:
        good = (score > 0) & (score >= self.floor[item])
        self.item, self.doc = np.concatenate([self.item, item[good]]), np.concatenate([self.doc, doc[good]])
        self.nameless, self.score = np.concatenate([self.nameless, nameless[good]]), np.concatenate([self.score, score[good]])
        if len(self.item) > 4 * self.limit * len(self.floor):
            self.reduce()

    def reduce(self) -> None:
        order = np.lexsort([self.doc, self.nameless, -self.score, self.item])
        item = self.item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = order[place == self.limit - 1]
        self.floor[self.item[last]] = self.score[last]
        order = order[place < self.limit]
        self.item, self.doc, self.nameless, self.score = self.item[order], self.doc[order], self.nameless[order], self.score[order]


def term_weights(docs_with: np.ndarray, total: int) -> np.ndarray:
    """Weight of each term by the number of documents that hold it, in thousandths."""
    return np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in docs_with.tolist()], np.int64)


def search_block(docs: DataFrame, block: ItemBlock, limit: int) -> DataFrame:
    """(item, doc_id, score): candidates for the ``limit`` best documents of each item of a block, the best among them.

    The first scan counts the documents that hold each term, the second scores
    them; both read the texts, and only counts and candidates leave a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast((block.automaton(), block.starts, block.members))
    every, items = len(block.terms), len(block.ids)
    step = max(1, min(1000, SCORED_PAIRS // len(block.members)))  # documents scanned together

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, _, _ = shared.value
        held, filled, places = np.zeros(every, np.int64), 0, 0
        for batch in batches:
            for at in range(0, len(batch), step):
                scan = TextScan(automaton, batch["body"].slice(at, step))
                held += np.bincount(scan.term, minlength=every)
                filled, places = filled + int((scan.sizes > 0).sum()), places + int(scan.sizes.sum())
        some = np.flatnonzero(held)
        rows = [np.append(some, -1).astype(np.int32), np.append(held[some], filled), np.append(np.zeros(len(some), np.int64), places)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["term", "docs", "places"])

    bodies = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("body"))
    counted = bodies.select("body").mapInArrow(count, COUNTS).groupBy("term").agg(F.sum("docs"), F.sum("places")).collect()  # a row per term of the block
    docs_with, total, places = np.zeros(every, np.int64), 0, 0
    for term, held, length in counted:
        if term < 0:
            total, places = held, length
        else:
            docs_with[term] = held
    weights = term_weights(docs_with, total)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, starts, members = shared.value
        spread = np.diff(starts)
        best = BestDocuments(items, limit)
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                scan = TextScan(automaton, part["body"])
                if not len(scan.term):
                    continue
                length = 50 + 50 * scan.sizes[scan.doc] * total // places
                gained = weights[scan.term] * (1_000_000_000 * scan.tf // (1000 * scan.tf + 20 * length))
                names = part["doc_id"]
                nameless, named = np.asarray(names.is_null()), np.asarray(names.fill_null(0))
                times = spread[scan.term]
                held = np.repeat(starts[scan.term] - times.cumsum() + times, times) + np.arange(times.sum())
                pairs = np.repeat(scan.doc, times) * items + members[held]
                order = np.argsort(pairs, kind="stable")
                pairs = pairs[order]
                heads = np.flatnonzero(np.diff(pairs, prepend=-1))
                sums = np.add.reduceat(np.repeat(gained, times)[order], heads)
                doc = pairs[heads] // items
                best.add(pairs[heads] % items, named[doc], nameless[doc], sums)
        best.reduce()
        doc_ids = pa.array(best.doc, pa.int64(), mask=best.nameless)
        yield pa.RecordBatch.from_arrays([pa.array(best.item.astype(np.int32)), doc_ids, pa.array(best.score)], ["item", "doc_id", "score"])

    return bodies.mapInArrow(score, FOUND)


def search_documents(docs: DataFrame, items: DataFrame, limit: int = 50, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """The ``limit`` best rows of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and other characters, compared
    without regard to the case of A-Z.  A document's score adds up, for each
    distinct term of the item, the term's rarity times its damped frequency in
    the document, which long documents need more of.  Only scores above 0 count;
    equal ones rank by doc_id, rows without an id last.

    Items are searched in blocks, each by one automaton of bounded size sent to
    all tasks.  A NULL or empty text holds no terms: such documents are never
    found, and such items find nothing.  Items that share an id, or have none,
    are one item with all their terms; repeated documents are ranked each; other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "search")
    spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint").write.parquet(f"{folder}/block=-1")
    for number, block in enumerate(item_blocks(items, block_pairs)):
        if not block.terms:
            continue
        names = spark.createDataFrame(list(enumerate(block.ids)), "item int, item_id bigint")
        found = search_block(docs, block, limit).join(names, "item")
        found.select("item_id", "doc_id", "score").write.parquet(f"{folder}/block={number}")
    found = spark.read.parquet(folder)
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_GROUPS))
    near = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*best_first))).where(F.col("rank") <= limit)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best_first))).where(F.col("rank") <= limit)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table closest to each item of ``benchmark``."""
    return search_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
