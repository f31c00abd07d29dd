"""Token sequences of bounded length, cut where padding and broken texts cost least."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roastery.llm.inputs import documents, text_bytes

WIDTH = 4096
END_ID = 2
CUT_COST = 4
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000
WORDS_A_CALL = 500
SENTENCE_ENDS = b".!?"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file's contents; the folder defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class GrowingArray:
    """Values that are added at the end; ``data`` has room to spare, so adding does not copy what is there."""

    def __init__(self, kind: type):
        self.data, self.size = np.zeros(1024, kind), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            self.data = np.concatenate([self.data[: self.size], np.zeros(max(end, 2 * self.size) - self.size, self.data.dtype)])
        self.data[self.size : end], self.size = values, end


class WordTokens:
    """Token ids of white-space separated words, each word encoded once.

    For tokenizers that drop white space, so that a text's ids are its words'
    ids in a row.  The table starts afresh when it holds ``CACHED_WORDS``.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids, self.starts, self.counts, self.stops = GrowingArray(np.uint32), GrowingArray(np.int64), GrowingArray(np.int64), GrowingArray(bool)

    def _encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in a row, and how many each word has."""
        encode = lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]
        # A call costs more than a word, so many words share one, with a NUL after each to tell them apart.
        shared = [b" \0 ".join([*words[at : at + WORDS_A_CALL], b""]) for at in range(0, len(words), WORDS_A_CALL)]
        ids = np.concatenate([np.array(found, np.uint32) for found in encode(shared)])
        [mark] = encode([b"\0"])
        ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        # Some word holds a NUL itself, or the tokenizer has no id for it alone.
        found = encode(words)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), counts

    def learn(self, texts: list[list[bytes]]) -> None:
        if len(self.index) > CACHED_WORDS:
            self.clear()
        new = [w for w in set().union(*texts) if w not in self.index]
        if not new:
            return
        ids, counts = self._encode_new(new)
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
        self.starts.extend(self.ids.size + counts.cumsum() - counts)
        self.counts.extend(counts)
        self.stops.extend(np.fromiter((w[-1] in SENTENCE_ENDS for w in new), bool, len(new)))
        self.ids.extend(ids)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and the positions after its sentences."""
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        counts = self.counts.data[at]
        ends = counts.cumsum()
        total = int(ends[-1]) if len(ends) else 0
        places = np.repeat(self.starts.data[at] - ends + counts, counts) + np.arange(total)
        return self.ids.data[places], ends[self.stops.data[at]]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The word table of a tokenizer, kept between the tasks of one Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(Tokenizer.from_str(tokenizer_json))


def window_cuts(places: np.ndarray, costs: np.ndarray, width: int) -> list[int]:
    """Ends of the windows that cover [0, places[-1]) with the least padding plus cut costs.

    A window holds at most ``width`` tokens and ends at one of ``places``
    (rising, no gap above ``width``).  The best start of each window is the
    head of a queue kept in rising order of cost, so each place enters and
    leaves it once.
    """
    best = deque([(0, 0, 0)])  # (cost up to a place plus the place, the place, its number)
    came = [0]
    for number, (place, cost) in enumerate(zip(places.tolist(), costs.tolist(), strict=True), 1):
        while best[0][1] < place - width:
            best.popleft()
        value, _, start = best[0]
        came.append(start)
        value += width + cost
        while best and best[-1][0] >= value:
            best.pop()
        best.append((value, place, number))
    cuts, at = [], len(places)
    while at:
        cuts.append(int(places[at - 1]))
        at = came[at]
    return cuts[::-1]


class Packer:
    """Packs a stream of documents block by block; what the last window of a block holds moves on to the next block."""

    def __init__(self, width: int, cut_cost: int):
        self.width, self.cut_cost = width, cut_cost
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []  # id, place of its first token, tokens
        self.places: list[np.ndarray] = []
        self.size = self.sequence = 0

    def add(self, doc_id: int | None, ids: np.ndarray, sentences: np.ndarray) -> None:
        self.docs.append((doc_id, self.size, len(ids)))
        self.parts.append(ids)
        self.places.append(sentences[sentences < len(ids)] + self.size)
        self.size += len(ids)

    def flush(self, last: bool) -> list[tuple]:
        """(doc_id, start, length, ids, doc_tokens, sequence, offset) of the finished windows."""
        if not self.size:
            return []
        ids = np.concatenate(self.parts)
        ends = np.array([start + n for _, start, n in self.docs])
        places = np.unique(np.concatenate([*self.places, ends]))
        places = places[places > 0]
        gaps = np.diff(places, prepend=0)
        if (gaps > self.width).any():  # a sentence longer than a window is cut at every window's length
            extra = [np.arange(p - g + self.width, p, self.width) for p, g in zip(places, gaps, strict=True) if g > self.width]
            places = np.unique(np.concatenate([places, *extra]))
        cuts = window_cuts(places, np.where(np.isin(places, ends), 0, self.cut_cost), self.width)
        done = cuts if last else cuts[:-1]
        pieces, doc, begin = [], 0, 0
        for end in done:
            at = begin
            while at < end:
                doc_id, start, n = self.docs[doc]
                stop = min(end, start + n)
                pieces.append((doc_id, at - start, stop - at, ids[at:stop], n, self.sequence, at - begin))
                doc += stop == start + n
                at = stop
            self.sequence += 1
            begin = end
        self.docs = [(d, start - begin, n) for d, start, n in self.docs[doc:]]
        self.parts, self.size = [ids[begin:].copy()], self.size - begin
        left = places[(places > begin) & ~np.isin(places, ends)] - begin
        self.places = [left]
        return pieces


PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame, tokenizer_json: str, width: int = WIDTH, end_id: int = END_ID, cut_cost: int = CUT_COST, with_ids: bool = False
) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text), in the order of doc_id, into sequences of at most ``width`` tokens.

    Returns one row per piece of a document: where it starts in the document's
    ids, its length, the CRC32 of its ids, and its place in a sequence; with
    ``with_ids`` also the ids.  Every document ends with ``end_id``.  Sequences
    end after a document or sentence, where padding plus ``cut_cost`` for each
    broken document is least; only a sentence longer than ``width`` is cut
    inside.  A NULL or empty text is one end token; repeated rows are packed
    repeatedly, those of one doc_id in the order of their texts; rows without an
    id come first; other columns are ignored.

    Every partition holds a range of ids and is packed as a stream, in blocks,
    so memory does not grow with the partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json)
        packer = Packer(width, cut_cost)
        first = TaskContext.get().partitionId() << 40
        end = np.array([end_id], np.uint32)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            doc_id, start, length, ids, total, sequence, offset = zip(*pieces, strict=True)
            crcs = [zlib.crc32(i.astype("<u4", copy=False).tobytes()) for i in ids]
            columns = [doc_id, start, length, crcs, total, [first + s for s in sequence], offset]
            arrays = [pa.array(c, pa.int64()) for c in columns]
            if with_ids:
                stops = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate(ids).astype(np.int32))))
            return pa.RecordBatch.from_arrays(arrays, [f.split(" ")[0] for f in PIECE.split(", ")] + ["ids"] * with_ids)

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [t.as_py().split() for t in part["body"]]
                tokens.learn(texts)
                for doc_id, words in zip(part["doc_id"].to_pylist(), texts, strict=True):
                    ids, sentences = tokens.encode(words)
                    packer.add(doc_id, np.concatenate([ids, end]), sentences)
                    if packer.size >= BLOCK_TOKENS and (pieces := packer.flush(last=False)):
                        yield rows(pieces)
        if pieces := packer.flush(last=True):
            yield rows(pieces)

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("body")).repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id", "body").mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of the whole ``documents`` table in sequences of 4096 tokens."""
    return pack_documents(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
