"""Text probability under a subword model, summed over all ways to split each word."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roastery.llm.inputs import documents, held_out, stored, text_bytes
from roastery.llm.simhash import LOWER

CHUNK_BYTES = 2 << 20
CHUNKS_AT_ONCE = 4  # that a task holds in memory while it writes or reads them
COMMON = 50  # words in at least one of so many chunks are shared with all tasks; together they are no longer than so many chunks
COMMON_BYTES = 64  # of a word, at most, to be shared
SPACE = "▁"  # how the vocabulary writes a word's beginning


class Lattice:
    """Unigram model over an existing subword vocabulary.

    A piece's probability is its smoothed share of ``counts``.  Characters that
    no piece covers are spelled by the vocabulary's byte pieces.
    """

    def __init__(self, vocabulary: SentencePieceProcessor, counts: dict[int, int]):
        size = vocabulary.get_piece_size()
        total = math.log(sum(counts.values()) + size)
        scores = [math.log(counts.get(i, 0) + 1) - total for i in range(size)]
        self.end = scores[vocabulary.eos_id()]
        self.bytes = [scores[vocabulary.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
        usable = (i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)))
        self.pieces = {vocabulary.id_to_piece(i): scores[i] for i in usable}
        self.longest = max(map(len, self.pieces), default=1)

    def log_likelihood(self, word: str) -> float:
        """Natural log of the summed probability of all splits of a word, by forward recursion."""
        text = SPACE + word
        ahead = [0.0]
        pieces, longest, exp, log = self.pieces, self.longest, math.exp, math.log
        for end in range(1, len(text) + 1):
            ways = [
                ahead[start] + score
                for start in range(max(0, end - longest), end)
                if (score := pieces.get(text[start:end])) is not None
            ]
            if text[end - 1] not in pieces:
                ways.append(ahead[end - 1] + sum(self.bytes[b] for b in text[end - 1].encode("utf-8", "replace")))
            top = max(ways)
            ahead.append(top + log(sum([exp(w - top) for w in ways])) if len(ways) > 1 else top)
        return ahead[-1]


def _number_type(words: int) -> str:
    """The shortest number type for places in a list of so many words."""
    return "<u2" if words <= 1 << 16 else "<i4"


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents in chunks of about CHUNK_BYTES, words replaced by their number in the chunk's word list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number = TaskContext.get().partitionId() << 32, 0
        words: dict[bytes, int] = {}
        ids, outs, sizes, tokens, read = [], [], [], [], 0

        def row() -> pa.RecordBatch:
            flat = np.concatenate(tokens)
            learned = np.repeat(~np.array(outs, bool), sizes)
            counts = np.bincount(flat[learned], minlength=len(words)).astype(np.int64)
            fields = {
                "chunk": pa.array([first + number]), "words": pa.array([list(words)], pa.list_(pa.binary())),
                "counts": pa.array([counts], pa.list_(pa.int64())), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "outs": pa.array([outs], pa.list_(pa.bool_())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "tokens": pa.array([flat.astype(_number_type(len(words))).tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_arrays(list(fields.values()), list(fields))

        for batch in batches:
            for doc_id, out, body in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["body"], strict=True):
                text = body.as_py().translate(LOWER)
                split = text.split()
                for w in split:
                    if w not in words:
                        words[w] = len(words)
                tokens.append(np.fromiter(map(words.__getitem__, split), np.int32, len(split)))
                ids.append(doc_id), outs.append(out), sizes.append(len(split))
                read += len(text)
                if read >= CHUNK_BYTES:
                    yield row()
                    words, ids, outs, sizes, tokens, read, number = {}, [], [], [], [], 0, number + 1
        if ids:
            yield row()

    schema = "chunk bigint, words array<binary>, counts array<bigint>, doc_ids array<bigint>, outs array<boolean>, sizes array<bigint>, tokens binary"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "held_out", text_bytes().alias("body")).mapInArrow(run, schema)


def _piece_counts(words: DataFrame, model: bytes) -> dict[int, int]:
    """How often each vocabulary piece occurs in the words, each split as the vocabulary's own tokenizer does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = SentencePieceProcessor(model_proto=model)
        sums = np.zeros(vocabulary.get_piece_size(), np.int64)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            found = vocabulary.encode(texts, num_threads=1)
            times = np.repeat(batch["n"].to_numpy(), [len(f) for f in found])
            sums += np.bincount([i for f in found for i in f], times, minlength=len(sums)).astype(np.int64)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["piece", "n"])

    counted = words.where("n > 0").select("word", "n").mapInArrow(run, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    return {r["piece"]: r["n"] for r in counted.collect()}  # as many rows as the vocabulary has pieces, at most


def score_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Log10 probability of every row of ``docs`` (doc_id, text, held_out), learned from the rows that are not held out.

    ``model`` is a SentencePiece vocabulary file's contents.  Each word's
    probability is the sum over all its splits into pieces; ``score`` adds up
    words and the end of the text.  ``base_score`` is a whole-word unigram model
    with add-one smoothing.  A NULL or empty text is its end alone; repeated
    rows are counted and scored repeatedly; other columns are ignored.

    Words are counted over all rows.  The values of those that stand in many
    chunks of documents are broadcast, a table whose size COMMON bounds; all
    others are joined back to the chunks, so nothing holds the whole word table.
    """
    spark = docs.sparkSession
    chunks = stored(_chunks(docs), "chunks", CHUNKS_AT_ONCE)
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "chunk", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n")
    )
    words = stored(listed.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("chunks")), "words")
    is_common = (F.col("chunks") * COMMON >= chunks.count()) & (F.octet_length("word") <= COMMON_BYTES)
    texts = chunks.select(F.size(F.filter("outs", lambda out: ~out)).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    seen = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = seen["n"] + texts, seen["v"] + (texts > 0)
    pieces = _piece_counts(words, model) | {SentencePieceProcessor(model_proto=model).eos_id(): texts}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(SentencePieceProcessor(model_proto=model), pieces)
        for batch in batches:
            scores = [lattice.log_likelihood(w.decode("utf-8", "replace")) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(scores, pa.float64())], ["word", "n", "value"])

    weighed = lambda some: some.select("word", "n").mapInArrow(weigh, "word binary, n bigint, value double")
    common = weighed(words.where(is_common)).toArrow()
    places = {w: k for k, w in enumerate(common["word"].to_pylist())}
    shared = spark.sparkContext.broadcast((places, common["n"].to_numpy(), common["value"].to_numpy()))
    rare = listed.drop("n").join(F.broadcast(words.where(is_common).select("word")), "word", "left_anti")
    values = rare.join(weighed(words.where(~is_common)), "word").groupBy("chunk").agg(F.collect_list(F.struct("place", "n", "value")).alias("found"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = Lattice(SentencePieceProcessor(model_proto=model), pieces).end
        scale = math.log10(total + distinct + 1)
        places, common_counts, common_values = shared.value
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch[name][k] for name in batch.schema.names}
                at = np.array([places.get(w, -1) for w in row["words"].as_py()], np.int64)
                is_shared = at >= 0
                counts, values = np.zeros(len(at), np.int64), np.zeros(len(at))
                counts[is_shared], values[is_shared] = common_counts[at[is_shared]], common_values[at[is_shared]]
                if found := row["found"].values:
                    place = found.field("place").to_numpy()
                    counts[place], values[place] = found.field("n").to_numpy(), found.field("value").to_numpy()
                tokens = np.frombuffer(row["tokens"].as_py(), _number_type(len(counts)))
                sizes = row["sizes"].values.to_numpy()
                doc = np.repeat(np.arange(len(sizes)), sizes)
                add = lambda x: np.bincount(doc, x[tokens], minlength=len(sizes))
                base = add(np.log10(counts + 1) - scale) + math.log10(texts + 1) - scale
                columns = [
                    row["doc_ids"].values, row["outs"].values, pa.array(sizes + 1),
                    pa.array(add((counts > 0).astype(np.int64)).astype(np.int64) + (texts > 0)),
                    pa.array(np.full(len(sizes), total)), pa.array(base), pa.array((add(values) + end) / math.log(10)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [f.split(" ")[0] for f in SCORED.split(", ")])

    return chunks.select("chunk", "words", "doc_ids", "outs", "sizes", "tokens").join(values, "chunk", "left").drop("chunk").mapInArrow(add_up, SCORED)


SCORED = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all ``documents``; those in one of seven parts, chosen by id, are held out of training."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return score_documents(documents(spark, root).withColumn("held_out", held_out(7, 2)), model)
