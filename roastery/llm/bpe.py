"""Byte-level BPE by recursive SQL: every partition encodes and decodes its words in a DuckDB of its own."""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.inputs import documents

# Splits a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 24 << 20
BATCH_WORDS = 100_000
LONG_PIECE = 1024

# Contracts the leftmost pair of the lowest rank in every word until no word has a pair that merges.
ENCODE_SQL = """
WITH RECURSIVE step AS (
    SELECT word, tokens FROM pieces
    UNION ALL
    SELECT step.word, list_slice(tokens, 1, place - 1) || [merged] || list_slice(tokens, place + 2, len(tokens))
    FROM step JOIN (
        SELECT word, (min(best) >> 32)::INTEGER AS merged, (min(best) & 4294967295)::INTEGER AS place
        FROM (
            SELECT word, (merges.merged::BIGINT << 32) | spot AS best
            FROM (
                SELECT word,
                       unnest(list_slice(tokens, 1, len(tokens) - 1)) AS a,
                       unnest(list_slice(tokens, 2, len(tokens))) AS b,
                       unnest(range(1, len(tokens))) AS spot
                FROM step
            ) JOIN merges USING (a, b)
        ) GROUP BY word
    ) USING (word)
)
SELECT word, arg_min(tokens, len(tokens)) AS tokens FROM step GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT word, string_agg(bytes, '' ORDER BY spot) AS bytes
FROM (SELECT word, unnest(tokens) AS id, unnest(range(len(tokens))) AS spot FROM encoded) JOIN vocabulary USING (id)
GROUP BY word ORDER BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class WordCoder:
    """Encodes and decodes distinct pieces of text in SQL."""

    def __init__(self, ranks: dict[bytes, int], folder: str):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB", "temp_directory": folder})
        merges = [
            (ranks[token[:k]], ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        ]
        self._table("merges", dict(zip("ab", zip(*((a, b) for a, b, _ in merges), strict=True), strict=True)) | {"merged": [m for *_, m in merges]})
        self._table("vocabulary", {"id": list(ranks.values()), "bytes": pa.array([t.hex() for t in ranks], pa.string())})
        self.library = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def _table(self, name: str, columns: dict) -> None:
        rows = pa.table({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int32()) for k, v in columns.items()})
        self.db.register("arrived", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM arrived")
        self.db.unregister("arrived")

    def encode(self, pieces: list[str]) -> list[tuple[bytes, bytes]]:
        """For each piece its ids as little-endian 32-bit integers, and the bytes that these decode to.

        A piece that is a token as a whole is that token.  Pieces above
        LONG_PIECE bytes go through the tokenizer library, since the recursion
        keeps every state of a word, which grows with the square of its length.
        """
        raw = [p.encode() for p in pieces]
        tokens: list = [[self.ranks[r]] if r in self.ranks else self.library.encode_ordinary(p) if len(r) > LONG_PIECE else None for r, p in zip(raw, pieces, strict=True)]
        todo = [k for k, t in enumerate(tokens) if t is None]
        if todo:
            stops = np.cumsum([0, *(len(raw[k]) for k in todo)]).astype(np.int32)
            letters = pa.ListArray.from_arrays(pa.array(stops), pa.array(self.single[np.frombuffer(b"".join(raw[k] for k in todo), np.uint8)]))
            self._table("pieces", {"word": np.array(todo, np.int32), "tokens": letters})
            for word, ids in self.db.sql(ENCODE_SQL).fetchall():
                tokens[word] = ids
        self._table("encoded", {"word": np.arange(len(tokens), dtype=np.int32), "tokens": pa.array(tokens, pa.list_(pa.int32()))})
        decoded = [bytes.fromhex(b) for _, b in self.db.sql(DECODE_SQL).fetchall()]
        return [(np.array(t, "<u4").tobytes(), d) for t, d in zip(tokens, decoded, strict=True)]


class Numbers(dict):
    """Numbers its keys in the order of their first use; those of words next to further white space are negative."""

    def __missing__(self, key: str | tuple[str]) -> int:
        word = key if isinstance(key, str) else key[0]
        number = len(self) + 1
        self[key] = number = -number if not word or word[0].isspace() or word[-1].isspace() else number
        return number


class TextCoder:
    """Encodes texts in chunks, each distinct word of a chunk once.

    A word here is what stands between two single blanks, with the blank before
    it: the split pattern never joins two of them.  Words beside further white
    space are not separate and are first joined with their neighbours.
    """

    def __init__(self, coder: WordCoder):
        self.coder, self.pattern = coder, regex.compile(SPLIT)
        self.clear()

    def clear(self) -> None:
        self.words, self.texts, self.size = Numbers(), [], 0

    def add(self, text: str) -> None:
        self.size += len(text)
        if not text:
            self.texts.append(np.zeros(0, np.int32))
            return
        first, *rest = text.split(" ")
        numbers = np.fromiter(map(self.words.__getitem__, [(first,), *rest]), np.int32, len(rest) + 1)
        if (numbers < 0).any():
            numbers = np.array([abs(self.words[k]) for k in self._joined(first, rest, numbers < 0)], np.int32)
        self.texts.append(numbers)

    @staticmethod
    def _joined(first: str, rest: list[str], loose: np.ndarray) -> list[str | tuple[str]]:
        """Words with each loose one joined to those on both sides."""
        starts = [0, *(np.flatnonzero(~loose[1:] & ~loose[:-1]) + 1).tolist(), len(loose)]
        words = [first, *rest]
        groups = [" ".join(words[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
        return [(groups[0],), *groups[1:]]

    def finish(self) -> list[tuple[bytes, bytes]]:
        """(ids, decoded bytes) of the texts added since the last call."""
        used = np.zeros(len(self.words) + 1, bool)
        for numbers in self.texts:
            used[numbers] = True
        split = [self.pattern.findall(k[0] if isinstance(k, tuple) else " " + k) if used[abs(n)] else [] for k, n in self.words.items()]
        pieces = list({p: None for s in split for p in s})
        coded: dict[str, tuple[bytes, bytes]] = {}
        for at in range(0, len(pieces), BATCH_WORDS):
            part = pieces[at : at + BATCH_WORDS]
            coded.update(zip(part, self.coder.encode(part), strict=True))
        ids = [b"", *(b"".join([coded[p][0] for p in s]) for s in split)]
        decoded = [b"", *(b"".join([coded[p][1] for p in s]) for s in split)]
        out = [(b"".join(map(ids.__getitem__, t)), b"".join(map(decoded.__getitem__, t))) for t in (n.tolist() for n in self.texts)]
        self.clear()
        return out


def encode_texts(docs: DataFrame, ranks_path: str, with_ids: bool = False) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every row of ``docs`` (doc_id, text).

    ``ids_sha256`` is over the ids as little-endian 32-bit integers;
    ``with_ids`` adds the ids and the decoded bytes themselves.  A NULL or empty
    text has no tokens; repeated rows are encoded repeatedly; special tokens in
    a text are ordinary text; other columns are ignored.  Memory is bounded by
    chunks of CHUNK_CHARS characters, or the longest text.
    """
    ranks = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory() as folder:
            coder, doc_ids = TextCoder(WordCoder(ranks, folder)), []

            def rows() -> pa.RecordBatch:
                found = coder.finish()
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array([len(i) // 4 for i, _ in found], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i, _ in found], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(d).hexdigest() for _, d in found], pa.string()),
                }
                if with_ids:
                    columns |= {"ids": pa.array([np.frombuffer(i, "<i4") for i, _ in found], pa.list_(pa.int32())), "decoded": pa.array([d for _, d in found], pa.binary())}
                doc_ids.clear()
                return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["body"], strict=True):
                    doc_ids.append(doc_id)
                    coder.add(text.as_py())
                    if coder.size >= CHUNK_CHARS:
                        yield rows()
            if doc_ids:
                yield rows()
            coder.coder.db.close()

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded binary" * with_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("body")).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all ``documents`` under the many-language byte-level vocabulary."""
    return encode_texts(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
