"""A hash tree over a dataset: one digest for all rows, a proof for each, and new versions that share what did not change."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from roastery.llm.inputs import documents, held_out, stored
from roastery.operators.ranking import global_rank

FANOUT = 16
# Levels of the tree that one group of nodes is built up to, over 16 ** 3 = 4096 nodes at most.
BLOCK_LEVELS = 3

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The siblings on both sides of a node and of each of its ancestors, upwards.
Path = list[tuple[list[bytes], list[bytes]]]
PATH_DDL = "array<struct<before: array<binary>, after: array<binary>>>"
NODE_DDL = "tree binary, place bigint, size bigint, digest binary"


def row_digest(text: Column) -> Column:
    """SHA-256 of a row of FIELDS with ``text`` for its text: each value as its length in bytes, a colon and itself, a NULL as ``-``."""

    def part(name: str) -> Column:
        body = (text if name == "text" else F.col(name)).cast("string").cast("binary")
        return F.coalesce(F.concat(F.octet_length(body).cast("string").cast("binary"), F.lit(b":"), body), F.lit(b"-"))

    return F.unhex(F.sha2(F.concat(*map(part, FIELDS)), 256))


def hex_digest(digests: list[bytes]) -> bytes:
    """SHA-256 of digests written in hexadecimal, one after the other."""
    return sha256(b"".join(digests).hex().encode()).digest()


class BlockTree:
    """The part of a tree above one block of neighbouring nodes.

    All blocks are ``height`` levels high, so that their tops meet; over a
    tree's only block it ends where a single node remains.
    """

    def __init__(self, nodes: list[bytes], height: int, only: bool):
        self.levels = [nodes]
        while len(self.levels) <= height and not (only and len(self.levels[-1]) == 1):
            below = self.levels[-1]
            self.levels.append([hex_digest(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])

    @property
    def top(self) -> bytes:
        return self.levels[-1][0]

    def path(self, at: int) -> Path:
        sides = []
        for nodes in self.levels[:-1]:
            run = at - at % FANOUT
            sides.append((nodes[run:at], nodes[at + 1 : run + FANOUT]))
            at //= FANOUT
        return sides


def copied_nodes(node: bytes, path: Path) -> list[bytes]:
    """A version's own nodes: ``node`` and new copies of its ancestors.  Everything else is shared with the tree."""
    copies = [node]
    for before, after in path:
        copies.append(hex_digest([*before, copies[-1], *after]))
    return copies


@dataclass(frozen=True)
class Forest:
    """Trees built and read in blocks of FANOUT ** height neighbouring nodes.

    A node is a row: tree, place in its level, size of that level, digest.
    """

    height: int

    @property
    def block(self) -> int:
        return FANOUT**self.height

    def grouped(self, nodes: DataFrame) -> GroupedData:
        return nodes.groupBy("tree", F.expr(f"place div {self.block}").alias("block"))

    def tops(self, nodes: DataFrame) -> DataFrame:
        """The node on top of each block of ``nodes``."""
        height, block = self.height, self.block

        def top(table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            place, size = table["place"][0].as_py(), table["size"][0].as_py()
            digest = BlockTree(table["digest"].to_pylist(), height, size <= block).top
            return pa.table({"tree": table["tree"][:1], "place": [place // block], "size": [-(-size // block)], "digest": [digest]})

        return stored(self.grouped(nodes.select("tree", "place", "size", "digest")).applyInArrow(top, NODE_DDL), "tops")

    def grow(self, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """Build all trees over ``nodes``: the nodes at the blocks' feet, height by height, and each tree's root (tree, height, digest)."""
        levels, roots = [nodes], []
        while True:
            tops = self.tops(levels[-1])
            roots.append(tops.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
            if tops.where("size > 1").isEmpty():
                return levels, reduce(DataFrame.unionByName, roots)
            levels.append(tops.where("size > 1"))

    def along_paths(self, nodes: DataFrame, above: DataFrame, ddl: str, rows: Callable[[pa.Table, BlockTree, dict], dict]) -> DataFrame:
        """Apply ``rows`` to each block of ``nodes``, with its tree and what ``above`` (tree, place, root, path) says of its top."""
        height, block = self.height, self.block

        def run(table: pa.Table, top: pa.Table) -> pa.Table:
            table, upper = table.sort_by("place"), top.to_pylist()[0]
            upper["path"] = [(s["before"], s["after"]) for s in upper["path"]]
            return pa.table(rows(table, BlockTree(table["digest"].to_pylist(), height, table["size"][0].as_py() <= block), upper))

        above = above.select(*[F.col(c).alias(c) for c in above.columns])  # both sides may come from the same tops
        return self.grouped(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(run, ddl)

    def paths(self, levels: list[DataFrame], ends: DataFrame, name: str | None = None) -> DataFrame:
        """Where the blocks at the foot of ``levels`` go on to (tree, place, root, path), given the same of each tree's root in ``ends``.

        With ``name``, a binary column of the lowest nodes, the paths of these
        nodes, which then stand under that name instead of their tree's.
        """
        above = None
        for height in range(len(levels), 0, -1):
            here = ends.where(F.col("height") == height).select("tree", F.lit(0).cast("bigint").alias("place"), "root", "path")
            above = here if above is None else here.unionByName(above)
            if height > 1 or name:
                above = self.along_paths(levels[height - 1], above, f"tree binary, place bigint, root binary, path {PATH_DDL}", node_paths("tree" if height > 1 else name))
        return above


def node_paths(name: str) -> Callable[[pa.Table, BlockTree, dict], dict]:
    """Rows of a block's nodes with their paths to the top, under column ``name``."""
    kind = pa.list_(pa.struct([("before", pa.list_(pa.binary())), ("after", pa.list_(pa.binary()))]))

    def rows(table: pa.Table, tree: BlockTree, upper: dict) -> dict:
        paths = [[{"before": a, "after": b} for a, b in tree.path(at) + upper["path"]] for at in range(len(table))]
        return {"tree": table[name], "place": table["place"], "root": pa.array([upper["root"]] * len(table), pa.binary()), "path": pa.array(paths, kind)}

    return rows


def dataset_versions(docs: DataFrame, new_text: Column, changes: Column, with_proof: bool = False, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Seal ``docs`` (FIELDS) under one root and, where ``changes`` holds, start a version in which the row has ``new_text``.

    Each source has a tree over its rows, by doc_id; the sources' roots, by
    name, are the leaves of the top tree.  Every node is the digest of up to 16
    below it.  A version copies only the changed leaf and the nodes above it and
    shares all others, so it costs one path, not a tree.  Blocks of 4096 leaves
    are hashed in parallel, then blocks of their tops, and so on; a version's
    path goes on through them.

    Returns for each row: doc_id, leaf, subroot (of its source), root,
    proof_sha256 (the digest of all siblings on its path), copies (the digests
    of its version's own nodes, the new root last; of an unchanged row, those of
    its present path), with ``with_proof`` also the siblings.  All digests are in
    hexadecimal.  NULLs are values of their own and come first: rows without a
    source form one source, an empty text differs from none.  Rows that repeat a
    doc_id are leaves side by side, in the order of their digests.  Other
    columns are ignored; an empty table has no rows and no root.
    """
    source = F.col("source").cast("binary")
    tree = F.coalesce(F.concat(F.lit(b"="), source), F.lit(b""))
    changed = F.when(changes, row_digest(new_text))
    leaves = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), tree.alias("tree"), row_digest(F.col("text")).alias("digest"), changed.alias("changed")), "leaves")
    ranked = global_rank(leaves, ["tree", "doc_id", "digest"], "rank")
    sizes = ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    forest = Forest(block_levels)
    # Stored, so that a source's blocks are dealt out anew and not kept together as the join leaves them.
    placed = stored(ranked.join(sizes, "tree").select("doc_id", "tree", (F.col("rank") - F.col("first")).alias("place"), "size", "digest", "changed"), "placed")
    levels, roots = forest.grow(placed)

    named = global_rank(stored(roots, "roots"), ["tree"], "place", total_col="size").withColumnRenamed("tree", "name").withColumn("tree", F.lit(b""))
    top_levels, top = forest.grow(named)
    no_path = F.array().cast(PATH_DDL)
    top_paths = forest.paths(top_levels, top.select("tree", "height", F.col("digest").alias("root"), no_path.alias("path")), name="name")
    ends = stored(roots.withColumnRenamed("digest", "root").join(top_paths.select("tree", "path"), "tree"), "ends")

    def rows(table: pa.Table, tree: BlockTree, upper: dict) -> dict:
        root = copied_nodes(tree.top, upper["path"])[-1].hex()
        leaf, proofs, copies, siblings = table["digest"].to_pylist(), [], [], []
        for at, new in enumerate(table["changed"].to_pylist()):
            path = tree.path(at) + upper["path"]
            beside = [d for before, after in path for d in (*before, *after)]
            proofs.append(hex_digest(beside).hex())
            copies.append([d.hex() for d in copied_nodes(new or leaf[at], path)])
            if with_proof:
                siblings.append([d.hex() for d in beside])
        alike = len(table)
        found = {
            "doc_id": table["doc_id"], "leaf": [d.hex() for d in leaf], "subroot": [upper["root"].hex()] * alike, "root": [root] * alike,
            "proof_sha256": proofs, "copies": copies,
        }
        return found | {"siblings": pa.array(siblings, pa.list_(pa.string()))} if with_proof else found

    ddl = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, copies array<string>" + ", siblings array<string>" * with_proof
    return forest.along_paths(levels[0], forest.paths(levels, ends), ddl, rows)


def tampered_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table sealed, and whether each row still proves the root; a fifth of them, chosen by id, lost their capitals."""
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = dataset_versions(documents(spark, root), small, held_out(5, 0))
    folded = F.element_at("copies", -1)
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
