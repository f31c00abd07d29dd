"""Hash trees and their versions against a tree built in one piece, on rows made up for the test."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roastery.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, leaf string, place int"


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple, text: str | None) -> str:
    values = [*row[:4], text]
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def fold_levels(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """Root of ``nodes`` and the siblings on the path of node ``at``."""
    siblings = []
    while len(nodes) > 1:
        run = at - at % 16
        siblings += nodes[run:at] + nodes[at + 1 : run + 16]
        nodes, at = [digest(nodes[i : i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], siblings


def plain_manifest(rows: list[tuple], changed: dict[int, str]) -> list[tuple]:
    """Every version is built as a whole new tree."""
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row, row[4]), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: [(leaf, row) for _, _, leaf, row in sorted(sources[s], key=lambda e: e[:3])] for s in names}
    subroots = [fold_levels([leaf for leaf, _ in trees[s]], 0)[0] for s in names]
    found = []
    for number, name in enumerate(names):
        leaves = [leaf for leaf, _ in trees[name]]
        for at, (leaf, row) in enumerate(trees[name]):
            _, below = fold_levels(leaves, at)
            root, above = fold_levels(subroots, number)
            new = leaves.copy()
            if row[0] in changed:
                new[at] = leaf_of(row, changed[row[0]])
            version = [*subroots[:number], fold_levels(new, 0)[0], *subroots[number + 1 :]]
            found.append((row[0], leaf, subroots[number], root, digest(below + above), fold_levels(version, 0)[0]))
    return sorted(found, key=repr)


def rows_of(counts: dict, start: int = 0) -> list[tuple]:
    rows = []
    for source, count in counts.items():
        rows += [(start + len(rows) + i, source, None if i % 3 else "en", i, f"Text {i} é" if i % 5 else None, "x", 1) for i in range(count)]
    return rows


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 16, "b": 17, None: 1, "": 2}, {"b": 300, "a": 3, "é": 33} | {f"s{i}": 1 for i in range(20)}])
def test_versions_match_whole_trees(spark, counts):
    rows = rows_of(counts)
    rows += [rows[0], (rows[0][0], rows[0][1], "zz", 5, "", "y", 2), (None, "a", None, None, "no id", "y", 2)] if len(rows) > 1 else []
    changed = {r[0]: "NEW" for r in rows if r[0] is not None and r[0] % 4 == 0}
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = manifest.dataset_versions(frame, F.lit("NEW"), F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False)), block_levels=1)
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["copies"][-1]) for r in found.collect()]
    assert sorted(got, key=repr) == plain_manifest(rows, changed)


def test_large_blocks_and_shared_nodes(spark):
    rows = rows_of({"a": 4100, "b": 1})
    found = manifest.dataset_versions(spark.createDataFrame(rows, SCHEMA), F.lit("NEW"), F.col("doc_id") == 7, with_proof=True).collect()
    wanted = plain_manifest(rows[:1] + rows[-1:], {})
    assert {r["root"] for r in found} != {wanted[0][3]}
    changed = [r for r in found if r["copies"][-1] != r["root"]]
    assert [r["doc_id"] for r in changed] == [7]
    # The path of a leaf of the large source: four levels, then the two sources.
    assert len(changed[0]["copies"]) == 6 and digest(changed[0]["siblings"]) == changed[0]["proof_sha256"]
    leaves = [leaf_of(r, r[4]) for r in rows[:4100]]
    assert found[0]["root"] == digest([fold_levels(leaves, 0)[0], leaf_of(rows[-1], rows[-1][4])])


def test_empty_table(spark):
    assert manifest.dataset_versions(spark.createDataFrame([], SCHEMA), F.col("text"), F.lit(True)).count() == 0


def test_tampered_documents(spark, scratch):
    rows = rows_of({"a": 40, "b": 3})
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    for row in manifest.tampered_documents(spark, scratch).collect():
        touched = zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and rows[row["doc_id"]][4] is not None
        assert row["verified"] == (not touched)
