"""Ranked search against a plain computation, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from roastery.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    held = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    filled, places = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted: dict = {}
    for item_id, text, *_ in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, some in wanted.items():
        scores = []
        for doc_id, counts in held:
            if not counts:
                continue
            m = 100 - 50 + 50 * counts.total() * filled // places
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in some & counts.keys()
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=str_last)[:limit], 1)]
    return rows


def str_last(entry: tuple) -> tuple:
    score, nameless, doc_id = entry
    return score, nameless, doc_id or 0


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(5)
    words = ["tea", "Tea", "bean", "cup", "été", "Été", "漢字", "x1", "x-1", "don't", "a\x85b", "a\xa0b", "pot"] + [f"w{i}" for i in range(60)]
    made = [(i, rng.choice(" \n,..--").join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))), 7) for i in range(300)]
    return [*made, (300, None, 1), (301, "", 1), (302, " .,! ", 1), (303, "pot " * 20_000, 1), (5, "tea bean", 1), (5, "tea bean", 1), (None, "tea bean", 1)]


ITEMS = [
    (1, "Tea, bean and cup"), (2, "été 漢字 x"), (3, "pot"), (4, None), (5, "nowhere"), (6, "a\x85b w1 w2 w3 w4"),
    (1, "w5"), (None, "tea"), (7, "  "), (8, " ".join(f"w{i}" for i in range(60))),
]


@pytest.mark.parametrize("block_pairs", [5, 100_000])
def test_search_matches_a_plain_computation(spark, docs, block_pairs):
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, rank int").repartition(5)
    items = spark.createDataFrame([(*i, 1) for i in ITEMS], "item_id bigint, text string, score int")
    found = lexical_search.search_documents(frame, items, limit=20, block_pairs=block_pairs)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_search(docs, ITEMS, 20), key=repr)


def test_empty_tables_find_nothing(spark, docs):
    frame = spark.createDataFrame(docs[:3], "doc_id bigint, text string, rank int")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert lexical_search.search_documents(frame, items.limit(0)).count() == 0
    assert lexical_search.search_documents(frame.limit(0), items).count() == 0
    assert lexical_search.search_documents(frame.where("text IS NULL"), items).count() == 0
