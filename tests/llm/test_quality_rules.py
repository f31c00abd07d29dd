"""Quality measures against plain computations, and the promise that cutoffs keep good texts, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from roastery.llm import quality_rules as rules

SCHEMA = "doc_id bigint, lang string, text string, n_words int, quality int"  # the last two clash with names used inside


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed


def prose(rng: random.Random, count: int, marks: str = "") -> str:
    return " ".join("".join(rng.choices("abcdeéß漢", k=rng.randint(2, 8))) + marks for _ in range(count))


def test_measures_match_plain_computations(spark):
    rng = random.Random(3)
    passage = prose(rng, 9)
    texts = [
        None, "", " \n\t ", "one", passage, f"{passage} {passage}", f"{passage}\n{passage}\nx\n\n \n{passage} ", "a " * 30, "a\x1cb \x85 \xa0 c" * 9, "# * <b> | a&b",
        *[" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(40)], prose(rng, 40_000), f"{prose(rng, 50)} {passage} {prose(rng, 50)} {passage}",
    ]
    docs = spark.createDataFrame([(i, "xx", t, 1, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = rules.judge_quality(docs, docs.limit(0)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row[m] for m in (*rules.MEASURES[:5], "base_failed")) == plain_measures(texts[row["doc_id"]])
        assert row["kept"] == (not row["base_failed"])


def test_binomial_tail_is_exact():
    for lost, total, share in [(0, 50, 0.1), (3, 100, 0.05), (40, 5000, 0.01)]:
        plain = sum(math.comb(total, k) * share**k * (1 - share) ** (total - k) for k in range(lost + 1))
        assert rules.binomial_tail(lost, total, share) == pytest.approx(plain, rel=1e-9)
    assert rules.binomial_tail(5, 50, 0.1) == 1.0


def test_cutoffs_catch_poor_texts_and_keep_good_ones(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        lang, good = (None, "xx", "yy")[min(i % 12, 2)], i % 3 > 0  # "yy" has most rows, the others too few for the promise
        rows.append((i, lang, prose(rng, 25, "" if good else "$$$"), 1, int(good)))
    rows += [(5000 + i, "yy", "same text " + "$$$ " * 22 + str(i % 2), 1, 1) for i in range(900)]  # two good texts, copied often
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", "quality")
    found = {r["doc_id"]: r for r in rules.judge_quality(docs, labels, most_lost=0.04).collect()}
    for doc_id, lang, _, _, good in rows[:3000]:
        assert found[doc_id]["kept"] == (good == 1 or lang != "yy")
    assert found[2 * 3]["failed_rules"] == ["marks"]


def test_few_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "xx", "$$$ a " * 3 + prose(random.Random(1), 30), 1, 0), (1, None, None, 1, None), (None, "xx", "", 1, 1)], SCHEMA)
    found = rules.judge_quality(docs, docs.select("doc_id", "quality")).collect()
    assert sorted(r["kept"] for r in found) == [False, False, True]
    assert rules.judge_quality(docs.limit(0), docs.limit(0)).count() == 0
