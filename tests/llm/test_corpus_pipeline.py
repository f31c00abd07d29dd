"""The stages from raw documents to packed sequences, on odd rows made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, score int, lang_pred string, _row int, row int, doc int"


def prose(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(i, prose(i)) for i in range(12)]
    texts += [(20, prose(3)), (20, prose(21)), (20, prose(22)), (None, prose(23)), (None, None), (24, None), (25, ""), (26, " \n 12 ..\n"), (27, f"{prose(5)}\n{prose(27)}")]
    return spark.createDataFrame([(i, "s", "xx", 1, t, 7, "mine", 8, 9, 10) for i, t in texts], SCHEMA)


def test_stages_keep_columns_and_unique_text(spark, docs):
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.columns == docs.columns, name
        assert {tuple(r[5:]) for r in left.collect()} == {(7, "mine", 8, 9, 10)}
        if name == "language":
            assert {r["text"] for r in docs.collect()} - {r["text"] for r in left.collect()} == {None, "", " \n 12 ..\n"}
    found = "\n".join(r["text"] for r in left.collect())
    for seed in (*range(12), 21, 22, 23, 27):
        assert found.count(prose(seed)) == 1, seed


def test_run_packs_documents_and_takes_an_empty_table(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/full/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch}/full").collect()
    assert {r["doc_id"] for r in packed} >= set(range(12)) and all(len(r["ids"]) == r["length"] for r in packed)
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_edited_lines_go_where_many_lines_share_all_words(spark):
    # Made up for the test: 60 orders of the same 20 words, each again with its first word moved to the end.
    rng, words = random.Random(3), [f"word{k}" for k in range(20)]
    orders = [rng.sample(words, 20) for _ in range(60)]
    lines = [" ".join(order) for order in orders] + [" ".join(order[1:] + order[:1]) for order in orders]
    left = corpus_pipeline.distinct_lines(spark, spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string"), "").collect()
    assert {r["doc_id"]: r["text"] for r in left} == {i: line if i < 60 else "" for i, line in enumerate(lines)}
