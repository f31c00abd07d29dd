"""The text operators on small rows made up for the tests, compared with plain computations of the same results."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roastery.llm import bpe, components, exact_stream, inputs, language, lattice, licenses, packing, simhash, syncmers, urls

SCHEMA = "doc_id bigint, text string, lang string, component string, size int"  # the last two clash with names used inside


def words(count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß漢", k=rng.randint(2, 8))) for _ in range(count))


LONG = words(6000, 1)
TEXTS = [
    None, "", "   ", "one", LONG, LONG, LONG.replace(" ", "  ", 3) + "\n", words(80, 2), words(80, 2) + " x",
    "A line of seven words stands here.\nshort", "a LINE of seven words stands here!\n\nshort\n...", "It's  odd \n\n don't\t!!",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 2 else "xx", "c", 1) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def test_license_templates_and_phrases(spark):
    texts = ["Released under the terms of the MIT License.", "released under the MIT, License", "given under MIT License", "CC BY cc by", None, "apache licenses"]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [found[i]["labels"] for i in range(6)] == ["mit", "mit", "mit", "cc-by", "", ""]
    assert (found[3]["n_base"], found[3]["first_word"], found[3]["last_word"]) == (2, 0, 2)
    assert (found[4]["n_words"], found[4]["first_word"], found[4]["score"]) == (0, None, 0.0)
    gap = licenses.compile_template("start [[maybe so]] {2} end")
    accepted = [bool(gap.spans(t.encode().split())) for t in ("start end", "start maybe so x y end", "start maybe end", "start x y z end", "end start")]
    assert accepted == [True, True, True, False, False]


def test_license_names_are_never_optional(spark, empty):
    texts = ["licensed under the 4.0 License", "Licensed under a CC BY 4.0 license", "licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [found[i]["labels"] for i in range(3)] == ["", "cc-by,cc-by-4.0", "cc-by-nc-4.0"]
    assert licenses.scan_licenses(empty).count() == 0


def test_license_scan_matches_brute_force():
    rng = random.Random(7)
    template = "a b [[c]] {2} d [[e a]] b"
    # Every reading of the template, as an expression over words that end in a blank.
    plain = re.compile(r"(?<!\S)a b (c )?(\S+ ){0,2}d (e a )?b ")
    automaton = licenses.compile_template(template)
    phrases = {b"a b": "one", b"b a b": "two"}
    for _ in range(500):
        parts = rng.choices("abcde", k=rng.randint(0, 25))
        text = " ".join(parts)
        found = licenses.scan_text(text.encode(), [("notice", automaton)], phrases)
        places = [k for p in phrases for k in range(len(parts)) if " ".join(parts[k : k + p.count(b" ") + 1]) == p.decode()]
        assert found[:4] == (len(parts), len(places), min(places, default=None), max(places, default=None))
        assert ("notice" in found[5]) == bool(plain.search(text + " "))


def test_simhash_matches_brute_force(spark, docs, empty):
    def plain(text: str | None) -> int:
        parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        grams = [b" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = by_id(simhash.near_duplicates(docs))
    marks = [plain(t) for t in TEXTS]
    assert [int(found[i]["fingerprint"], 16) for i in range(len(TEXTS))] == marks
    assert [found[i]["component_id"] for i in (0, 1, 2, 4, 5, 6)] == [0, 0, 0, 4, 4, 4]
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(None, words(50, 21)), (None, words(50, 22)), (5, words(50, 23)), (5, words(50, 23)), (7, words(50, 24)), (None, words(50, 24)), (3, words(50, 23))]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[1], rows[4], rows[6]])


def test_tiles_lose_no_link(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(300)]
    marks = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 3))) for b in base for _ in range(3)}
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    edges = simhash.near_links(spark.createDataFrame([(m,) for m in signed], "bits bigint"), 2)
    groups = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    for a in signed:
        for b in signed:
            if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                assert groups[a] == groups[b]


def test_syncmer_fingerprints(spark, docs, empty):
    found = by_id(syncmers.fingerprint_edits(docs))
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[4]["fingerprint"] == found[5]["fingerprint"] and found[4]["near_next"] == 1.0
    assert found[0]["fingerprint"] == "" and found[7]["near_next"] > 0.8 > found[6]["near_next"]
    assert syncmers.fingerprint_edits(empty).count() == 0


def test_syncmers_see_small_changes_of_long_texts(spark):
    parts = LONG.split(" ")
    changed = " ".join([*parts[:3000], *words(12, 11).split(" "), *parts[3012:]])
    passage = " ".join(parts[1000:1100])
    texts = [LONG, changed, f"{words(5000, 12)} {passage} {words(900, 13)}"]
    found = by_id(syncmers.fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert found[0]["fingerprint"] != found[1]["fingerprint"] and 0.98 < found[0]["near_next"] < 1.0
    assert 0.003 < found[1]["near_next"] < 0.02  # the passage of 100 words in texts of 6000
    places = [int(found[0]["fingerprint"][k : k + 8], 16) for k in range(0, len(found[0]["fingerprint"]), 24)]
    assert places == sorted(set(places)) and places[-1] > 5900 and len(places) > 2000


def test_url_rules_and_templates(spark, empty):
    addresses = ["http://A.net/x", "https://m.example.net/en/1?q", "https://example.net/en", "http://example.com/de/3", "http://b.org/fr/", "http://net", None, "net/", "http://x.com"]
    table = spark.createDataFrame(list(enumerate(addresses)), "page_id int, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(table).collect()}
    assert found[0] == ("a.net", "/x", "net/", "block") and found[1] == ("m.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2][2:] == ("net/", "block") and found[3][2:] == ("example.com/de/", "block") and found[4][2:] == ("org/fr/", "allow")
    assert found[5] == ("net", "", None, "allow") and found[6] == found[7] == ("", "", None, "allow") and found[8][3] == "allow"
    assert urls.judge_urls(table.limit(0)).count() == 0


def test_url_templates_do_not_depend_on_host_size(spark):
    pages = [f"/{branch}/{k}{end}" for branch, ends in (("de", ["", "", "", ".html"]), ("en", ["", "", ".html"])) for k, end in enumerate(ends)]
    one = [("one.com", p) for p in pages]  # one blocked branch beside a clean one
    many = [("many.com", f"/{branch}/{k}{end}") for branch in ("de", "fr", "it", "es", "pt", "nl", "en") for k, end in enumerate(["", "", ".html"])]
    many += [("many.com", "/about/us/today")]
    rules = [("one.com/de/", "block"), *[(f"many.com/{branch}/", "block") for branch in ("de", "fr", "it", "es", "pt", "nl")]]
    table = spark.createDataFrame([(i, f"http://{host}{path}") for i, (host, path) in enumerate(one + many)], "page_id int, url string")
    verdicts = []
    for times in (1, 1000):
        repeated = table.crossJoin(spark.range(times)).select("page_id", "url")
        found = urls.judge_urls(repeated, rules).select("page_id", "host", "path", "template", "purity", "verdict").distinct().collect()
        verdicts.append({(r["host"], r["path"]): (r["template"], r["purity"], r["verdict"]) for r in found})
    assert verdicts[0] == verdicts[1]
    blocked = {key for key, found in verdicts[0].items() if found[2] == "block"}
    assert blocked == {("one.com", p) for p in pages if p.startswith("/de/")} | {("many.com", p) for _, p in many if p != "/about/us/today"}


def test_url_templates_extend_a_blocked_section_and_spare_clean_ones(spark):
    blocked = [f"/de/{k}.html" for k in range(20)]
    alike, clean = ["/DE/7.html", "/de-at/3.html"], ["/shop/cart/checkout", "/about", "/"]
    paths = blocked + alike + clean
    table = spark.createDataFrame([(i, f"http://example.com{p}") for i, p in enumerate(paths)], "page_id int, url string")
    verdicts = {r["path"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(table).collect()}
    assert all(verdicts[p] == ("example.com/de/", "block") for p in blocked)
    assert all(verdicts[p] == (None, "block") for p in alike) and all(verdicts[p] == (None, "allow") for p in clean)


def test_url_templates_keep_deep_branches_apart(spark):
    paths = ["/a/b/c/d/good/x", "/a/b/c/d/bad/y/z"]
    found = urls.judge_urls(spark.createDataFrame([(i, f"http://x.com{p}") for i, p in enumerate(paths)], "page_id int, url string"))
    assert {r["page_id"]: r["template"] for r in found.collect()} == dict(enumerate(paths))


def test_exact_duplicates_and_colliding_digests(spark, docs, empty, scratch):
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    weak = lambda text: (exact_stream.F.length(text) % 2).cast("string")
    for digest in (exact_stream.sha256, weak):
        found = by_id(exact_stream.exact_duplicates(spark, f"{scratch}/docs", digest=digest))
        for i, text in enumerate(normal):
            keep = normal.index(text)
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (keep, normal.count(text), keep == i)
            assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    empty.write.parquet(f"{scratch}/empty")
    assert exact_stream.exact_duplicates(spark, f"{scratch}/empty").count() == 0


def test_exact_duplicates_go_on_from_an_earlier_memory(spark, scratch):
    schema = "doc_id bigint, text string"
    batches = [[(1, "seen"), (2, "once"), (3, None)], [(4, "seen"), (5, "new"), (6, ""), (7, "new")], [(0, "seen"), (8, "once")]]
    found = []
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{k}")
        found.append({i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in by_id(exact_stream.exact_duplicates(spark, f"{scratch}/{k}", f"{scratch}/memory")).items()})
    assert found[0] == {1: (1, 1, True), 2: (2, 1, True), 3: (3, 1, True)}
    assert found[1] == {4: (1, 2, False), 5: (5, 2, True), 6: (3, 2, False), 7: (5, 2, False)}
    assert found[2] == {0: (0, 3, True), 8: (2, 2, False)}


def test_colliding_digests_are_told_apart_from_remembered_texts(spark, scratch):
    same = lambda text: exact_stream.F.lit("0")
    for k, rows in enumerate([[(1, "seen")], [(2, "seen"), (3, "other"), (4, "other")]]):
        spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/{k}")
        found = by_id(exact_stream.exact_duplicates(spark, f"{scratch}/{k}", f"{scratch}/memory", same))
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == {2: (1, 2, False), 3: (3, 2, True), 4: (3, 2, False)}


def test_packing_covers_every_token_once(docs, empty):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, packing.tokenizer_file("word_bpe_49k.json"), width=512).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at : at + p["length"]].tobytes()))
            at += p["length"]
        assert at == len(ids)
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert max(filled.values()) <= 512
    assert packing.pack_documents(empty, packing.tokenizer_file("word_bpe_49k.json")).count() == 0


def test_new_words_share_calls_of_the_tokenizer_and_keep_their_own_ids():
    tokens = packing.WordTokens(packing.Tokenizer.from_str(packing.tokenizer_file("word_bpe_49k.json")))
    plain, calls = tokens.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    tokens.tokenizer = Counted()
    words = [f"w{k}x,{k}".encode() for k in range(1200)] + ["\u00a0".encode(), "\u0308e".encode(), b"it's", b"<|endoftext|>"]
    # Made up for the test: words that hold the character put between words.
    for new, most in ((words, 10), ([b"a\0b", b"\0", b"c\0\0"], 10)):
        calls.clear()
        tokens.learn([new])
        assert sum(calls) <= most
        for word in new:
            assert tokens.encode([word])[0].tolist() == plain.encode(word.decode(), add_special_tokens=False).ids


def test_window_cuts_cost_least():
    rng = random.Random(4)
    for _ in range(200):
        places = np.cumsum([rng.randint(1, 9) for _ in range(12)])
        costs = np.array([rng.choice([0, 3]) for _ in places])
        best = {0: 0}
        for p, c in zip(places.tolist(), costs.tolist(), strict=True):
            best[p] = min(v + 12 - (p - q) + c for q, v in best.items() if p - q <= 12)
        cuts = packing.window_cuts(places, costs, 12)
        price = dict(zip(places.tolist(), costs.tolist(), strict=True))
        assert sum(12 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts, strict=False)) == best[int(places[-1])]


def test_language_profiles(spark, empty):
    rng = random.Random(5)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, make("abcd" if i % 2 else "wxyz"), "one" if i % 2 else "two") for i in range(60)] + [(60, None, "one"), (61, "12 !", None), (62, "", "two")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = by_id(language.identify_language(table, language.learn_profiles(table.where("doc_id < 30"))))
    assert all(found[i]["lang_pred"] == rows[i][2] for i in range(30, 60))
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (60, 61, 62)] == [("und", 0.0)] * 3
    assert language.identify_language(table, language.learn_profiles(empty)).where("lang_pred != 'und'").count() == 0


def test_lattice_sums_all_splits_and_base_counts_words(docs, empty):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    scorer = lattice.Lattice(lattice.SentencePieceProcessor(model_proto=model), {300: 5, 400: 9})

    def splits(text: str) -> float:
        return 1.0 if not text else sum(math.exp(scorer.pieces[text[:k]]) * splits(text[k:]) for k in range(1, len(text) + 1) if text[:k] in scorer.pieces)

    assert math.isclose(scorer.log_likelihood("these"), math.log(splits(lattice.SPACE + "these")))
    marked = docs.selectExpr("*", "doc_id % 3 = 0 AS held_out")
    found = by_id(lattice.score_documents(marked, model))
    tokens = [[*(w.lower() for w in (t or "").split()), "\0"] for t in TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in t)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(t), sum(w in counts for w in t), counts.total())
        assert math.isclose(found[i]["base_score"], base) and found[i]["score"] < 0
    assert lattice.score_documents(empty.selectExpr("*", "false AS held_out"), model).count() == 0


def test_document_scores_add_up_words_shared_or_joined(docs, monkeypatch):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    vocabulary_file = lattice.SentencePieceProcessor(model_proto=model)
    # All texts teach: pieces are counted as the vocabulary splits the words, ends as its end piece.
    tokens = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split() for t in TEXTS]
    pieces = Counter(i for t in tokens for ids in vocabulary_file.encode(t) for i in ids)
    pieces[vocabulary_file.eos_id()] = len(TEXTS)
    plain = lattice.Lattice(vocabulary_file, pieces)
    expected = [(sum(map(plain.log_likelihood, t)) + plain.end) / math.log(10) for t in tokens]
    for longest in (64, 4, 0):  # bytes of a shared word: nearly all, some and none are shared
        monkeypatch.setattr(lattice, "COMMON_BYTES", longest)
        found = by_id(lattice.score_documents(docs.selectExpr("*", "false AS held_out"), model))
        assert all(math.isclose(found[i]["score"], score, rel_tol=1e-9) for i, score in enumerate(expected))


def test_few_wide_chunks_are_held_at_once(spark, monkeypatch):
    monkeypatch.setattr(lattice, "CHUNK_BYTES", 1)
    table = spark.range(40).coalesce(1).selectExpr("id AS doc_id", "'some words' AS text", "false AS held_out")
    kept = []
    monkeypatch.setattr(lattice, "stored", lambda df, *how: kept.append(inputs.stored(df, *how)) or kept[-1])
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        assert lattice.score_documents(table, file.read()).count() == 40
    groups = [pq.ParquetFile(urlparse(f).path).metadata for f in kept[0].inputFiles()]
    rows = [g.row_group(k).num_rows for g in groups for k in range(g.num_row_groups)]
    assert sum(rows) == 40 and max(rows) <= lattice.CHUNKS_AT_ONCE


def test_byte_bpe_round_trip(docs, empty):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    found = by_id(bpe.encode_texts(docs, path, with_ids=True))
    for i, text in enumerate(TEXTS):
        assert list(found[i]["ids"]) == library.encode_ordinary(text or "") and bytes(found[i]["decoded"]) == (text or "").encode()
    assert bpe.encode_texts(empty, path).count() == 0


def edited_lines(rng: random.Random, count: int) -> list[list[str]]:
    """Pairs of lines, the second with random edits up to a similarity of 0.8."""
    lines = []
    for _ in range(count):
        line = [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(rng.randint(5, 40))]
        other = list(line)
        for _ in range(rng.randint(1, len(line) // 5)):
            at, kind = rng.randrange(len(other)), rng.randrange(3)
            other[at : at + (kind != 0)] = [] if kind == 1 else [f"w{rng.randrange(5000)}"]
        lines += [line, other]
    return lines
