"""Rules that reject poor texts, with cutoffs that provably reject few good ones."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from roastery.llm.inputs import documents, stored, text_bytes

WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Documents counted together hold at most this many bytes, unless one alone has more.
CHUNK_BYTES = 4 << 20
SPACES = bytes(range(0x09, 0x0E)) + b" "
SYMBOLS = b"#*$%&|<>"
NOT_IN_WORDS = SPACES + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of other characters

# Shares in [0, 1] that may tell poor texts; a rule rejects texts from its cutoff up.
RULES = {
    "marks": "n_marks / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeats": "n_repeat_words / n_words",
    "lines": "n_dup_lines / n_lines",
}
CUTOFFS = 200  # steps between 0 and 1

# At most this share of a language's good texts may be rejected by all rules together, with this confidence for all languages at once.
MOST_LOST = 0.02
CONFIDENCE = 0.95
# A good text lost weighs as much as this many poor ones caught.
LOSS_WEIGHT = 10

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals")


def repeated_windows(words: list[bytes], doc: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Which words stand in a window of ``width`` words (a power of two) that its document holds more than once.

    Equal windows get equal numbers: those of twice the width come from pairs
    of the present ones, so words are compared exactly and once.
    """
    covered = np.zeros(len(words), bool)
    if len(words) < width:
        return covered
    runs = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    size = 1
    while size < width:
        runs = pd.factorize(runs[:-size] * len(words) + runs[size:])[0]
        size *= 2
    inside = np.flatnonzero(doc[: len(runs)] == doc[width - 1 :])
    twice = pd.Series(runs[inside] * (int(doc[-1]) + 1) + doc[inside]).duplicated(keep=False).to_numpy()
    begins = np.zeros(len(words) + 1, np.int64)
    begins[inside[twice]] += 1
    begins[inside[twice] + width] -= 1
    return begins[:-1].cumsum() > 0


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """MEASURES of each text."""
    words, counts, rest = [], [], []
    for text in texts:
        found = text.split()
        words += found
        counts.append(len(found))
        lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
        rest.append((
            len(text.translate(None, NOT_IN_WORDS)), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), len(lines),
            len(text) - len(text.translate(None, string.punctuation.encode())), len(text) - len(text.translate(None, string.ascii_uppercase.encode())),
        ))
    doc = np.repeat(np.arange(len(texts)), counts)
    repeated = np.bincount(doc, repeated_windows(words, doc), len(texts)).astype(np.int64)
    chars, symbols, copies, lines, marks, capitals = np.array(rest, np.int64).T
    return dict(zip(MEASURES, (np.array(counts, np.int64), chars, symbols, copies, repeated, lines, marks, capitals), strict=True))


def text_measures(docs: DataFrame) -> DataFrame:
    """MEASURES of every row of ``docs`` (doc_id, lang, text), with its language and a hash of its text.

    Words are runs of anything but ASCII white space.  A NULL text counts as
    empty, with all measures 0.
    """
    keys = ["doc_id", "lang", "text_hash"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([0, *[len(t.as_buffer()) for t in batch["body"]]]).cumsum()
            at = 0
            while at < len(batch):
                stop = max(at + 1, int(np.searchsorted(sizes, sizes[at] + CHUNK_BYTES, "right")) - 1)
                part = batch.slice(at, stop - at)
                found = measure(part["body"].to_pylist())
                yield pa.RecordBatch.from_arrays([part[k] for k in keys] + [pa.array(found[m]) for m in MEASURES], [*keys, *MEASURES])
                at = stop

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("text_hash"), text_bytes().alias("body"))
    return rows.mapInArrow(run, "doc_id bigint, lang string, text_hash bigint, " + ", ".join(f"{m} bigint" for m in MEASURES))


def step(rule: str) -> Column:
    """A rule's share in whole steps; 0 for a text without words or lines."""
    part, whole = RULES[rule].split(" / ")
    return F.coalesce(F.floor(F.try_divide(F.col(part) * CUTOFFS, F.col(whole))).cast("int"), F.lit(0))


def binomial_tail(lost: int, total: int, share: float) -> float:
    """Chance of at most ``lost`` losses among ``total`` texts if each is lost with probability ``share``.

    Sums the exact terms from the largest down; above the expected number of
    losses, where no test can pass, it is given as 1.
    """
    if lost >= total * share:
        return 1.0
    choose = math.lgamma(total + 1) - math.lgamma(lost + 1) - math.lgamma(total - lost + 1)
    term = tail = math.exp(choose + lost * math.log(share) + (total - lost) * math.log1p(-share))
    for k in range(lost, 0, -1):
        term *= k * (1 - share) / ((total - k + 1) * share)
        tail += term
        if term < 1e-17 * tail:
            break
    return tail


def learn_cutoffs(measures: DataFrame, labels: DataFrame, most_lost: float = MOST_LOST, confidence: float = CONFIDENCE) -> DataFrame:
    """Cutoffs by language (lang, cutoffs: a map from rule to step), from ``text_measures`` and ``labels`` (doc_id, quality 0 or 1).

    A cutoff is open to a rule only if the exact binomial test rejects, on the
    language's labelled texts, that it loses more than the rule's part of
    ``most_lost``.  The rules share that limit evenly, and the tests of all rules
    and languages share the allowed error evenly; a rule's cutoffs are tested
    from the mildest on, so that trying many costs nothing.  So, with
    ``confidence``, no language loses more than ``most_lost`` of its good texts.
    Of the open cutoffs the most useful one is taken, the mildest if equal; a
    rule that catches too little, or a language with too few labels, gets none.

    Texts that the basic rules reject take no part.  Copies of a text count
    once, as good if any is labelled so; rows without a language are a language
    of their own.
    """
    passed = measures.where(~base_failed())
    rated = passed.join(labels.where("quality IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality"), "doc_id")
    texts = rated.groupBy("lang", "text_hash").agg(F.max("quality").alias("good"), *[F.first(step(r)).alias(r) for r in RULES])
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("step")) for r in RULES])).alias("at")
    counted = texts.select("lang", "good", steps).groupBy("lang", "at.rule", "at.step").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("poor"))
    counted = stored(counted, "labelled")
    tests = counted.select("lang", "rule").distinct().count()
    share, error = most_lost / len(RULES), (1 - confidence) / max(tests, 1)

    @pandas_udf("boolean")
    def safe(lost: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(k, n, share) <= error for k, n in zip(lost, total, strict=True)], dtype=bool)

    rule = Window.partitionBy("lang", "rule")
    above = rule.orderBy(F.desc("step"))
    tried = counted.select(
        "lang", "rule", "step", F.sum("good").over(above).alias("lost"), F.sum("good").over(rule).alias("good"),
        F.sum("poor").over(above).alias("caught"), F.sum("poor").over(rule).alias("poor"),
    )
    use = F.col("caught") / F.col("poor") - LOSS_WEIGHT * F.col("lost") / F.col("good")
    open_cutoffs = tried.where("poor > 0 AND good > 0 AND step > 0").where(safe("lost", "good")).withColumn("use", use).where("use > 0")
    best = open_cutoffs.groupBy("lang", "rule").agg(F.max_by("step", F.struct("use", "step")).alias("step"))
    return best.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cutoffs"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame, most_lost: float = MOST_LOST, confidence: float = CONFIDENCE) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, lang, text), by cutoffs learned from ``labels`` (doc_id, quality).

    ``base_failed`` marks texts with fewer than 20 words or more than 30 % of
    them in repeated passages; ``failed_rules`` names the rules whose cutoff for
    the text's language is reached; ``kept`` rows fail neither.  A NULL or empty
    text has no words and fails; repeated rows are judged alike; without labels
    only the basic rules reject.  Other columns are ignored.
    """
    measures = stored(text_measures(docs), "measures")
    cutoffs = learn_cutoffs(measures, labels, most_lost, confidence).withColumnRenamed("lang", "of_lang")
    judged = measures.join(cutoffs, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    failed = F.array_compact(F.array(*[F.when(step(r) >= F.col("cutoffs")[r], F.lit(r)) for r in RULES]))
    judged = judged.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed)
    kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return judged.select("doc_id", *MEASURES[:5], "base_failed", kept.alias("kept"), "failed_rules")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on the whole ``documents`` table, learned from the table ``labels``."""
    return judge_quality(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
