"""Language identification by the rank order of a text's most frequent n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.llm.inputs import documents, held_out

PROFILE = 400
UNKNOWN = "und"
NONE = (1 << 21) - 1  # stands in an n-gram's number where it has no character
MERGE_GRAMS = 2_000_000


def letter_table() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.int64, 0x110000)


def gram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, as numbers, with their counts.

    Text is lower-cased; whatever is no letter separates words, and a word's
    edge counts as a character of longer n-grams.
    """
    codes = letters[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    a, b = codes[:-1], codes[1:]
    single = codes[codes > 0] | (NONE << 42 | NONE << 21)
    triple = (a[:-1] << 42 | a[1:] << 21 | b[1:])[a[1:] > 0]
    return np.unique(np.concatenate([single, a << 21 | b | (NONE << 42), triple]) if len(single) else single, return_counts=True)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([c for _, c in parts])).astype(np.int64)


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each ``lang``, in order, counted over every row of ``labelled`` (text, lang).

    Rows without a text or lang teach nothing.  Equal counts are ordered by the
    n-gram.  The result has ``size`` numbers for each language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        held: dict[str, list] = defaultdict(list)

        def emit(lang: str) -> pa.RecordBatch:
            grams, counts = _merged(held.pop(lang))
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                held[lang].append(gram_counts(text.as_py(), letters))
                if len(held[lang]) >= 500:
                    held[lang] = [_merged(held[lang])]
                    if len(held[lang][0][0]) > MERGE_GRAMS:
                        yield emit(lang)
        for lang in list(held):
            yield emit(lang)

    counted = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
        .mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    # The best of each part first, so that no task orders all n-grams of a language.
    order = [F.desc("n"), "gram"]
    part = counted.withColumn("part", F.pmod(F.xxhash64("gram"), F.lit(64)))
    best = part.withColumn("r", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("r") <= size)
    best = best.withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("r") <= size)
    profiles = best.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("r", "gram"))).alias("grams")).orderBy("lang")
    return {row["lang"]: [g["gram"] for g in row["grams"]] for row in profiles.collect()}


class RankModel:
    """Out-of-place distances of texts to language profiles."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE):
        self.size, self.names, self.letters = size, list(profiles), letter_table()
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.names), len(self.grams) + 1), 2 * size, np.int64)  # the last column: in no profile
        for row, profile in zip(self.ranks, profiles.values(), strict=True):
            row[np.searchsorted(self.grams, np.array(profile, np.int64))] = np.arange(len(profile))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language (the first by name of equals) and 1 minus its share of the largest possible distance."""
        grams, counts = gram_counts(text or "", self.letters)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, at]
        away = np.where(ranks < self.size, np.abs(ranks - np.arange(len(top))), self.size).sum(axis=1)
        best = int(away.argmin())
        return self.names[best], 1.0 - float(away[best]) / (self.size * len(top))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, higher is nearer) from the column ``text``.

    A NULL text, one without letters, and any text when no language was
    learned get ``und`` and score 0.  Other columns are kept, apart from earlier
    ones of these two names.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = RankModel(profiles, size)
        for texts in parts:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.drop("lang_pred", "score").withColumn("_found", predict(F.col("text").cast("string")))
    return found.select(*[F.col(f"`{c}`") for c in found.columns if c != "_found"], "_found.lang_pred", "_found.score")


def training_rows(docs: DataFrame) -> DataFrame:
    """Labelled rows to learn from: two thirds of the documents, chosen by their id."""
    return docs.where(~held_out(3, 1)).select("text", "lang")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a third of them, held out, taught nothing."""
    docs = documents(spark, root)
    judged = identify_language(docs.select("doc_id", "text"), learn_profiles(training_rows(docs)))
    return judged.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
