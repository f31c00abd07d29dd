"""License notices found by matching templates with optional and replaceable parts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.inputs import documents, text_bytes

# Phrases that name a license, with the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices by label.  [[...]] may be left out; {n} stands for up to n words of any kind; || parts alternative notices.
# The words that name a license are never optional.
TEMPLATES = {
    "gpl-3.0": "licensed under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 3 [[of the license]]",
    "apache-2.0": "licensed under the Apache License version 2 0",
    "cc-by-4.0": """licensed under [[a]] [[the]] CC BY 4 0 [[International]] [[License]]
        || licensed under [[a]] [[the]] Creative Commons Attribution 4 0 [[International]] [[License]]""",
    "cc-by-nc-4.0": """licensed under [[a]] [[the]] CC BY NC 4 0 [[International]] [[License]]
        || licensed under [[a]] [[the]] Creative Commons Attribution NonCommercial 4 0 [[International]] [[License]]""",
    "mit": "released under the [[terms of the]] MIT License",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files the software to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
        of the software and to permit persons to whom the software is furnished to do so subject to the following
        conditions the above copyright notice and this permission notice [[including the next paragraph]] shall be
        included in all copies or substantial portions of the software""",
    "apache-2.0-notice": """licensed under the Apache License version 2 0 the license you may not use this file except in
        compliance with the license you may obtain a copy of the license at {12} unless required by applicable law
        or agreed to in writing software distributed under the license is distributed on an as is basis without
        warranties or conditions of any kind either express or implied""",
    "gpl-notice": """{4} is free software you can redistribute it and or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation either version {1} of the license or [[at your
        option]] any later version""",
    "isc": """permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd-2-clause": """redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met [[1]] redistributions of source code must retain the above copyright
        notice this list of conditions and the following disclaimer [[2]] redistributions in binary form must
        reproduce the above copyright notice this list of conditions and the following disclaimer in the
        documentation and or other materials provided with the distribution""",
}

# Lower-cases A-Z and blanks out ASCII that is neither letter nor digit; bytes of other characters belong to words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Automaton:
    """A template as states in a row.

    State k waits for ``wanted[k]`` (None: any word); ``skips[k]`` are the
    states that can be entered from k without a word.  ``anchor`` is the
    longest run of mandatory words: a text without it cannot match.
    """

    wanted: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]
    anchor: bytes

    def closure(self, states: dict[int, int]) -> dict[int, int]:
        """States reachable without a word, each with its earliest start."""
        queue = list(states)
        while queue:
            k = queue.pop()
            for s in self.skips[k]:
                if s not in states or states[s] > states[k]:
                    states[s] = states[k]
                    queue.append(s)
        return states

    def spans(self, words: list[bytes]) -> list[tuple[int, int]]:
        """[start, end) of the matches, one for each start: the longest."""
        found: dict[int, int] = {}
        states: dict[int, int] = {}
        last = len(self.wanted)
        for at, word in enumerate(words):
            states = self.closure({0: at} | {k: v for k, v in states.items() if k})
            after: dict[int, int] = {}
            for k, start in states.items():
                if k < last and (self.wanted[k] is None or self.wanted[k] == word):
                    after[k + 1] = min(start, after.get(k + 1, start))
            states = self.closure(after)
            if last in states:
                found[states[last]] = at + 1
        return sorted(found.items())


def compile_template(markup: str) -> Automaton:
    """Build the automaton of a template; see TEMPLATES for the markup."""
    wanted: list[bytes | None] = []
    skips: dict[int, list[int]] = {}
    opened: list[int] = []
    runs: list[list[bytes]] = [[]]
    for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\[\]{}]+", markup):
        if part == "[[":
            opened.append(len(wanted))
        elif part == "]]":
            skips.setdefault(opened.pop(), []).append(len(wanted))
        elif part[0] == "{":
            for _ in range(int(part[1:-1])):
                skips.setdefault(len(wanted), []).append(len(wanted) + 1)
                wanted.append(None)
        else:
            wanted += (words := words_of(part.encode()))
            if not opened:
                runs[-1] += words
                continue
        runs.append([])
    return Automaton(tuple(wanted), tuple(tuple(skips.get(k, ())) for k in range(len(wanted) + 1)), b" ".join(max(runs, key=len)))


def scan_text(text: bytes, automata: list[tuple[str, Automaton]], phrases: dict[bytes, str]) -> tuple:
    """Word count, phrase places (count, first, last), labels by phrase, all labels, and the share of words in a notice."""
    words = words_of(text)
    line = b" " + b" ".join(words) + b" "
    places, base, covered = [], set(), []
    for phrase, label in phrases.items():
        at, counted, start = line.find(b" " + phrase + b" "), 0, 0
        while at >= 0:
            start, counted = start + line.count(b" ", counted, at), at
            places.append(start)
            covered.append((start, start + phrase.count(b" ") + 1))
            base.add(label)
            at = line.find(b" " + phrase + b" ", at + 1)
    labels = set(base)
    for label, automaton in automata:
        if b" " + automaton.anchor + b" " in line and (spans := automaton.spans(words)):
            labels.add(label)
            covered += spans
    share, end = 0, 0
    for a, b in sorted(covered):
        share, end = share + max(0, b - max(a, end)), max(end, b)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), share / len(words) if words else 0.0,
    )


RESULT = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """License labels of every row of ``docs`` (doc_id, text), one output row each.

    A template matches where its mandatory words stand in order, with its
    optional parts left out or complete and its replaceable parts filled with
    as many words as they allow.  ``base_labels`` come from the phrases alone;
    ``labels`` add the templates'; ``score`` is the share of a text's words that
    stand in a match.  A NULL or empty text has no words, no places and score 0;
    repeated rows are scanned alike; other columns are ignored.
    """
    automata = [(label, compile_template(markup)) for label, notices in templates.items() for markup in notices.split("||")]
    named = {phrase.encode(): label for phrase, label in phrases.items()}
    fields = [f.split(" ")[0] for f in RESULT.split(", ")]
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(t.as_py(), automata, named) for t in batch["body"]]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types[1:], strict=True))], fields)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("body")).mapInArrow(run, RESULT)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License labels of the whole ``documents`` table."""
    return scan_licenses(documents(spark, root))
