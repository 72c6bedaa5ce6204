"""Licence statements in documents: fixed phrases, and passages that contain most of a template.

The template search is an exact set-similarity join between documents and templates.
Template words are ordered from rare to frequent over the whole corpus; a text can
only contain enough of a template if it has one of its first words (prefix), is
long enough (length) and has enough words left from the first match on (position).
What passes is counted exactly, in a window that slides over the document's words:
notices are wrapped at any width, so line breaks do not matter.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.contamination import normal_words
from wattcast.llm.corpus import only, utf8

#: Phrases whose words name a licence wherever they stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening statements of licences and rights notices.
TEMPLATES = {
    "all-rights-reserved": "all rights reserved",
    "apache": "licensed under the apache license version 2.0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "cc by nc",
    "cc-by-nd": "cc by nd",
    "cc-by-sa": "cc by sa",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
LEAST_CONTAINED_PERCENT = 80
#: Words of a passage for each word of the template: room for comment marks and names between them.
PASSAGE_WORDS = 2

_FOUND = "n_words bigint, places array<struct<label:string,word:bigint>>, blocks array<struct<label:string,line:bigint,contained:double>>"


def needed(n: int, percent: int) -> int:
    """So many of a template's ``n`` words must stand in a passage."""
    return -(-n * percent // 100)


class TemplateIndex:
    """Templates by the words of their prefixes, in a global order of frequency."""

    def __init__(self, templates: dict[str, str], counts: dict[bytes, int], percent: int):
        self.percent = percent
        self.templates = {
            label: sorted(set(normal_words(text.encode())), key=lambda w: (counts.get(w, 0), w)) for label, text in templates.items()}
        self.widths = {label: PASSAGE_WORDS * len(normal_words(text.encode())) for label, text in templates.items()}
        self.prefixes: dict[bytes, list[tuple[str, int]]] = {}
        for label, words in self.templates.items():
            for i, word in enumerate(words[:len(words) - needed(len(words), percent) + 1]):
                self.prefixes.setdefault(word, []).append((label, i))

    def candidates(self, text: set[bytes]) -> Iterator[str]:
        """Labels of the templates of which ``text`` has enough words."""
        first: dict[str, int] = {}
        for word in self.prefixes.keys() & text:
            for label, i in self.prefixes[word]:
                first[label] = min(i, first.get(label, i))
        for label, i in first.items():
            words = self.templates[label]
            least = needed(len(words), self.percent)
            if len(text) >= least and len(words) - i >= least and sum(w in text for w in words[i:]) >= least:
                yield label

    def passages(self, words: list[bytes]) -> Iterator[tuple[str, int, float]]:
        """(label, first word, contained share) of the passages that contain a template well enough."""
        for label in self.candidates(set(words)):
            template = set(self.templates[label])
            for first, common in _passages(words, template, needed(len(template), self.percent), self.widths[label]):
                yield label, first, common / len(template)


def _passages(words: list[bytes], template: set[bytes], least: int, width: int) -> list[tuple[int, int]]:
    """(first word, distinct template words) of the windows of ``width`` words with ``least`` or more; of overlapping ones, the fullest."""
    found: list[tuple[int, int]] = []
    last = -1
    window: deque[int] = deque()
    held: Counter[bytes] = Counter()
    for i, word in enumerate(words):
        if word not in template:
            continue
        window.append(i)
        held[word] += 1
        while window[0] <= i - width or held[words[window[0]]] > 1:
            left = words[window.popleft()]
            held[left] -= 1
            if not held[left]:
                del held[left]
        if len(held) < least:
            continue
        if window[0] > last:
            found.append((window[0], len(held)))
            last = i
        elif len(held) > found[-1][1]:
            found[-1] = (window[0], len(held))
            last = i
    return found


def _phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[dict]:
    joined = b" %b " % b" ".join(words)
    places = []
    for phrase, label in phrases.items():
        at = joined.find(phrase)
        while at >= 0:
            places.append({"label": label, "word": joined.count(b" ", 0, at)})
            at = joined.find(phrase, at + 1)
    return places


def _scan(index: TemplateIndex, phrases: dict[str, str]):
    padded = {b" %b " % b" ".join(normal_words(p.encode())): label for p, label in phrases.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {f.name: f.type for f in _ARROW}
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in kinds}
            for text in batch.column("text"):
                text = text.as_py()
                words = normal_words(text)
                passages = list(index.passages(words))
                ends = list(accumulate(len(normal_words(line)) for line in text.split(b"\n"))) if passages else []
                blocks = [{"label": label, "line": bisect_right(ends, first), "contained": share} for label, first, share in passages]
                columns["n_words"].append(len(words))
                columns["places"].append(_phrase_places(words, padded))
                columns["blocks"].append(blocks)
            yield pa.RecordBatch.from_pydict(
                {"id": batch.column("id")} | {name: pa.array(values, kinds[name]) for name, values in columns.items()})

    return scan


_ARROW = pa.schema([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ("blocks", pa.list_(pa.struct([("label", pa.string()), ("line", pa.int64()), ("contained", pa.float64())]))),
])


def word_counts(documents: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a small vocabulary stands in all documents (columns: text, binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(filter(vocabulary.__contains__, normal_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counted = documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counted.collect()}


def find_licenses(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: dict[str, str] | None = None,
    templates: dict[str, str] | None = None,
    percent: int = LEAST_CONTAINED_PERCENT,
) -> DataFrame:
    """Licence statements in every row of ``documents``.

    Returns the id column, ``n_words``, ``places`` (label and first word of each
    phrase found) and ``blocks`` (label, number of the first line and contained share
    of each passage that contains enough of a template).  NULL and empty texts have none.
    """
    phrases, templates = PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates
    texts = only(documents, id=id_column, text=text_column).withColumn("text", utf8("text"))
    vocabulary = {w for text in templates.values() for w in normal_words(text.encode())}
    index = TemplateIndex(templates, word_counts(texts, vocabulary), percent)
    kind = dict(documents.dtypes)[id_column]
    return texts.mapInArrow(_scan(index, phrases), f"id {kind}, {_FOUND}").withColumnRenamed("id", id_column)
