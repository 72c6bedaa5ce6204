"""Spelling variants: words one edit apart, and the usual form that each rare word stands for.

Letters are hashed to a few symbols, so that words shrink to a small vocabulary
of reduced words.  Words one edit apart reduce to words at most one edit apart.
The full one-edit neighbourhood of every reduced word is therefore generated and
joined with the reduced vocabulary, and only the original words behind the hits
are compared letter by letter: the links are exact.

Neighbourhoods travel as 64-bit hashes.  A clash adds a pair to compare, no more.
They are symmetric, so that only neighbours of a larger hash need to travel.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.components import written
from wattcast.llm.corpus import only

#: Runs of Latin letters, those with accents included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words of fewer code points or occurrences are left out.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: How many times as frequent as a word its usual form is.
FORM_FACTOR = 5
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000
#: Neighbours generated at once, 8 bytes each.
GENERATED_AT_ONCE = 1 << 20
#: Base of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of letters of each task's texts with their counts, as they are spelt."""
    def counted():
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                found.update(LETTERS.findall(text.as_py()))
            if len(found) >= COUNTED_AT_ONCE:
                yield counted()
                found.clear()
    yield counted()


def count_words(documents: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the frequent words of all whole texts, A-Z lowered; NULL and empty texts have none."""
    lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return (
        only(documents, text=text).mapInArrow(_count, "word string, n bigint")
        .where(F.length("word") >= least_length)
        .groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    )


def symbols_for(words: int) -> int:
    """Number of symbols that letters are hashed to: with words of eight letters, about as many reduced words as words."""
    return max(3, math.ceil(words ** (1 / 8)))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of words of equal length and a table of their code points, a bounded number at a time."""
    lengths = np.fromiter(map(len, words), "int64", len(words))
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        step = max(1, GENERATED_AT_ONCE // (16 * (int(length) + 1)))
        for at in range(0, len(same), step):
            some = same[at:at + step]
            points = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), "<u4")
            yield some, points.reshape(len(some), length)


def _reduce(symbols: int):
    """Adds to (word, n) the word in reduced letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            reduced = [""] * len(words)
            for some, points in _by_length(words):
                letters = 97 + (points.astype("uint64") * np.uint64(BASE) >> np.uint64(40)) % np.uint64(symbols)
                text = letters.astype("uint8").tobytes().decode("ascii")
                length = points.shape[1]
                for k, i in enumerate(some):
                    reduced[i] = text[k * length:(k + 1) * length]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reduced, pa.string())], ["word", "n", "reduced"])

    return run


def neighbourhood(letters: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of reduced words and of all words one edit away, one row for each.

    ``letters`` holds numbers from 1 to ``symbols``.  A word's hash is the sum of
    letter j times BASE**j, so that each edit changes it by sums over what stands
    before and after.
    """
    with np.errstate(over="ignore"):
        count, length = letters.shape
        power = np.multiply.accumulate(np.concatenate([np.ones(1, "uint64"), np.full(length, BASE, "uint64")]))
        terms = letters.astype("uint64") * power[:length]
        before = np.concatenate([np.zeros((count, 1), "uint64"), np.cumsum(terms, axis=1, dtype="uint64")], axis=1)
        whole = before[:, -1:]
        after = whole - before
        deleted = before[:, :-1] + after[:, 1:] * np.uint64(INVERSE)
        found = [whole, deleted]
        for symbol in range(1, symbols + 1):
            found.append(whole + (np.uint64(symbol) - letters.astype("uint64")) * power[:length])
            found.append(before + np.uint64(symbol) * power + after * np.uint64(BASE))
        return whole[:, 0].view("int64"), np.concatenate(found, axis=1).view("int64")


def _neighbours(symbols: int):
    """(reduced, own, near) for each reduced word and hash of its neighbourhood that isn't below its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _by_length(batch.column(0).to_pylist()):
                own, near = neighbourhood(points - 96, symbols)
                near.sort(axis=1)
                new = near >= own[:, None]
                new[:, 1:] &= near[:, 1:] != near[:, :-1]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, new.sum(axis=1))), pa.array(near[new])], ["own", "near"])

    return run


def _own(symbols: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(2).to_pylist()
            own = np.zeros(len(words), "int64")
            for some, points in _by_length(words):
                own[some] = neighbourhood(points - 96, 0)[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own)], ["word", "n", "own"])

    return run


def spelling_links(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """(word, other, other_n) for each two words of ``vocabulary`` (word, n) that are one edit apart, both ways round."""
    reduced = written(vocabulary.select("word", "n").mapInArrow(_reduce(symbols), "word string, n bigint, reduced string"), "reduced-words")
    words = written(reduced.mapInArrow(_own(symbols), "word string, n bigint, own bigint"), "hashed-words")
    near = reduced.select("reduced").distinct().mapInArrow(_neighbours(symbols), "own bigint, near bigint")
    known = words.select(F.col("own").alias("near")).distinct()
    pairs = near.join(known, "near").distinct()
    left = words.select("own", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = words.select(F.col("own").alias("near"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    # Within a reduced word, each two words meet twice.
    met = pairs.join(left, "own").join(right, "near").where("own != near or a < b")
    links = written(met.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n"), "spelling-links")
    return links.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")).union(
        links.select("b", "a", "a_n"))


def group_spellings(vocabulary: DataFrame) -> DataFrame:
    """Each word of ``vocabulary`` (word, n; words distinct) with its usual form and the root of its group.

    Returns word, n, n_near (words one edit away), form and form_n (the most frequent
    of them, ties to the smallest word, if at least ``FORM_FACTOR`` times as frequent;
    else NULL) and root (from the word, forms followed to the last).  An empty
    vocabulary gives no rows.
    """
    vocabulary = written(vocabulary.select("word", "n"), "vocabulary")
    size, largest = vocabulary.agg(F.count("*"), F.max("n")).first()
    best = spelling_links(vocabulary, symbols_for(size)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    usual = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    forms = written(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by FORM_FACTOR with each step, which bounds the steps; each pass doubles those taken.
    steps, taken = math.log(max(largest or 1, 1), FORM_FACTOR), 1
    while taken < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
        taken *= 2
    return forms.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
