"""Benchmark decontamination: find test questions and answers inside documents.

All windows of ``window`` consecutive words of the benchmark items (a shorter
item is one window) go into one Aho-Corasick automaton over normalised text:
ASCII letters in lower case, words separated by one space.  Each document is
normalised and scanned once; every occurrence is reported as a run of words
together with its character offsets in the original text.

The automaton is held by each Python worker, so its size is bounded: the items
are divided into blocks of at most ``block_bytes`` text, and documents pass
through one automaton per block, one after the other, without a shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.corpus import built_once, chunks, only, unused_name, utf8

WINDOW_WORDS = 13
#: Benchmark text in one automaton.  Each word lies in up to 13 windows, so an
#: automaton has up to 13 nodes for each byte (about 50 bytes of memory each).
BLOCK_BYTES = 250_000
#: A document counts as contaminated if one word in so many lies inside an occurrence.
LEAST_HIT_OF = 20

_SPANS = "array<struct<item_id:bigint,first_word:bigint,last_word:bigint,start:bigint,end:bigint>>"
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _normal_bytes() -> bytes:
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for first, last in ((b"0", b"9"), (b"a", b"z")):
        table[first[0]:last[0] + 1] = bytes(range(first[0], last[0] + 1))
    table[ord("A"):ord("Z") + 1] = bytes(range(ord("a"), ord("z") + 1))
    return bytes(table)


_NORMAL = _normal_bytes()


def normal_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text``: runs of ASCII letters (in lower case), digits and non-ASCII characters."""
    return text.translate(_NORMAL).split()


def _joined(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[int, bytes]], window: int) -> ahocorasick.Automaton | None:
    """Automaton over the windows of ``items``; a match yields (words in the window, item ids)."""
    owners: dict[str, tuple[int, set[int]]] = {}
    for item_id, text in items:
        words = normal_words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            owners.setdefault(_joined(words[i:i + n]), (n, set()))[1].add(item_id)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for key, (n, ids) in owners.items():
        automaton.add_word(key, (n, tuple(sorted(ids))))
    automaton.make_automaton()
    return automaton


def _item_runs(automaton, words: list[bytes]) -> list[tuple[int, int, int]]:
    """(item id, first word, last word) of the maximal runs covered by an item's windows."""
    joined = _joined(words)
    found = list(automaton.iter(joined))
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in found]) - 1
    runs: dict[int, list[list[int]]] = {}
    for last, (_, (n, ids)) in sorted(zip(ends.tolist(), found), key=lambda x: x[0] - x[1][1][0]):
        first = last - n + 1
        for item_id in ids:
            own = runs.setdefault(item_id, [])
            if own and first <= own[-1][1] + 1:
                own[-1][1] = max(own[-1][1], last)
            else:
                own.append([first, last])
    return [(item_id, a, b) for item_id in sorted(runs) for a, b in runs[item_id]]


def _spans(text: bytes, runs: list[tuple[int, int, int]]) -> list[dict]:
    """Runs of words with their character offsets in the original text."""
    at = [m.span() for m in _WORD.finditer(text)]
    is_char = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    before = np.concatenate(([0], np.cumsum(is_char)))
    return [
        {"item_id": i, "first_word": a, "last_word": b,
         "start": int(before[at[a][0]]), "end": int(before[at[b][1]])}
        for i, a, b in runs
    ]


def _scanner(items, window: int, keep_text: bool):
    key = uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = built_once(key, lambda: build_automaton(items.value, window))
        for batch in batches:
            counts, spans = [], []
            for text, known in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                words = normal_words(text)
                runs = _item_runs(automaton, words) if automaton and words else []
                counts.append(len(words))
                spans.append((known.as_py() if len(known) else []) + (_spans(text, runs) if runs else []))
            columns = {"id": batch.column("id"), "n_words": pa.array(counts, pa.int64()),
                       "spans": pa.array(spans, batch.schema.field("spans").type)}
            if keep_text:
                columns["text"] = batch.column("text")
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Occurrences of benchmark items in each document.

    Returns one row per row of ``documents``: the id column, ``n_words`` and
    ``spans``, an array with the item id, first and last word (from 0) and the
    character offsets of each maximal run of words covered by windows of one
    item.  NULL and empty texts have no words and no spans; items without words
    or without an id match nothing; repeated items count once.
    """
    spark = documents.sparkSession
    items = only(benchmark, item_id=item_column, text=item_text_column).where("item_id is not null")
    rows = ((r.item_id, bytes(r.text)) for r in items.select("item_id", utf8("text").alias("text")).distinct().toLocalIterator())
    blocks = [spark.sparkContext.broadcast(x) for x in chunks(rows, lambda r: len(r[1]), block_bytes)]
    blocks = blocks or [spark.sparkContext.broadcast([])]
    kind = dict(documents.dtypes)[id_column]
    found = only(documents, id=id_column, text=text_column).select(
        "id", utf8("text").alias("text"), F.array().cast(_SPANS).alias("spans"))
    for i, block in enumerate(blocks):
        last = i == len(blocks) - 1
        schema = f"id {kind}, n_words bigint, spans {_SPANS}" + ("" if last else ", text binary")
        found = found.mapInArrow(_scanner(block, window, not last), schema)
    return found.withColumnRenamed("id", id_column)


def words_inside(spans: str) -> Column:
    """Number of distinct words inside any of the ``spans``."""
    runs = F.transform(spans, lambda s: F.sequence(s["first_word"], s["last_word"]))
    return F.size(F.array_distinct(F.flatten(runs))).cast("bigint")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found and the verdict."""
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item_id"].cast("string"))))
    return (
        find_benchmark_passages(documents, benchmark)
        .select("doc_id", "n_words", words_inside("spans").alias("n_hit"), items.alias("items"), "spans")
        .select(
            "doc_id", "n_words", "n_hit",
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        )
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (n_hit > 0) & (n_hit * LEAST_HIT_OF >= n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text") -> DataFrame:
    """``documents`` without those that are contaminated; all rows with the same text are judged alike."""
    key = unused_name(documents, "text_hash")
    hashed = documents.withColumn(key, F.xxhash64(text_column))
    found = find_benchmark_passages(hashed, benchmark, id_column=key, text_column=text_column)
    contaminated = found.where(is_contaminated(words_inside("spans"), F.col("n_words"))).select(key).distinct()
    return hashed.join(contaminated, key, "left_anti").select(*[hashed[f"`{c}`"] for c in documents.columns])
