"""Packing token sequences of fixed length with bounded-space online best fit.

Each partition keeps a fixed number of open windows.  A document's tokens are
cut into full windows and a rest; the rest goes into the open window that it
fills best.  If it fits nowhere, the fullest window is topped up with the head
of the rest, emitted, and the tail of the rest is placed anew.  At the end the
windows still open are merged into full ones, and the last tokens are cut into
windows whose lengths are powers of two.  No window is padded, memory does not
grow with the partition, and no data is shuffled.
"""

from __future__ import annotations

import os
import re
import string
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattcast.llm.corpus import built_once, only

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose tokens a Python worker remembers (about 250 bytes each).
REMEMBERED_WORDS = 700_000

_ID_BYTES = 4
#: One token of its own after a letter; an apostrophe may start a contraction instead.
_MARKS = string.punctuation.replace("'", "")
#: Texts that may hold special tokens, or characters that Python counts as white space and the tokenizer doesn't.
_UNUSUAL = re.compile("<\\||[\x1c-\x1f]")


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    The tokenizer treats each word by itself, so the ids of a text are those of
    its words in order, and each word is tokenized once while it is remembered.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Tokenize words of letters only in one call; each ends with the next word-final token."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # a letter that is more than one character in lower case
            self.known.update((w, self.plain(w)) for w in words)
            return
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * _ID_BYTES).tolist()):
            self.known[word] = data[start:end]
            start = end

    def learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.remembered:
            self.known.clear()
        stems: dict[str, list[str]] = {}
        for word in words:
            stem = word.rstrip(_MARKS)
            if stem.isalpha():
                stems.setdefault(stem, []).append(word[len(stem):])
            else:
                self.known[word] = self.plain(word)
        new = [stem for stem in stems if stem not in self.known]
        for i in range(0, len(new), 5_000):
            self._learn_letters(new[i:i + 5_000])
        for stem, tails in stems.items():
            for tail in tails:
                if tail:
                    if tail not in self.known:
                        self.known[tail] = self.plain(tail)
                    self.known[stem + tail] = self.known[stem] + self.known[tail]

    def encode(self, text: str) -> bytes:
        if _UNUSUAL.search(text):
            return self.plain(text)
        words = text.split()
        try:
            return b"".join([self.known[w] for w in words])
        except KeyError:
            self.learn({w for w in words if w not in self.known})
            # What was remembered may have been given up to make room.
            if missing := {w for w in words if w not in self.known}:
                self.learn(missing)
            known = self.known
            return b"".join([known[w] if w in known else self.plain(w) for w in words])


class WindowPacker:
    """Places pieces (key, start, ids) into windows; yields (piece, window, offset) as windows close."""

    def __init__(self, size: int, n_open: int, first_window: int = 0):
        self.size, self.n_open, self.next_window = size, n_open, first_window
        self.open: list[tuple[int, list]] = []  # tokens held, pieces

    def _close(self, pieces: list) -> Iterator[tuple]:
        offset, window = 0, self.next_window
        self.next_window += 1
        for key, start, ids in pieces:
            yield key, start, ids, window, offset
            offset += len(ids) // _ID_BYTES

    def add(self, key, ids: bytes) -> Iterator[tuple]:
        """Place one document's ids."""
        start, n, width = 0, len(ids) // _ID_BYTES, self.size * _ID_BYTES
        while n - start >= self.size:
            yield from self._close([(key, start, ids[start * _ID_BYTES:start * _ID_BYTES + width])])
            start += self.size
        while start < n:
            rest = n - start
            fits = [(held, i) for i, (held, _) in enumerate(self.open) if held + rest <= self.size]
            if fits:
                held, i = max(fits)
            elif len(self.open) < self.n_open:
                held, i = 0, len(self.open)
                self.open.append((0, []))
            else:
                held, i = max((held, i) for i, (held, _) in enumerate(self.open))
            take = min(rest, self.size - held)
            pieces = self.open[i][1]
            pieces.append((key, start, ids[start * _ID_BYTES:(start + take) * _ID_BYTES]))
            start += take
            if held + take == self.size:
                self.open.pop(i)
                yield from self._close(pieces)
            else:
                self.open[i] = (held + take, pieces)

    def finish(self) -> Iterator[tuple]:
        """Merge the open windows, fullest first; the last tokens go to windows of powers of two."""
        left = [p for _, pieces in sorted(self.open, key=lambda w: -w[0]) for p in pieces]
        total = sum(len(ids) for _, _, ids in left) // _ID_BYTES
        self.open, window, room = [], [], 0
        for key, start, ids in left:
            while ids:
                if not room:
                    room = self.size if total >= self.size else 1 << (total.bit_length() - 1)
                    total -= room
                take = ids[:room * _ID_BYTES]
                window.append((key, start, take))
                n = len(take) // _ID_BYTES
                start, ids, room = start + n, ids[len(take):], room - n
                if not room:
                    yield from self._close(window)
                    window = []


def _batches(rows: Iterable[tuple], kind: pa.DataType, size: int = 8_000) -> Iterator[pa.RecordBatch]:
    names = ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    kinds = (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], list(names))

    for (key, n), start, ids, window, offset in rows:
        held.append((key, start, len(ids) // _ID_BYTES, ids, n, window, offset))
        if len(held) == size:
            yield batch()
            held.clear()
    if held:
        yield batch()


def pack_documents(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``sequence_tokens``.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens`` (with the end token), ``sequence_id`` and ``offset`` in that
    sequence.  A NULL or empty text is its end token alone.  A sequence is full
    or, for the last few of a partition, a power of two long.

    ``tokenizer_file`` defaults to the word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names on the executors.
    """
    key = uuid.uuid4().hex
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        encoder = built_once(key, lambda: WordEncoder(path))
        packer = WindowPacker(sequence_tokens, open_windows, TaskContext.get().partitionId() << 33)
        kind: list[pa.DataType] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kind.append(batch.schema.field("id").type)
                for doc, text in zip(batch.column("id"), batch.column("text")):
                    ids = encoder.encode(text.as_py() or "") + end
                    yield from packer.add((doc.as_py(), len(ids) // _ID_BYTES), ids)
            yield from packer.finish()

        first = next(found := rows(), None)
        if first is not None:
            yield from _batches((r for part in ((first,), found) for r in part), kind[0])

    schema = (f"id {dict(documents.dtypes)[id_column]}, start bigint, length bigint, ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")
    return only(documents, id=id_column, text=text_column).mapInArrow(pack, schema).withColumnRenamed("id", id_column)


def packing_report(documents: DataFrame) -> DataFrame:
    """Where each piece of each document went, with a checksum of its token ids."""
    return pack_documents(documents).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
