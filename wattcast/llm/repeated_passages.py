"""Exact removal of byte passages that already stand in an earlier document.

Every window of ``window`` bytes has an anchor: the smallest hash among the
short strings inside it.  Equal windows have equal anchors, so only text around
anchors that several documents share has to be compared:

1. the documents' anchors are matched in packed batches;
2. the text around shared anchors goes to the task that owns the anchor;
3. that task builds the Burrows-Wheeler transform of its passages and derives
   their common prefixes by increasing length, stopping at ``window``: what is
   not separated by then starts with the same ``window`` bytes.

A batch of documents sends each passage once, however many of them hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.components import written
from wattcast.llm.corpus import only, utf8
from wattcast.llm.wordhash import mixed, powers, text_groups

WINDOW_BYTES = 50
#: Long enough that most strings shared by chance are shorter.
ANCHOR_BYTES = 24
#: Text whose anchors are matched in one task (about one anchor in 14 bytes, 6 bytes each).
PART_BYTES = 50_000_000
#: Passages compared at once; their suffixes are sorted fastest where they fit a processor's cache.
TILE_BYTES = 500_000
#: Text from which passages are cut at once.
CUT_BYTES = 16_000_000
_LONGEST_RUN = 512
_GROUP_BYTES = 1 << 18
_BYTE_VALUES = np.random.default_rng(22).integers(1, 1 << 64, 256, np.uint64)
_SPAN = "array<struct<start:bigint,end:bigint>>"


def anchored_runs(offsets: np.ndarray, data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of successive windows with one anchor: (text number, first window, windows, anchor)."""
    n = len(data) - window + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    size = min(ANCHOR_BYTES, window)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    least = mixed((sums[size:] - sums[:-size]) * down[:len(sums) - size])
    reach, wanted = 1, window - size + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.zeros(n + 1, np.int8)
    long = np.diff(offsets) >= window
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - window + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[offsets[:-1][long]] = True
    starts = np.flatnonzero(new)
    texts = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], n), offsets[texts + 1] - window + 1)
    if np.any(ends - starts > _LONGEST_RUN):
        pieces = -(-(ends - starts) // _LONGEST_RUN)
        which = np.repeat(np.arange(len(starts)), pieces)
        within = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, ends, texts = starts[which] + within * _LONGEST_RUN, ends[which], texts[which]
        ends = np.minimum(ends, starts + _LONGEST_RUN)
    return texts, starts, ends - starts, least[starts]


def _places(anchors: np.ndarray, parts: int) -> np.ndarray:
    """Part and 32-bit remainder of each anchor, in one number."""
    return ((anchors >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (anchors & np.uint64(0xFFFFFFFF))


def _packed(source, part, places, rows, ids, numbers) -> tuple:
    """One output row: places by document, and each document's id, text number and count."""
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return (source, part, places.astype("<u8" if part < 0 else "<u4").tobytes(), ids[rows[first]].tobytes(), numbers[rows[first]].tobytes(),
            np.diff(np.append(first, len(rows))).astype("<u4").tobytes())


_PACKED = "source bigint, part bigint, places binary, ids binary, numbers binary, counts binary"


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names)


def _list_anchors(window: int, parts: int):
    """Anchors of each batch by part; in part -1, those that several documents of the batch share."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers = (batch.column(c).to_numpy() for c in ("id", "number"))
            found = [np.zeros((2, 0), np.uint64)]
            for first, offsets, data in text_groups(batch.column("text"), _GROUP_BYTES):
                texts, _, _, anchor = anchored_runs(offsets, data, window)
                found.append(np.stack([_places(anchor, parts), (texts + first).astype(np.uint64)]))
            places, rows = np.concatenate(found, axis=1)
            order = np.lexsort((rows, places))
            places, rows = places[order], rows[order].astype(np.int64)
            once = np.append(True, (places[1:] != places[:-1]) | (rows[1:] != rows[:-1]))[:len(places)]
            places, rows = places[once], rows[once]
            holder = np.append(True, places[1:] != places[:-1])[:len(places)]
            shared = ~holder
            shared[:-1] |= ~holder[1:]
            # Names the batch; if two had the same name, they would only be unpacked together.
            source, out = int(numbers[0]) if len(numbers) else 0, []
            if shared.any():
                by_row = np.argsort(rows[shared], kind="stable")
                out.append(_packed(source, -1, places[shared][by_row], rows[shared][by_row], ids, numbers))
            places, rows = places[holder], rows[holder]
            part = (places >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part)) + 1
            for own, whose in zip(np.split(places, cuts), np.split(rows, cuts)):
                if len(own):
                    by_row = np.argsort(whose, kind="stable")
                    out.append(_packed(source, int(own[0] >> np.uint64(32)), own[by_row] & np.uint64(0xFFFFFFFF), whose[by_row], ids, numbers))
            yield _table(out, ["source", "part", "places", "ids", "numbers", "counts"], [*[pa.int64()] * 2, *[pa.binary()] * 4])

    return anchors


def _unpacked(batches: Iterable[pa.RecordBatch], kind: str) -> tuple[np.ndarray, ...]:
    """Places, ids, numbers and counts of all rows in a row."""
    table = pa.Table.from_batches(batches)
    columns = [np.frombuffer(b"".join(table.column(c).to_pylist()), k)
               for c, k in (("places", kind), ("ids", np.int64), ("numbers", np.int64), ("counts", "<u4"))]
    return columns[0].astype(np.uint64), columns[1], columns[2], columns[3].astype(np.int64)


def _shared_across(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A part's places that several documents share, one row for each source that has any."""
    batches = list(batches)
    places, ids, numbers, counts = _unpacked(batches, "<u4")
    _, which, times = np.unique(places, return_inverse=True, return_counts=True)
    shared = times[which] > 1
    places = places | np.uint64(key[0].as_py() << 32)
    documents, place, out = 0, 0, []
    for batch in batches:
        for source, packed in zip(batch.column("source").to_pylist(), batch.column("counts").to_pylist()):
            rows = np.repeat(np.arange(documents, documents + len(packed) // 4), np.frombuffer(packed, "<u4"))
            own = slice(place, place + len(rows))
            if shared[own].any():
                out.append(_packed(source, -1, places[own][shared[own]], rows[shared[own]], ids, numbers))
            documents, place = documents + len(packed) // 4, place + len(rows)
    yield _table(out, ["source", "part", "places", "ids", "numbers", "counts"], [*[pa.int64()] * 2, *[pa.binary()] * 4])


_SHARED = "id bigint, number bigint, places binary"


def _by_document(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All shared places of each document of a source."""
    places, ids, numbers, counts = _unpacked(batches, "<u8")
    ids, numbers = np.repeat(ids, counts), np.repeat(numbers, counts)
    order = np.lexsort((numbers, ids))
    places, ids, numbers = places[order], ids[order], numbers[order]
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (numbers[1:] != numbers[:-1])))
    rows = [(i, n, p.tobytes()) for i, n, p in zip(ids[first].tolist(), numbers[first].tolist(), np.split(places, first[1:]))]
    yield _table(rows, ["id", "number", "places"], [pa.int64(), pa.int64(), pa.binary()])


_PASSAGES = "tile bigint, id bigint, number bigint, start bigint, end bigint, passage binary"


def united(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Maximal runs covered by overlapping or touching spans."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def _passage_rows(passages: dict[bytes, list[tuple]]) -> Iterator[tuple]:
    """Each passage once, for its earliest holder; for later holders, the bytes to remove (without a tile)."""
    later: dict[tuple, list] = {}
    for passage, held in passages.items():
        earliest = min(held)[0]
        for i, n, start, place in held:
            if i == earliest:
                yield place, i, n, start, start + len(passage), passage
            else:
                later.setdefault((i, n), []).append((start, start + len(passage)))
    for document, spans in later.items():
        for start, end in united(spans):
            yield None, *document, start, end, None


def _cut_passages(window: int, parts: int):
    """Text around shared anchors, each passage once for up to ``CUT_BYTES`` of text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(first, len(offsets) - 1) for b in batches for first, offsets, _ in text_groups(b.column("text"), CUT_BYTES)):
            ids, numbers = (batch.column(c).to_pylist() for c in ("id", "number"))
            passages: dict[bytes, list[tuple]] = {}
            for first, offsets, data in text_groups(batch.column("text"), _GROUP_BYTES):
                texts, starts, lengths, anchors = anchored_runs(offsets, data, window)
                places = _places(anchors, parts)
                bounds = np.searchsorted(texts, np.arange(len(offsets)))
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    shared = np.frombuffer(batch.column("places")[first + i].as_py(), np.uint64)
                    for r in (a + np.flatnonzero(np.isin(places[a:b], shared))).tolist():
                        start, end = int(starts[r]), int(starts[r] + lengths[r] + window - 1)
                        passages.setdefault(data[start:end].tobytes(), []).append(
                            (ids[first + i], numbers[first + i], start - int(offsets[i]), int(places[r])))
            rows = _passage_rows(passages)
            while some := list(islice(rows, 20_000)):
                yield _table(some, ["tile", "id", "number", "start", "end", "passage"], [*[pa.int64()] * 5, pa.binary()])

    return cut


def suffix_order(symbols: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes in the order of at least their first ``length`` symbols, by doubling the sorted length.

    Symbols are below 512, and the text ends with a unique smallest one.  Suffixes
    that agree in more symbols may stand in any order.
    """
    key, known = np.zeros(len(symbols), np.int64), 7  # as many symbols of 9 bits as fit a key
    for k in range(known):
        key <<= 9
        key[:max(0, len(key) - k)] |= symbols[k:]
    while True:
        order = np.argsort(key)
        ranked = key[order]
        new = np.append(False, ranked[1:] != ranked[:-1])
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(new)
        if known >= length or rank[order[-1]] == len(key) - 1:
            return order
        key = (rank << 32) | np.append(rank[known:] + 1, np.zeros(min(known, len(key)), np.int64))[:len(key)]
        known *= 2


def separated_rows(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Rows of the suffix order whose common prefix with the row before is shorter than ``length``.

    Works on the Burrows-Wheeler transform: sorting it stably leads from each row
    to the row of the suffix one symbol shorter.  Prepending a symbol to all
    strings of one length splits the rows whose shorter suffixes were split
    before, so common prefixes come out by increasing value, and rows still
    together after ``length`` steps need no further look.  The order must cover
    more than ``length`` symbols.
    """
    transform = symbols[order - 1]
    shorter = np.argsort(transform, kind="stable")
    first = symbols[order]
    split = np.append(True, first[1:] != first[:-1])
    together = np.flatnonzero(~split)
    own, above = shorter[together], shorter[together - 1]
    for _ in range(length - 1):
        if not len(together):
            break
        interval = np.cumsum(split, dtype=np.int32)
        apart = interval[own] != interval[above]
        split[together[apart]] = True
        together, own, above = together[~apart], own[~apart], above[~apart]
    return split


def earliest_holders(passages: list[bytes], ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of all passages in a row, the smallest id among those that contain it; first and last window of each passage."""
    lengths = np.array([len(p) for p in passages])
    ends = np.cumsum(lengths + 1)
    symbols = np.frombuffer(b"\0".join(passages) + b"\0\0", np.uint8).astype(np.int16) + 2
    symbols[ends - 1], symbols[-1] = 1, 0
    order = suffix_order(symbols, window + 1)
    split = separated_rows(symbols, order, window)
    holder = np.append(np.repeat(ids, lengths + 1), np.iinfo(np.int64).max)
    starts = np.flatnonzero(split)
    least = np.empty(len(symbols), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(holder[order], starts), np.diff(np.append(starts, len(order))))
    return least, ends - lengths - 1, ends - window


def _runs(hit: np.ndarray) -> np.ndarray:
    """(start, end) of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).reshape(-1, 2)


def _compare_passages(window: int):
    def compare(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("passage", "id", "number", "start")))]
        earliest: dict[bytes, int] = {}
        for passage, i, _, _ in rows:
            earliest[passage] = min(i, earliest.get(passage, i))
        passages = {passage: k for k, passage in enumerate(earliest)}
        holders, first, last = earliest_holders(list(passages), np.array(list(earliest.values()), np.int64), window)
        windows = np.column_stack([first, last]).ravel()
        least, most = (f.reduceat(holders, windows)[::2].tolist() for f in (np.minimum, np.maximum))
        found: dict[tuple, list] = {}
        for passage, i, n, start in rows:
            k = passages[passage]
            if most[k] < i:
                found.setdefault((i, n), []).append((start, start + len(passage)))
            elif least[k] < i:
                for a, b in _runs(holders[first[k]:last[k]] < i).tolist():
                    found.setdefault((i, n), []).append((start + a, start + b + window - 1))
        yield _table([(*document, a, b) for document, spans in found.items() for a, b in united(spans)], ["id", "number", "start", "end"], [pa.int64()] * 4)

    return compare


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, spans = text.as_py(), spans.as_py() or ()
            union = united((s["start"], s["end"]) for s in spans)
            at = 0
            pieces = []
            for start, end in union:
                pieces.append(text[at:start])
                at = end
            kept.append(b"".join([*pieces, text[at:]]))
            removed.append([{"start": a, "end": b} for a, b in union])
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "number": batch.column("number"), "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(removed, batch.schema.field("spans").type)})


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return only(documents, id=id_column, text=text_column).select(
        F.col("id").cast("bigint").alias("id"), F.xxhash64("text").alias("number"), utf8("text").alias("text"))


def _repeated_spans(texts: DataFrame, window: int, part_bytes: int) -> DataFrame:
    """(id, number, spans) of the texts that lose something; spans may overlap."""
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // part_bytes + 1
    long = texts.where("id is not null").where(F.length("text") >= window)
    # Later copies of a whole text lose all of it; only its first holder needs a closer look.
    digest = ("number", F.length("text").alias("size"), F.hash("text").alias("check"))
    copied = written(
        long.select("id", *digest).groupBy("number", "size", "check").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").drop("last"), "copied-texts")
    copies = long.select("id", *digest).join(copied, ["number", "size", "check"]).where("id > first").select(
        "id", "number", F.lit(0).cast("bigint").alias("start"), F.col("size").cast("bigint").alias("end"))
    long = long.join(copied.withColumnRenamed("number", "same"), (F.col("number") == F.col("same")) & (F.length("text") == F.col("size"))
                     & (F.hash("text") == F.col("check")) & (F.col("id") > F.col("first")), "left_anti")
    anchors = written(long.mapInArrow(_list_anchors(window, parts), _PACKED), "anchors")
    # Written first, so that Spark knows its size and need not move the texts for a short list.
    shared = written(
        anchors.where("part < 0").union(anchors.where("part >= 0").groupBy("part").applyInArrow(_shared_across, _PACKED))
        .groupBy("source").applyInArrow(_by_document, _SHARED), "shared-anchors")
    passages = written(long.join(shared, ["id", "number"]).mapInArrow(_cut_passages(window, parts), _PASSAGES), "passages")
    size = passages.where("tile is not null").agg(F.sum(F.length("passage"))).first()[0] or 0
    tile = F.pmod(F.xxhash64("tile"), F.lit(size // TILE_BYTES + 1)).alias("tile")
    later = passages.where("tile is null").select("id", "number", "start", "end")
    compared = passages.where("tile is not null").withColumn("tile", tile).groupBy("tile").applyInArrow(
        _compare_passages(window), "id bigint, number bigint, start bigint, end bigint")
    return compared.union(later).union(copies).distinct().groupBy("id", "number").agg(
        F.collect_list(F.struct("start", "end")).cast(_SPAN).alias("spans"))


def _text_without(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts (as bytes) without their spans and without pieces of characters; None stays None."""
    def cut(data: bytes, spans: list[list[int]]) -> str:
        edges = [0, *(edge for span in spans for edge in span), len(data)]
        return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "ignore")

    return pd.Series([None if t is None else cut(t, united(zip(a.tolist(), b.tolist()))) for t, a, b in zip(text, starts, ends)], dtype="object")


def _without_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    return texts.join(spans, ["id", "number"], "left").select("id", "number", "text", "spans").mapInArrow(
        _cut_out, f"id bigint, number bigint, kept binary, removed {_SPAN}")


def remove_repeated_passages(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """What is left of each document without the bytes covered by ``window`` bytes that also start in one of smaller id.

    Returns one row per row of ``documents``: the id column (a whole number),
    ``number`` (a hash of the text), ``kept`` (the remaining UTF-8 bytes) and
    ``removed`` (start and end of the maximal removed runs).  Repeats are judged on
    the texts as given, not on what is left.  NULL texts are empty; a row without
    an id loses nothing and takes nothing from others; rows with the same id don't
    take from each other.
    """
    texts = _texts(documents, id_column, text_column)
    return _without_spans(texts, written(_repeated_spans(texts, window, part_bytes), "spans")).withColumnRenamed("id", id_column)


def without_repeated_passages(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_BYTES,
) -> DataFrame:
    """``documents`` with repeated passages cut out of the text; those left without words go.

    Pieces of characters at the edges of a cut go as well.
    """
    spans = written(_repeated_spans(_texts(documents, id_column, text_column), window, PART_BYTES), "spans").select(
        F.col("id").alias("cut_id"), F.col("number").alias("cut_number"),
        F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    left = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"))
    text, number = F.col(f"row.`{text_column}`"), F.col(f"row.`{id_column}`").cast("bigint")
    joined = left.join(spans, (number == F.col("cut_id")) & (F.xxhash64(text) == F.col("cut_number")), "left")
    # Only texts that lose something go through Python.
    cut = F.pandas_udf(_text_without, "string")(F.when(F.col("cut_id").isNotNull(), utf8(text)), "starts", "ends")
    return joined.select("row", cut.alias("cut_text")).where("cut_text is null or cut_text rlike '[^\\\\s]'").select(*[
        (F.coalesce("cut_text", text) if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
