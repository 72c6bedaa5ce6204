"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

1. Every document becomes the set of its shingles' hashes, ordered from rare to
   frequent.  Two sets of the wanted similarity share one of the first few, so
   documents tied by a shared first shingle are candidates of each other.
2. Candidates are divided into tiles by size band.  Inside a tile, documents are
   compared by hashed bitmap signatures: the bits missing on the other side bound
   the overlap from above, and only pairs that pass are intersected exactly as
   sorted arrays.  Documents already linked are not compared again.
3. The links form groups, named by the smallest document id.

Equal sets count as one node, and a batch of documents sends each shared shingle
once, so copies are neither compared nor shuffled pair by pair.  A candidate
group that exceeds a tile is first linked tile by tile; after that, the documents
outside its main group meet all others of similar size as parity bitmaps, and
only pairs that pass are compared as sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.components import connected_components, written
from wattcast.llm.corpus import only, unused_name, utf8, with_candidates
from wattcast.llm.wordhash import mixed, shingle_hashes, text_groups

SIMILARITY_PERCENT = 80
#: Hash slots whose counts order shingles from rare to frequent (a matter of speed only).
SLOT_BITS = 24
_SLOT_RANGES = 256
#: Levels of frequency for each doubling.
_FINENESS = 3
#: Text whose first shingles are matched together.
PART_BYTES = 32_000_000
#: Bytes that stand for a first shingle in its part, enough that few documents meet by chance, however many there are.
_PLACE_BYTES = 5
#: Shingles in one tile (8 bytes each).
TILE_SHINGLES = 2_000_000
#: Documents whose sets a Python worker holds before passing them on.
_ROWS_AT_ONCE = 500
_SIGNATURE_FILL = 2
_MAX_SIGNATURE_WORDS = 512
#: A tile of bitmaps holds so many times the shingles of a tile of sets.
_BITMAP_TILES = 8
_MARKED = ("cluster", "band", "node", "id", "n", "label", "outside")


def _document_shingles(column: pa.Array) -> Iterator[np.ndarray]:
    for _, offsets, data in text_groups(column):
        yield from shingle_hashes(offsets, data)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, held, n = np.zeros(1 << SLOT_BITS, np.uint8), [], 0

    def add() -> None:
        slots, times = np.unique(np.concatenate(held), return_counts=True)
        total[slots] = np.minimum(total[slots] + times, 255)
        held.clear()

    for batch in batches:
        for hashes in _document_shingles(batch.column(0)):
            held.append(_slots(hashes))
            n += len(hashes)
            if n > 1 << 20:
                add()
                n = 0
    if held:
        add()
    # Most counts of one task are small, so they take few bits each; larger ones are all frequent.
    counts = np.split(total, _SLOT_RANGES)
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(range(_SLOT_RANGES), pa.int32()),
        "counts": pa.array([zstandard.compress(x.tobytes(), 1) for x in counts], pa.binary())})


def _add_counts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 << SLOT_BITS) // _SLOT_RANGES, np.uint64)
    for batch in batches:
        for counts in batch.column("counts"):
            total += np.frombuffer(zstandard.decompress(counts.as_py()), np.uint8)
    levels = np.ceil(_FINENESS * np.log2(total + 1.0)).astype(np.uint8)
    yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([levels.tobytes()], pa.binary())})


def shingle_levels(documents: DataFrame) -> np.ndarray:
    """How frequent the shingles of each hash slot are, on a logarithmic scale (16 MB for any input)."""
    parts = (
        documents.select("text").mapInArrow(_count_slots, "part int, counts binary")
        .groupBy("part").applyInArrow(_add_counts, "part int, levels binary").collect()
    )
    levels = np.zeros((_SLOT_RANGES, (1 << SLOT_BITS) // _SLOT_RANGES), np.uint8)
    for row in parts:
        levels[row.part] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def ordered_set(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Distinct shingles from rare to frequent, as sorted unsigned integers."""
    level = np.minimum(levels[_slots(hashes)], 63).astype(np.uint64)
    return np.unique((level << np.uint64(58)) | (hashes >> np.uint64(6)))


def _set_number(shingles: np.ndarray) -> int:
    """A 64-bit number of the whole set; equal sets have equal numbers."""
    total = np.sum(mixed(shingles), keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(total).view(np.int64)[0])


def _first_shingles(n: int, percent: int) -> int:
    """So many of the first shingles of a set of ``n``: a similar set shares one of them."""
    return n - -(-n * percent // 100) + 1


def _bands(n: int, percent: int) -> tuple[int, int]:
    """The size band of a set of ``n`` and the next one; similar sets have a band in common."""
    band = math.floor(math.log(n) / math.log(100 / percent))
    return band, band + 1


def packed_places(places: np.ndarray) -> bytes:
    """The low bytes of 64-bit numbers."""
    return places.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PLACE_BYTES].tobytes()


def unpacked_places(packed: bytes) -> np.ndarray:
    low = np.frombuffer(packed, np.uint8).reshape(-1, _PLACE_BYTES)
    places = np.zeros((len(low), 8), np.uint8)
    places[:, :_PLACE_BYTES] = low
    return places.view("<u8").ravel()


_DESCRIBED = "n bigint, node bigint, part bigint, shingles binary, nodes binary, counts binary"


def _described(levels, percent: int, parts: int):
    """Per document, the size and number of its set.  Per part of the shingles and batch of
    documents, the first shingles of sets, each with the first set of the batch that holds
    it.  Sets that share one within the batch come as pairs of nodes, in part -1.

    A first shingle stands for itself in one size band, so that sets of other sizes
    don't meet by it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, firsts = [], [], [np.zeros(0, np.uint64)]
            for hashes in _document_shingles(batch.column("text")):
                shingles = ordered_set(hashes, levels.value)
                sizes.append(len(shingles))
                nodes.append(_set_number(shingles) if len(shingles) else None)
                first = shingles[:_first_shingles(len(shingles), percent)] if len(shingles) else shingles
                firsts.append(np.concatenate([mixed(first + np.uint64(band)) for band in _bands(len(shingles), percent)]) if len(first) else first)
            numbers = np.array([x or 0 for x in nodes], np.int64)
            rows = np.repeat(np.arange(len(numbers)), [len(x) for x in firsts[1:]])
            shingles, first, which = np.unique(np.concatenate(firsts), return_index=True, return_inverse=True)
            pairs = np.stack([numbers[rows], numbers[rows[first][which]]])
            pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
            # A part number and a remainder stand for each shingle; a chance meeting only costs a comparison.
            places, holders = mixed(shingles), rows[first]
            part = ((places >> np.uint64(8 * _PLACE_BYTES)) % np.uint64(parts)).astype(np.int64)
            packed = [(-1, b"", pairs.tobytes(), b"")]
            order = np.lexsort((holders, part))
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(own):
                    new = np.flatnonzero(np.append(True, np.diff(holders[own]) != 0))
                    packed.append((int(part[own[0]]), packed_places(places[own]),
                                   numbers[holders[own[new]]].tobytes(), np.diff(np.append(new, len(own))).astype("<u4").tobytes()))
            none, filler = [None] * len(numbers), [None] * len(packed)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            columns = [sizes + filler, nodes + filler, *(none + list(c) for c in zip(*packed))]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([batch.column(c), pa.nulls(len(packed), batch.column(c).type)]) for c in ("id", "text_hash")]
                + [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["id", "text_hash", "n", "node", "part", "shingles", "nodes", "counts"])

    return describe


def _links_of(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for nodes in batch.column("nodes"):
            yield _links_of(*np.frombuffer(nodes.as_py(), np.int64).reshape(2, -1))


def _links_across(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets of different batches that share a first shingle of this part to the first of them."""
    table = pa.Table.from_batches(batches)
    shingles, nodes, counts = (b"".join(table.column(c).to_pylist()) for c in ("shingles", "nodes", "counts"))
    shingles, nodes = unpacked_places(shingles), np.repeat(np.frombuffer(nodes, np.int64), np.frombuffer(counts, "<u4"))
    _, first, which = np.unique(shingles, return_index=True, return_inverse=True)
    holder = nodes[first][which]
    yield _links_of(*np.unique(np.stack([nodes, holder])[:, nodes != holder], axis=1))


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One bitmap per set, wide enough that the largest fills half of it at most (within a bound)."""
    largest = max(map(len, sets))
    words = min(_MAX_SIGNATURE_WORDS, 1 << max(2, math.ceil(math.log2(_SIGNATURE_FILL * largest / 64 + 1))))
    marks = np.empty((len(sets), words), np.uint64)
    for row, shingles in zip(marks, sets):
        bits = np.zeros(words * 64, bool)
        bits[(mixed(shingles) % np.uint64(words * 64)).astype(np.int64)] = True
        row[:] = np.packbits(bits).view(np.uint64)
    return marks


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common values of two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Unite the labels of all sets that are linked, directly or not.

    Two sets link when 100 * overlap >= percent * union.  Sets of one label are not compared.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sets = [sets[i] for i in order]
    group = np.unique(labels[order], return_inverse=True)[1]
    sizes = np.array([len(x) for x in sets])
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    if np.any(group != group[0]):
        marks = _signatures(sets)
    for i, end in enumerate(ends.tolist()):
        others = i + 1 + np.flatnonzero(group[i + 1:end] != group[i])
        if not len(others):
            continue
        # Each bit set on one side only stands for a shingle that the other side lacks.
        missing = [np.bitwise_count(x).sum(1, dtype=np.int64) for x in (marks[i] & ~marks[others], marks[others] & ~marks[i])]
        most = np.minimum(sizes[i] - missing[0], sizes[others] - missing[1])
        both = sizes[i] + sizes[others]
        for j in others[(100 + percent) * most >= percent * both].tolist():
            if group[j] != group[i] and (100 + percent) * overlap(sets[i], sets[j]) >= percent * (sizes[i] + sizes[j]):
                group[group == group[j]] = group[i]
    united = np.empty(len(order), np.int64)
    united[order] = group
    return united


def _linked(percent: int):
    """Links that unite what belongs together in a tile; only sets of one ``cluster`` are compared."""

    def link(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        clusters, labels = (tile.column(c).to_numpy() for c in ("cluster", "label"))
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in tile.column("shingles")]
        links = []
        order = np.argsort(clusters, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
            united = link_sets([sets[i] for i in rows], labels[rows], percent)
            first = np.unique(united, return_index=True)[1]
            pairs = np.stack([labels[rows], labels[rows][first][np.unique(united, return_inverse=True)[1]]])
            links.append(np.unique(pairs[:, pairs[0] != pairs[1]], axis=1))
        a, b = np.concatenate(links, axis=1)
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _with_shingles(levels):
    """The sets of candidate documents; a repeated id with another text is left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _ROWS_AT_ONCE) for b in batches for i in range(0, len(b), _ROWS_AT_ONCE)):
            sets = [ordered_set(x, levels.value) for x in _document_shingles(batch.column("text"))]
            same = pa.array([len(s) > 0 and _set_number(s) == node for s, node in zip(sets, batch.column("node").to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("tile", "cluster", "label")), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["tile", "cluster", "label", "shingles"]).filter(same)

    return read


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each hash slot, set where an odd number of shingles falls; at least two bits a shingle."""
    width = 1 << max(6, math.ceil(math.log2(2 * len(shingles))))
    odd = np.bincount((mixed(shingles) % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)


def folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same shingles have at a smaller width."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, words), axis=0)


def _with_bitmaps(levels):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _ROWS_AT_ONCE) for b in batches for i in range(0, len(b), _ROWS_AT_ONCE)):
            sets = [ordered_set(x, levels.value) for x in _document_shingles(batch.column("text"))]
            same = pa.array([len(s) > 0 and _set_number(s) == node for s, node in zip(sets, batch.column("node").to_pylist())], pa.bool_())
            bits = pa.array([parity_bitmap(s).tobytes() if len(s) else b"" for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _MARKED), bits], [*_MARKED, "bits"]).filter(same)

    return read


def passing_pairs(asking: tuple[np.ndarray, ...], others: tuple[np.ndarray, ...], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each asking set, the others of another label that may be similar, as row numbers.

    Both sides are (size, label, bitmap).  Each bit that differs stands for a
    shingle that one side lacks, which bounds the overlap from above.
    """
    sizes, labels, bitmaps = others
    order = np.argsort(sizes, kind="stable")
    sizes, labels = sizes[order], labels[order]
    words = min(len(b) for side in (asking, others) for b in side[2])
    marks = np.stack([folded(bitmaps[i], words) for i in order])
    for row, (size, label, bitmap) in enumerate(zip(*asking)):
        start, end = np.searchsorted(sizes, -(-size * percent // 100)), np.searchsorted(sizes, size * 100 // percent, "right")
        both = size + sizes[start:end]
        most = (both - np.bitwise_count(marks[start:end] ^ folded(bitmap, words)).sum(1, dtype=np.int64)) // 2
        yield row, order[start + np.flatnonzero(((100 + percent) * most >= percent * both) & (labels[start:end] != label))]


def _passing(percent: int):
    def compare(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        asks, nodes, sizes, labels = (tile.column(c).to_numpy() for c in ("asks", "node", "n", "label"))
        bitmaps = [np.frombuffer(x.as_py(), np.uint64) for x in tile.column("bits")]
        asking, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        if len(asking) and len(others):
            sides = [(sizes[rows].astype(np.int64), labels[rows], [bitmaps[i] for i in rows]) for rows in (asking, others)]
            for row, found in passing_pairs(*sides, percent):
                if len(found):
                    yield _links_of(np.full(len(found), nodes[asking[row]]), nodes[others[found]])

    return compare


def _pieces_of(total: Column, limit: int) -> Column:
    return F.ceil(F.coalesce(total, F.lit(0)) / limit).cast("bigint")


def _pieces(total: str, limit: int) -> Column:
    return _pieces_of(F.col(total), limit)


def _each(pieces: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(pieces) - 1))


def _and_neighbours(band: str) -> Column:
    return F.explode(F.array(*[F.col(band) + i for i in (-1, 0, 1)]))


def _set_links(texts: DataFrame, members: DataFrame, levels, percent: int, tile_shingles: int) -> DataFrame:
    """(node, root) of the groups of linked sets among ``members`` (node, cluster, id, n)."""

    def tile_links(tiles: DataFrame) -> DataFrame:
        # Only candidates' texts are shuffled, by the same join at every size.
        tiles = written(tiles.select("tile", "cluster", "label", "node", "id"), "tiles")
        return written(
            with_candidates(texts, tiles).where("candidate").join(tiles.hint("merge"), "id").select("tile", "cluster", "label", "node", "text")
            .mapInArrow(_with_shingles(levels), "tile bigint, cluster bigint, label bigint, shingles binary")
            .groupBy("tile").applyInArrow(_linked(percent), "a bigint, b bigint"), "set-links")

    members = written(members.withColumn("band", F.floor(F.log(F.col("n")) / math.log(100 / percent)).cast("int")), "candidates")
    total = members.agg(F.sum("n")).first()[0] or 0
    clusters = members.groupBy("cluster").agg(F.sum("n").alias("cluster_n")).where(F.col("cluster_n") > tile_shingles)
    cells = written(
        members.join(clusters, "cluster").groupBy("cluster", "band").agg(F.sum("n").alias("band_n"))
        .select("cluster", "band", _pieces("band_n", tile_shingles // 2).alias("pieces")), "cells")
    placed = members.join(cells, ["cluster", "band"], "left").withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")))
    large = F.xxhash64("cluster", "band", "piece")
    small = F.pmod(F.xxhash64("cluster"), F.lit(total // tile_shingles * 2 + 1))
    tiles = placed.withColumn("tile", F.when(F.col("pieces").isNull(), small).otherwise(large)).withColumn("label", F.col("node"))
    if cells.isEmpty():
        return connected_components(tile_links(tiles))

    # One set of each band goes to all tiles of its own and the neighbouring bands, to tie them together.
    hubs = (
        placed.where("pieces is not null").groupBy("cluster", "band").agg(F.min_by(F.struct("id", "node"), "node").alias("hub"))
        .withColumn("band", _and_neighbours("band")).join(cells, ["cluster", "band"]).withColumn("piece", _each("pieces"))
        .select("cluster", "hub.*", large.alias("tile")).withColumn("label", F.col("node"))
    )
    first = tile_links(tiles.unionByName(hubs, allowMissingColumns=True))

    # Sets of large clusters outside the main group still have to meet all others of a similar size;
    # they do so as bitmaps, and only pairs that these let pass are compared as sets.
    labelled = written(
        placed.where("pieces is not null").join(connected_components(first), "node", "left")
        .select("cluster", "band", "node", "id", "n", F.coalesce("root", "node").alias("label")), "labelled")
    main = labelled.groupBy("cluster", "label").count().groupBy("cluster").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"))
    marked = written(
        texts.join(labelled.join(main, "cluster").withColumn("outside", F.col("label") != F.col("main")), "id")
        .select(*_MARKED, "text").mapInArrow(
            _with_bitmaps(levels), f"cluster bigint, band int, node bigint, id {dict(texts.dtypes)['id']}, n bigint, label bigint, outside boolean, bits binary"),
        "bitmaps")
    limit = tile_shingles * _BITMAP_TILES
    sizes = written(marked.groupBy("cluster", "band").agg(
        _pieces_of(F.sum("n"), limit).alias("pieces"), _pieces_of(F.sum(F.when(F.col("outside"), F.col("n"))), limit).alias("outside_pieces")), "bands")
    tile = F.xxhash64("cluster", "band", "piece", "outside_band", "outside_piece").alias("tile")
    piece = F.xxhash64("node")
    others = (
        marked.join(sizes.select("cluster", "band", "pieces"), ["cluster", "band"]).withColumn("piece", F.pmod(piece, F.col("pieces")))
        .withColumn("outside_band", _and_neighbours("band"))
        # Two sets outside the main group meet once.
        .where("not outside or outside_band <= band")
        .join(sizes.where("outside_pieces > 0").select("cluster", F.col("band").alias("outside_band"), "outside_pieces"), ["cluster", "outside_band"])
        .withColumn("outside_piece", _each("outside_pieces")).select(tile, F.lit(False).alias("asks"), *_MARKED, "bits")
    )
    asking = (
        marked.where("outside").withColumnRenamed("band", "outside_band")
        .join(sizes.select("cluster", F.col("band").alias("outside_band"), "outside_pieces"), ["cluster", "outside_band"])
        .withColumn("outside_piece", F.pmod(piece, F.col("outside_pieces"))).withColumn("band", _and_neighbours("outside_band"))
        .join(sizes.select("cluster", "band", "pieces"), ["cluster", "band"]).withColumn("piece", _each("pieces"))
        .select(tile, F.lit(True).alias("asks"), *_MARKED, "bits")
    )
    pairs = written(others.union(asking).groupBy("tile").applyInArrow(_passing(percent), "a bigint, b bigint"), "passing-pairs")
    sets = labelled.select("node", "id", "n", "label")
    partners = pairs.join(sets.withColumnRenamed("node", "b"), "b").withColumn("node", F.col("b"))
    stars = partners.groupBy("a").agg(_pieces_of(F.sum("n"), tile_shingles // 2).alias("pieces"))
    around = partners.join(stars, "a").withColumn("cluster", F.xxhash64("a", F.pmod(piece, F.col("pieces"))))
    centres = stars.join(sets.withColumnRenamed("node", "a"), "a").withColumn("node", F.col("a")).withColumn("piece", _each("pieces")).withColumn(
        "cluster", F.xxhash64("a", "piece"))
    columns = ("cluster", "label", "node", "id", "n")
    met = written(around.select(*columns).union(centres.select(*columns)), "meetings")
    total = met.agg(F.sum("n")).first()[0] or 0
    second = tile_links(met.withColumn("tile", F.pmod(F.xxhash64("cluster"), F.lit(total // tile_shingles * 2 + 1))))
    return connected_components(first.union(second))


def near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity_percent: int = SIMILARITY_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Groups of documents whose shingle sets are linked, directly or through others.

    Returns one row per row of ``documents``: the id column, ``text_hash`` (of the
    text as it is), ``n_shingles`` (size of its set), ``component_id`` (the smallest id in its group) and ``group``, a
    number that all rows of one group share.  NULL texts and texts without words
    have no shingles, are linked with nothing and have no ``group``.  A text of
    fewer words than a shingle is one shingle.  Rows without an id take part only
    as copies of rows that have one.
    """
    spark = documents.sparkSession
    texts = only(documents, id=id_column, text=text_column).select("id", F.xxhash64("text").alias("text_hash"), utf8("text").alias("text"))
    kind = dict(documents.dtypes)[id_column]
    levels = spark.sparkContext.broadcast(shingle_levels(texts))
    parts = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_BYTES + 1
    found = written(texts.mapInArrow(_described(levels, similarity_percent, parts), f"id {kind}, text_hash bigint, {_DESCRIBED}"), "shingle-sets")
    described = found.where("part is null")
    links = (
        found.where("part >= 0").select("part", "shingles", "nodes", "counts").groupBy("part").applyInArrow(_links_across, "a bigint, b bigint")
        .union(found.where("part < 0").select("nodes").mapInArrow(_links_within, "a bigint, b bigint"))
    )
    ids = described.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    members = connected_components(links).toDF("node", "cluster").join(ids.where("id is not null"), "node")
    roots = ids.select("node", "id").join(_set_links(texts, members, levels, similarity_percent, tile_shingles), "node", "left").select(
        "node", "id", F.coalesce("root", "node").alias("group"))
    groups = roots.join(roots.groupBy("group").agg(F.min("id").alias("component_id")), "group")
    return described.select("id", "text_hash", "n", "node").join(groups.drop("id"), "node", "left").select(
        F.col("id").alias(id_column), "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"), "group")


def drop_near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one document of each group, that of the smallest id.

    Rows that repeat both id and text are one document.  Rows without an id and
    texts without words always stay.
    """
    key = unused_name(documents, "text_hash")
    hashed = documents.withColumn(key, F.xxhash64(text_column))
    groups = near_duplicate_groups(documents, id_column=id_column, text_column=text_column).where("group is not null")
    marked = written(
        groups.groupBy(F.col(id_column).alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.count("*").alias("rows"), F.max(F.col(id_column) != F.col("component_id")).alias("goes"))
        .where("goes or rows > 1"), "near-duplicates")
    same = (hashed[f"`{id_column}`"] == marked["id"]) & (hashed[key] == marked["hash"])
    repeated = hashed.join(marked.where("not goes"), same, "left_semi").dropDuplicates([id_column, key])
    return hashed.join(marked, same, "left_anti").union(repeated).drop(key)
