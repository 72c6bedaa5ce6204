"""Groups of near-equal embeddings of one label, by dual traversal of cover trees.

A cover tree's levels have halving radii: a node's children lie within its radius,
and each covers what is within half of it.  To find all pairs of vectors above a
cosine, two trees are descended together, and a pair of nodes is left out as soon
as its centres are too far apart for any vectors below them to meet.

The top of the tree is built from a bounded sample and only says where vectors go:
each vector is placed in the smallest of these cells that covers it, so every vector
is compared and none depends on the sample.  Cells are dealt into blocks of bounded
size, a label of any size thus into many, and only blocks whose cells can meet are
brought together.  There, a tree over each block does the same down to single leaves.

Equal vectors are one vector with a number of copies.  What leaves a task is each
vector's number of links and a spanning tree of its groups, never all pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.components import connected_components, written
from wattcast.llm.corpus import only

#: Least cosine of two linked vectors.
LEAST_COSINE = 0.93
#: Vectors in the sample from which the top of the tree is built.
SAMPLE = 4_096
#: Vectors that make a node of their own; fewer stay with the node above.
LEAST_NODE = 32
#: Vectors in a block, about.
BLOCK = 4_096
#: Rows of vectors compared at once.
COMPARED_AT_ONCE = 1_024


@dataclass
class Node:
    """A centre, the largest distance from it to a vector below, and either children or the vectors themselves."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray, radius: float, least: int = LEAST_NODE) -> Node:
    """The tree over ``rows`` of ``vectors``, all within ``radius`` of ``centre``."""
    far = np.sqrt(np.square(vectors[rows] - centre).sum(axis=1).max(initial=0.0))
    node = Node(centre, float(far), rows, [])
    if len(rows) < 2 * least or far == 0:
        return node
    radius, left, rest = min(radius, far) / 2, rows, []
    while len(left):
        middle = vectors[left[0]]
        near = np.square(vectors[left] - middle).sum(axis=1) <= radius * radius
        near[0] = True
        if near.sum() >= least:
            node.children.append(cover_tree(vectors, left[near], middle, radius, least))
            left = left[~near]
        else:  # only the centre itself is known to have few others near it
            rest.append(left[0])
            left = left[1:]
    if rest and node.children:
        node.children.append(Node(centre, node.radius, np.array(rest), []))
    return node


def meeting_leaves(a: Node, b: Node, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of each two leaves below ``a`` and ``b`` that may hold vectors within ``reach`` of each other."""
    open_pairs = [(a, b)]
    while open_pairs:
        a, b = open_pairs.pop()
        if np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + reach:
            continue
        if not a.children and not b.children:
            yield a.rows, b.rows
        elif a.children and (not b.children or a.radius >= b.radius):
            open_pairs += [(child, b) for child in a.children]
        else:
            open_pairs += [(a, child) for child in b.children]


def reach_of(cosine: float) -> float:
    """Distance of two unit vectors of this cosine, with room for rounding."""
    return float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9


def _units(column: pa.ListArray) -> np.ndarray:
    """Rows of a list column of equal lengths as unit vectors."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True, initial=0.0)  # so that no square overflows
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def top_cells(sample: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Centres and radii of the nodes over ``sample`` (space, vector), smallest last, for each space."""
    by_space = defaultdict(list)
    for space, vector in sample.collect():
        by_space[space].append(vector)
    cells = {}
    for space, found in by_space.items():
        vectors = _units(pa.array(found))
        centres, radii, nodes = [], [], [(cover_tree(vectors, np.arange(len(vectors)), np.zeros(vectors.shape[1]), 1.0), 1.0)]
        while nodes:  # by levels, so that radii never grow
            below = [(child, min(radius, node.radius) / 2) for node, radius in nodes for child in node.children if child.centre is not node.centre]
            centres += [child.centre for child, _ in below]
            radii += [radius for _, radius in below]
            nodes = below
        if centres:
            order = np.argsort(-np.array(radii), kind="stable")
            cells[space] = np.array(centres)[order], np.array(radii)[order]
    return cells


def _place(cells: dict[str, tuple[np.ndarray, np.ndarray]]):
    """Adds the vector's cell: the smallest that covers it, 0 for the whole space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch.column(0).to_pylist(), dtype=object)
            cell = np.zeros(len(spaces), "int32")
            for space in set(spaces) & cells.keys():
                rows, (centres, radii) = np.flatnonzero(spaces == space), cells[space]
                vectors = _units(batch.column(3).take(pa.array(rows)))
                for k, (centre, radius) in enumerate(zip(centres, radii), 1):
                    cell[rows[np.square(vectors - centre).sum(axis=1) <= radius * radius]] = k
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    return run


def _send(cells: dict[str, tuple[np.ndarray, np.ndarray]], reach: float):
    """Each vector once for every block that may hold vectors near it; ``meeting`` names the two blocks.

    Input: space, id, copies, vector, cell, block, blocks (of each cell of the space).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces, own_cells, own_blocks = (np.array(batch.column(k).to_pylist(), dtype=object) for k in (0, 4, 5))
            rows, meetings, sides = [], [], []
            for space in set(spaces):
                here = np.flatnonzero(spaces == space)
                vectors = _units(batch.column(3).take(pa.array(here)))
                centres, radii = cells.get(space, (np.zeros((0, vectors.shape[1])), np.zeros(0)))
                for other in batch.column(6)[int(here[0])].as_py():
                    k = other["cell"]
                    near = np.full(len(here), True) if k == 0 else (
                        np.linalg.norm(vectors - centres[k - 1], axis=1) <= radii[k - 1] + reach)
                    for i in here[near]:
                        own = (own_cells[i], own_blocks[i])
                        for block in range(other["blocks"]):
                            there = (k, block)
                            rows.append(i)
                            meetings.append("%d.%d-%d.%d" % (*min(own, there), *max(own, there)))
                            sides.append(int(own > there))
            sent = batch.select([0, 1, 2, 3])
            for at in range(0, len(rows), 8_192):
                part = sent.take(pa.array(rows[at:at + 8_192], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(meetings[at:at + 8_192], pa.string()), pa.array(sides[at:at + 8_192], pa.int32())],
                    ["space", "id", "copies", "vector", "meeting", "side"])

    return run


def _groups(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``count`` rows reaches over the links (a, b)."""
    root = np.arange(count)
    while True:
        least, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def _compare(cosine: float):
    """Links of the vectors of two blocks (or of one with itself): id, links, root."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, copies, side = (table.column(k).to_numpy() for k in ("id", "copies", "side"))
        vectors = _units(table.column("vector").combine_chunks())
        links, split = np.zeros(len(ids), "int64"), int((side == 0).sum())
        first, _, second = table.column("meeting")[0].as_py().partition("-")
        alone = first == second
        origin = np.zeros(vectors.shape[1])
        left = cover_tree(vectors, np.arange(split), origin, 1.0)
        right = left if alone else cover_tree(vectors, np.arange(split, len(ids)), origin, 1.0)
        root = np.arange(len(ids))
        for a, b in meeting_leaves(left, right, reach_of(cosine)):
            for at in range(0, len(a), COMPARED_AT_ONCE):
                some = a[at:at + COMPARED_AT_ONCE]
                hits = vectors[some] @ vectors[b].T >= cosine
                if alone:
                    hits &= some[:, None] != b
                links[some] += hits @ copies[b]
                if not alone:
                    links[b] += copies[some] @ hits
                i, j = np.nonzero(hits)
                if len(i):
                    root = _groups(len(ids), np.concatenate([some[i], np.arange(len(ids))]), np.concatenate([b[j], root]))
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    return run


def group_similar_vectors(
    embeddings: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = LEAST_COSINE,
) -> DataFrame:
    """Each row of ``embeddings`` with its number of links and the smallest id of its group.

    Returns id, n_links (other rows of the same label with at least this cosine) and
    component_id.  Rows without an id or a label, and vectors that are NULL, empty,
    zero or hold NULL or non-finite values link with nothing, as do vectors of
    different lengths.  Repeated rows link with each other.  Ids are integers.
    """
    rows = only(embeddings, id=vector_id, vector=vector, label=label)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    space = F.concat_ws("/", F.size("vector"), F.col("label").cast("string"))
    rows = rows.withColumn("space", F.when(sound, space))
    distinct = written(
        rows.where("space is not null").groupBy("space", "vector").agg(F.min("id").cast("bigint").alias("id"), F.count("*").alias("copies"))
        .select("space", "id", "copies", "vector"), "distinct-vectors")
    cells = top_cells(distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("space", "vector"))
    vectors = f"space string, id bigint, copies bigint, vector {distinct.schema['vector'].dataType.simpleString()}"
    placed = written(distinct.mapInArrow(_place(cells), f"{vectors}, cell int"), "placed-vectors")
    sizes = placed.groupBy("space", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = sizes.groupBy("space").agg(F.collect_list(F.struct("cell", "blocks")).alias("blocks"))
    dealt = placed.join(blocks, "space").select(
        "space", "id", "copies", "vector", "cell",
        F.pmod(F.xxhash64("id"), F.filter("blocks", lambda c: c["cell"] == F.col("cell"))[0]["blocks"]).cast("int").alias("block"), "blocks")
    sent = dealt.mapInArrow(_send(cells, reach_of(cosine)), f"{vectors}, meeting string, side int")
    links = written(sent.groupBy("space", "meeting").applyInArrow(_compare(cosine), "id bigint, links bigint, root bigint"), "vector-links")
    groups = connected_components(links.select("id", "root"))
    found = distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups.select(F.col("node").alias("id"), "root"), "id", "left").select(
        "space", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
    return rows.join(found, ["space", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("root", "id").cast("bigint").alias("component_id"))
