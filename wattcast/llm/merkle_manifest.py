"""Merkle manifest of a dataset: a digest tree over its rows, and the climb that checks single rows against its root.

Leaves stand in trees (one for each value of a column), ascending by an order
column.  While a level holds several nodes, every ``RUN`` successive ones become
one node: the SHA-256 of their digests.  The trees' last nodes, ordered by tree,
form one more tree of the same kind, whose last node is the root.

Built levels are stored as node rows, each with a link to its parent.  A
recursive query then ascends from every leaf: at each node it appends the
siblings' digests to the leaf's proof and folds the digest that the row claims
to have.  The claim holds if what arrives at the top is the root.  Leaves of one
run share all siblings above it, so they climb in one row.

Nothing is gathered: leaves are numbered by a range partitioning, and each node
meets only its own children.  All nodes near the top, at most ``TOP_NODES``, are
broadcast, since there every leaf meets the same few nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.llm.components import written

#: Nodes that become one node of the next level.
RUN = 8
#: Most nodes of 300 bytes or so that are broadcast to the climbing rows.
TOP_NODES = 16_384
#: The tree over the other trees' last nodes; no other tree has this name.
TOP = "/"


@dataclass(frozen=True)
class Manifest:
    """Tables of a built tree, stored in the shared folder.

    ``runs``: the leaves (id, leaf, claimed) of each lowest node; ``nodes``: node,
    level, children (digests), parent, slot (place among the parent's children);
    ``subroots``: tree, digest; ``levels``: nodes in each level.
    """

    runs: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    levels: dict[int, int]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: '-' for NULL, else the value's length in UTF-8 bytes, ':' and its text."""
    text = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hashed(digests: Column) -> Column:
    """SHA-256 of several digests, put together as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), ""), 256))


def _numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` (with ``tree``) plus ``place``, from 0 within its tree in ``order``, and the tree's ``size``.

    Rows are range-partitioned and sorted, so that a tree of any size spreads over
    tasks; a table of one row for each tree and partition tells where each starts.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = written(sorted_rows.select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number")), name)
    counts = numbered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    trees = Window.partitionBy("tree")
    starts = counts.select(
        "tree", "part", F.sum("n").over(trees).alias("size"),
        (F.sum("n").over(trees.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return numbered.join(starts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def _node(level: int | Column, place: Column) -> Column:
    return F.concat_ws("/", "tree", F.lit(level) if isinstance(level, int) else level, place)


def _grouped(level: DataFrame, what: Column) -> DataFrame:
    """Runs of successive rows of a level as rows of the next one; ``members`` holds ``what`` of each, in order."""
    return level.groupBy("tree", F.floor(F.col("place") / RUN).cast("bigint").alias("place")).agg(
        F.max("size").alias("below"), F.array_sort(F.collect_list(F.struct("place", what.alias("member")))).alias("members")
    ).select("tree", "place", F.ceil(F.col("below") / RUN).alias("size"), F.col("members.member").alias("members"), "below")


def _climbed(first: DataFrame, level: int) -> tuple[list[DataFrame], int]:
    """Node tables of the levels above ``first`` (whose level is given), and the last level's number."""
    levels = [first]
    largest = first.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        level += 1
        runs = _grouped(levels[-1].where("size > 1"), F.col("digest"))
        levels.append(written(runs.select(
            "tree", "place", "size", F.lit(level).alias("level"), F.col("members").alias("children"),
            hashed(F.col("members")).alias("digest")), "manifest-level"))
        largest = -(-largest // RUN)
    return levels, level


def build_manifest(leaves: DataFrame) -> Manifest:
    """The digest tree over ``leaves``: tree (string), id, leaf and claimed (digests as bytes).

    Trees go by name, NULL first; leaves by id, NULL first, then by digest.
    Repeated rows are leaves of their own.  Without leaves all tables are empty.
    """
    # '=' before a name keeps the order and leaves the empty text for NULL.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    numbered = _numbered(named, ["id", "leaf"], "manifest-leaves")
    lowest = _grouped(numbered, F.struct("id", "leaf", "claimed"))
    # The single leaf of a tree is its last node as it is.
    children = F.col("members.leaf")
    runs = written(lowest.select(
        "tree", "place", "size", F.when(F.col("below") > 1, 1).otherwise(0).alias("level"), children.alias("children"),
        F.when(F.col("below") > 1, hashed(children)).otherwise(children[0]).alias("digest"), "members"), "manifest-runs")
    levels, top = _climbed(runs.drop("members"), 1)
    own = levels[0]
    for level in levels[1:]:
        own = own.unionByName(level)
    subroots = written(own.where("size = 1").select("tree", "level", "digest"), "manifest-subroots")
    placed = _numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "level", "digest"), ["name"], "manifest-trees")
    placed = written(placed, "manifest-top")
    over, _ = _climbed(placed.select("tree", "place", "size", F.lit(top).alias("level"), F.array("digest").alias("children"), "digest"), top)

    def linked(nodes: DataFrame) -> DataFrame:
        """Nodes of a tree with links to the next level of the same tree, none from the last one."""
        more = F.col("size") > 1
        return nodes.select(
            _node(F.col("level"), F.col("place")).alias("node"), "level", "children",
            F.when(more, _node(F.col("level") + 1, F.floor(F.col("place") / RUN))).alias("parent"),
            F.when(more, F.col("place") % RUN).cast("int").alias("slot"))

    nodes = linked(own.where("size > 1"))
    for level in over[1:]:
        nodes = nodes.unionByName(linked(level))
    last = own.where("size = 1").select("tree", "level", "place", "children").join(
        placed.select(F.col("name").alias("tree"), F.col("place").alias("top_place"), F.col("size").alias("trees")), "tree")
    several = F.col("trees") > 1
    nodes = written(nodes.unionByName(last.select(
        _node(F.col("level"), F.col("place")).alias("node"), "level", "children",
        F.when(several, F.concat_ws("/", F.lit(TOP), F.lit(top + 1), F.floor(F.col("top_place") / RUN))).alias("parent"),
        F.when(several, F.col("top_place") % RUN).cast("int").alias("slot"))), "manifest-nodes")
    sizes = {r["level"]: r["count"] for r in nodes.groupBy("level").count().collect()}
    return Manifest(runs.select(_node(F.col("level"), F.col("place")).alias("node"), "tree", "level", "members"), nodes, subroots, sizes)


#: One step from a node to its parent for all leaves of a run; {hint} goes before the columns.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT run, tree, leaves, proof, parent, slot, CAST(parent_level AS int) AS parent_level FROM {start}
  UNION ALL
  SELECT %s c.run, c.tree,
    transform(c.leaves, l -> named_struct('id', l.id, 'leaf', l.leaf, 'folded', unhex(sha2(array_join(
      transform(n.children, (d, i) -> lower(hex(if(i = c.slot, l.folded, d)))), ''), 256)))),
    concat(c.proof, filter(n.children, (d, i) -> i != c.slot)), n.parent, n.slot, n.parent_level
  FROM climb c JOIN {nodes} n ON c.parent = n.node)
SELECT * FROM climb WHERE parent_level IS NULL OR parent_level >= {until}
"""


def _ascend(start: DataFrame, nodes: DataFrame, until: int, hint: str = "") -> DataFrame:
    """``start`` climbed along ``nodes``, up to the nodes of level ``until`` or the top."""
    spark = start.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    # Every leaf climbs every level, so the recursion has no fixed number of rows; the tree's height ends it.
    spark.conf.set(limit, "-1")
    try:
        return written(spark.sql(CLIMB % hint, start=start, nodes=nodes, until=until), "manifest-climb")
    finally:
        spark.conf.set(limit, before)


def verify_claims(manifest: Manifest) -> DataFrame:
    """Each leaf with its proof and what its claimed digest leads to.

    Returns id, tree, leaf, subroot and root (digests as bytes), proof (siblings'
    digests from the leaf up, left to right) and folded_root, which equals the root
    only if the claimed digest is the leaf's.
    """
    total, broadcast_from = 0, max(manifest.levels, default=0) + 1
    for level in sorted(manifest.levels, reverse=True):
        total += manifest.levels[level]
        if total > TOP_NODES:
            break
        broadcast_from = level
    # Levels of a tree and of the one above are numbered on, so a parent's level is found in its name.
    parent_level = F.element_at(F.split("parent", "/"), -2).cast("int")
    nodes = manifest.nodes.withColumn("parent_level", parent_level)
    links = nodes.select("node", "parent", "slot", "parent_level")

    def folded(leaf: Column, place: Column, members: Column) -> Column:
        replaced = F.transform(members, lambda m, i: F.when(i == place, leaf["claimed"]).otherwise(m["leaf"]))
        return F.when(F.col("level") == 0, leaf["claimed"]).otherwise(hashed(replaced))

    start = manifest.runs.join(links, "node").select(
        F.col("node").alias("run"), "tree",
        F.transform("members", lambda m, i: F.struct(m["id"].alias("id"), m["leaf"].alias("leaf"), folded(m, i, F.col("members")).alias("folded"))).alias("leaves"),
        F.array().cast("array<binary>").alias("proof"), "parent", "slot", "parent_level")
    start = written(start, "manifest-start")
    near = _ascend(start, nodes.where(F.col("level") < broadcast_from), broadcast_from)
    top = _ascend(near, nodes.where(F.col("level") >= broadcast_from), 2**31 - 1, "/*+ BROADCAST(n) */")
    root = manifest.nodes.where("parent is null").select(F.col("node").alias("root_node"), "level", "children")
    root = root.select(F.when(F.col("level") == 0, F.col("children")[0]).otherwise(hashed(F.col("children"))).alias("root")).first()
    leaves = top.select("tree", "proof", F.col("leaves.leaf").alias("run_leaves"), F.posexplode("leaves").alias("place", "l"))
    others = F.filter("run_leaves", lambda d, i: i != F.col("place"))
    return leaves.join(manifest.subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.col("l.id").alias("id"), F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("tree"),
        F.col("l.leaf").alias("leaf"), "subroot", F.lit(bytes(root[0]) if root else None).cast("binary").alias("root"),
        F.concat(others, "proof").alias("proof"), F.col("l.folded").alias("folded_root"))
