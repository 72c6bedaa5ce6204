"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.sources.shared import new_output_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that nothing upstream runs twice."""
    path = new_output_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``least``, the smallest b of the same a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; the root is its component's smallest node.

    ``links`` has two columns of node numbers.  Each pass ties every node to the
    smallest node that it or its neighbours know (alternating large and small
    stars), so that the number of passes grows with the logarithm of the longest
    path.  Every pass is a written table; nothing is collected but a checksum.
    """
    a, b = (F.col(c) for c in links.columns)
    state = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    state, before = written(state, "links"), None
    while True:
        checksum = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if checksum == before or not checksum[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = checksum
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest_neighbour(both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        large = written(large, "links")
        small = _smallest_neighbour(large)
        state = written(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
            .union(small.select("a", F.col("least").alias("b"))).distinct(), "links")
