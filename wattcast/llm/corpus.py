"""Reading corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def only(df: DataFrame, **columns: str) -> DataFrame:
    """``df`` reduced to the given columns under fixed names (new name=column of df).

    Operators start with this, so that further columns of any name and type
    neither clash with their own nor travel through a shuffle.
    """
    return df.select([df[f"`{old}`"].alias(new) for new, old in columns.items()])


def utf8(column: str | Column) -> Column:
    """The UTF-8 bytes of a string column; NULL counts as the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column, F.lit("")).cast("binary")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Bits of the filter over wanted ids (2 MB).
FILTER_BITS = 1 << 24


def with_candidates(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``documents`` with ``candidate``: false only where the id isn't among those of ``wanted``.

    A bitmap of hashed ids, of fixed size however many there are, is broadcast, so
    that a join by id need not shuffle the texts of most other documents.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    position = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, bit)").bitwiseAND(F.lit(1)) == 1
    return (
        documents.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket", "left")
        .withColumns({"byte": byte, "bit": position % 8})
        .select(*documents.columns, F.coalesce(is_set, F.lit(False)).alias("candidate"))
    )


def chunks(items: Iterable, size_of, limit: int):
    """Lists of successive ``items`` whose summed sizes stay within ``limit`` (one item at least)."""
    part, total = [], 0
    for item in items:
        size = size_of(item)
        if part and total + size > limit:
            yield part
            part, total = [], 0
        part.append(item)
        total += size
    if part:
        yield part


#: The last thing built from a broadcast in this Python worker, under its key.
_built: dict[str, object] = {}


def built_once(key: str, build):
    """``build()``, or what it gave when this Python worker last called with ``key``.

    Spark reuses Python workers, so a model is built once per worker instead of
    once per task.  Only the latest is kept.
    """
    if key not in _built:
        _built.clear()
        _built[key] = build()
    return _built[key]
