"""Allow and block lists for web addresses.

An entry is a host and the start of a path; it fits that host and its subdomains.
A blocked Bloom filter over the canonical form of all entries (host and path in
one string) passes the few address parts that may be listed; an exact join with
the list removes the false ones, and the longest entry decides.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.corpus import only

#: Bits of the filter for each entry, and the most 512-bit blocks it may have (64 MB).
BITS_PER_ENTRY = 16
MOST_BLOCKS = 1 << 20

#: Words in the name of a site of spam, betting, adverts or adult content: one of the first or two of the others.
CLEAR_WORDS = (
    "bets", "betting", "casino", "casinos", "gambling", "hentai", "jackpot", "poker", "porn", "porno", "roulette", "viagra", "xxx",
)
VAGUE_WORDS = (
    "ad", "ads", "adult", "adults", "advert", "adverts", "bet", "cams", "cheap", "clicks", "dating", "farm", "girls", "links", "lottery", "meds",
    "nude", "pharmacy", "pills", "popup", "prize", "sex", "slots", "spam", "track", "tracker", "tracking", "win", "winner", "x",
)

_BLOCK_WORDS = 8
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """Host of an address with ASCII letters in lower case; empty without a scheme."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    """Path of an address, without query and fragment; empty without a scheme."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 2)


def unwanted_sites(pages: DataFrame, *, url_column: str = "url") -> DataFrame:
    """Host and path of the sites in the addresses of ``pages`` whose names have unwanted words."""

    def unwanted(label: Column) -> Column:
        words = F.split(label, "[^a-z]+")
        return F.arrays_overlap(words, F.array(*map(F.lit, CLEAR_WORDS))) | (
            F.size(F.array_intersect(words, F.array(*map(F.lit, VAGUE_WORDS)))) >= 2)

    return (
        only(pages, url=url_column).select(host_of("url").alias("host")).distinct()
        .select(F.split("host", r"\.").alias("labels"))
        .select("labels", F.posexplode("labels").alias("at", "label")).where(unwanted(F.col("label")))
        .select(F.array_join(F.slice("labels", F.col("at") + 1, F.size("labels")), ".").alias("host"), F.lit("/").alias("path")).distinct()
    )


def _bit(word: int | Column) -> Column:
    """Which of 64 bits an entry sets in one word of its block."""
    return F.pmod(F.xxhash64(F.col("hash"), F.lit(word) if isinstance(word, int) else word), F.lit(64)).cast("int")


def build_filter(entries: DataFrame) -> np.ndarray:
    """Blocked Bloom filter over the column ``entry``: rows of 512 bits, one bit set in each 64-bit word."""
    blocks = min(MOST_BLOCKS, entries.count() * BITS_PER_ENTRY // 512 + 1)
    words = (
        entries.select(F.xxhash64("entry").alias("hash"))
        .withColumn("word", F.explode(F.array(*map(F.lit, range(_BLOCK_WORDS)))))
        .select(F.pmod("hash", F.lit(blocks)).alias("block"), "word", F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(F.col("word"))).alias("bits"))
        .groupBy("block", "word").agg(F.bit_or("bits").alias("bits"))
    )
    bits = np.zeros((blocks, _BLOCK_WORDS), np.int64)
    for row in words.toLocalIterator():
        bits[row.block, row.word] = row.bits
    return bits


def _maybe_listed(parts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Rows whose ``part`` may be an entry of the filter."""
    held = parts.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def listed(block: pd.Series, places: pd.Series) -> pd.Series:
        places = np.stack(places.to_numpy()) if len(places) else np.zeros((0, _BLOCK_WORDS), np.int64)
        return pd.Series(np.all(held.value[block.to_numpy()] >> places & 1, axis=1))

    return (
        parts.withColumn("hash", F.xxhash64("part"))
        .where(listed(F.pmod("hash", F.lit(len(bits))), F.array(*[_bit(i).cast("bigint") for i in range(_BLOCK_WORDS)])))
        .drop("hash")
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked: DataFrame | None = None,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Verdict of the longest fitting rule for every row of ``pages``.

    ``rules`` has columns host, path (its start, from the slash on) and verdict;
    ``blocked`` has host and path of unwanted sites.  Returns the id column,
    ``host``, ``path``, ``rule`` (host and path of the rule, NULL if none fits) and
    ``verdict`` (without a rule: block for unwanted sites, else allow).  NULL
    addresses and those without a scheme have an empty host and path.  An address
    without a path is the start page of its site, so unwanted sites fit it too.  Of equal
    rules with different verdicts, the alphabetically last one counts.
    """
    listed = rules.select("host", "path", "verdict", F.lit(True).alias("is_rule"))
    if blocked is not None:
        listed = listed.union(blocked.select("host", "path", F.lit("block"), F.lit(False)))
    entries = listed.groupBy(F.concat("host", "path").alias("entry"), "is_rule").agg(F.max("verdict").alias("verdict"))
    starts = [row.n for row in listed.select(F.length("path").alias("n")).distinct().orderBy("n").collect()] or [0]
    judged = only(pages, id=id_column, url=url_column).select("id", host_of("url").alias("host"), path_of("url").alias("path"))
    parts = (
        judged.select("host", "path").distinct()
        .withColumn("labels", F.split("host", r"\."))
        .withColumn("from", F.explode(F.sequence(F.lit(1), F.size("labels"))))
        .withColumn("n", F.explode(F.array(*map(F.lit, starts))))
        .withColumn("start", F.when(F.col("path") == "", "/").otherwise(F.col("path"))).where(F.length("start") >= F.col("n"))
        .select("host", "path", "n", F.concat(
            F.array_join(F.slice("labels", F.col("from"), F.size("labels")), "."), F.substring("start", F.lit(1), F.col("n"))).alias("part"))
    )
    fitting = (
        _maybe_listed(parts, build_filter(entries)).join(entries, F.col("part") == F.col("entry"))
        .where(~F.col("is_rule") | (F.length("path") >= F.col("n")))
        .groupBy("host", "path").agg(F.max(F.struct("is_rule", F.length("entry"), "entry", "verdict")).alias("best"))
        .select("host", "path", F.when(F.col("best.is_rule"), F.col("best.entry")).alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return judged.join(fitting, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
