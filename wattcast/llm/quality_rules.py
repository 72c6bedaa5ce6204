"""Quality rules: counts of words, symbols and repeats, and a likelihood ratio against trusted text.

Words, marks and their pairs are hashed into a fixed number of buckets.  The
trusted documents and the whole corpus give one multinomial each;
a document's score is the mean logarithm of the ratio of the two over its
n-grams, and a fixed threshold decides.  Everything is built from column
functions; the only thing collected is one weight per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.corpus import only, with_candidates

BUCKETS = 1 << 14
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Mean log ratio from which a document is kept.
KEPT_FROM = -0.25

# '++' takes as much as '+' but keeps no way back, which these patterns never need.
_WORD = r"[^\x20\x09-\x0D]++"
_SYMBOL = r"[#*$%&|<>]"
_TOKEN = r"[\p{L}\p{N}_]++|[^\s\p{L}\p{N}_]++"


def _all(text: str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _joined_with_next(left: str | Column, right: str, by: int, join: Callable[..., Column]) -> Column:
    """``join`` of each element of ``left`` with the element ``by`` places further on in ``right``.

    The arrays are arguments, not looked up inside the function, so that they are
    built once for a row even where the optimizer copies their expressions.
    """
    rest = F.greatest(F.size(right) - by, F.lit(0))
    return F.zip_with(F.slice(left, 1, rest), F.slice(right, by + 1, rest), join)


def _repeated_words(words: str, windows: str) -> Column:
    """Words inside windows of three whose hash stands twice or more in ``windows``."""
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # The sorted array is bound to a variable, so that it is built once.
    found = F.transform(F.array(numbered), lambda s: F.filter(
        s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])))[0]
    inside = F.flatten(F.transform(found, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.size(F.array_distinct(inside)))


def text_counts(documents: DataFrame) -> DataFrame:
    """(id, text) with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    NULL is the empty text, whose counts are all 0.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))

    def hashed(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    windows = _joined_with_next(_joined_with_next("words", "words", 1, hashed), "words", 2, hashed)
    counted = (
        documents.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumns({"words": _all("text", _WORD), "lines": lines})
        .withColumn("windows", windows)
    )
    kept = [c for c in documents.columns]
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words("words", "windows"),
    }
    return counted.select(*kept, *[c.cast("bigint").alias(name) for name, c in counts.items()])


def _with_buckets(documents: DataFrame, buckets: int) -> DataFrame:
    """Bucket numbers of the words and marks of a text and of their pairs."""
    single = F.transform("tokens", lambda t: F.pmod(F.hash(t), F.lit(buckets)))
    pairs = _joined_with_next("tokens", "tokens", 1, lambda a, b: F.pmod(F.hash(a, b), F.lit(buckets)))
    tokens = _all(F.lower(F.coalesce("text", F.lit(""))), _TOKEN)
    return documents.withColumn("tokens", tokens).withColumn("buckets", F.concat(single, pairs)).drop("tokens")


def ratio_weights(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, the log ratio of its share in trusted documents to its share in all of ``documents``.

    ``documents`` has columns id and text, ``trusted`` distinct ids.  Texts are
    counted where they are read; only those that may be trusted are shuffled to
    meet the trusted ids, by the same join at every size.
    """
    sorted_out = with_candidates(documents, trusted)
    met = sorted_out.where("candidate").select("id", "text").join(
        trusted.select("id", F.lit(1).alias("trusted")).hint("merge"), "id", "left")
    others = sorted_out.where("not candidate").select("id", "text", F.lit(None).cast("int").alias("trusted"))
    counts = (
        met.unionByName(others)
        .transform(_with_buckets, buckets)
        .select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode_outer("buckets").alias("bucket"))
        .where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("all"), F.sum("trusted").alias("trusted"))
    )
    rows = counts.collect()
    every, trusted_n = sum(r["all"] for r in rows), sum(r["trusted"] for r in rows)
    weights, prior = [0.0] * buckets, buckets / 100
    for row in rows:
        # The corpus shares count as a few n-grams, so that buckets without trusted ones have bounded weights.
        base = row["all"] / every
        weights[row["bucket"]] = round(math.log((row["trusted"] + prior * base) / (trusted_n + prior) / base), 4)
    return weights


def trusted_score(documents: DataFrame, weights: list[float]) -> DataFrame:
    """``documents`` with ``score``, the mean weight of a text's n-grams (0 without any)."""
    table = F.split(F.lit(" ".join(map(str, weights))), " ").cast("array<double>")
    total = F.aggregate("buckets", F.lit(0.0), lambda s, b: s + F.get(table, b))
    return documents.transform(_with_buckets, len(weights)).withColumn(
        "score", total / F.greatest(F.size("buckets"), F.lit(1))).drop("buckets")


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    kept_from: float = KEPT_FROM,
) -> DataFrame:
    """Counts, likelihood-ratio score and verdict for every row of ``documents``.

    A document fails the base rules with fewer than ``LEAST_WORDS`` words or with
    more than ``MOST_REPEATED_PERCENT`` of them in repeated windows; it is kept if
    it passes them and its score reaches ``kept_from``.  Trusted are all documents
    labelled 1.  Without labels all weights are equal.
    """
    texts = only(documents, id=id_column, text=text_column)
    trusted = only(labels, id=id_column, good=label_column).where("good = 1 and id is not null").select("id").distinct()
    scored = trusted_score(text_counts(texts), ratio_weights(texts, trusted))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.drop("text").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= kept_from)).withColumnRenamed("id", id_column)
