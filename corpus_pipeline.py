"""Training corpus from raw documents: good quality, no near copies, no repeated or benchmark passages, packed.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where docs
is what the step before kept and folder holds the other tables, and returns a
DataFrame; all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm import contamination, near_duplicates, packing, quality_classifier, repeated_passages
from wattcast.llm.components import written
from wattcast.llm.corpus import read_corpus_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    model = quality_classifier.fit_quality_model(docs, read_corpus_table(spark, folder, "labels"))
    return docs.where(quality_classifier.quality_score(model)("text") >= quality_classifier.KEPT_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those with nothing left go."""
    return repeated_passages.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark passages."""
    return contamination.drop_contaminated(docs, read_corpus_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed length, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
