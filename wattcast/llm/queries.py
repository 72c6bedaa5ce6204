"""Named corpus reports: functions of (spark, folder) over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm import (
    contamination,
    license_scan,
    near_duplicates,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    repeated_passages,
    similar_vectors,
    url_filter,
)
from wattcast.llm.corpus import read_corpus_table

#: Web addresses to take or leave: host, start of the path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding passages of the benchmark, with the items found."""
    return contamination.contamination_report(
        read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the ids is held out from learning."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.fit_quality_model(documents, read_corpus_table(spark, folder, "labels").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= quality_classifier.KEPT_FROM).cast("int"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likelihood ratio against trusted text and verdict of each document."""
    return quality_rules.apply_quality_rules(
        read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "labels"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that already stand in an earlier one, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return repeated_passages.remove_repeated_passages(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document went in the packed sequences."""
    return packing.packing_report(read_corpus_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return read_corpus_table(spark, folder, "pages").select(
        "page_id", "url", page_text.extract_main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of each document, by fixed phrases and by templates."""
    found = license_scan.find_licenses(read_corpus_table(spark, folder, "documents"))
    starts = F.transform("places", lambda p: p["word"])
    base = F.transform("places", lambda p: p["label"])
    more = F.transform("blocks", lambda b: b["label"])
    contained = F.array_max(F.transform("blocks", lambda b: b["contained"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(contained, F.lit(0.0))).alias("score"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, named by their smallest id."""
    return near_duplicates.near_duplicate_groups(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each web page is allowed, and by which rule; without one, the site's name decides."""
    pages = read_corpus_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, url_filter.unwanted_sites(pages))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings of one label, of which the one with the smallest id is kept."""
    return similar_vectors.group_similar_vectors(read_corpus_table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
