"""The operators of this package over the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import chunk_dedup, cross_entropy, decontaminate, fingerprint, jaccard_join, kd_search, mixture, page_text, quality, repeated_bytes, toxicity
from cumulus.llm.features import held_out
from cumulus.sources.tables import read_table


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"), size=3, percent=90)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in test items, and in which."""
    found = decontaminate.overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with later copies of repeated passages cut from their texts."""
    return chunk_dedup.without_repeats(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts, with their likeness."""
    return fingerprint.fingerprints(read_table(spark, folder, "documents"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the bytes of repeated 200-byte strings."""
    return repeated_bytes.remaining(read_table(spark, folder, "documents"), length=200)


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.page_texts(read_table(spark, folder, "pages"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3 in turn takes of each document."""
    return mixture.taken_words(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from confirmed examples and unlabelled text."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, from 0 (low quality) over 1 (toxic) to 2 (good)."""
    return quality.grades(read_table(spark, folder, "documents"), quality.ratings(read_table(spark, folder, "labels")), top=2)


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like text labelled good than like the whole corpus."""
    good = quality.ratings(read_table(spark, folder, "labels")).where("grade = 2").where(~held_out())
    return cross_entropy.loss_differences(read_table(spark, folder, "documents"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return kd_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
