"""Corpus jobs over a folder of tables (``documents``, ``labels``, ``pages``,
``benchmark``, ``embeddings``), each with the operators' usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.contamination import benchmark_overlaps
from spendlake.llm.exact_duplicates import find_duplicates
from spendlake.llm.licenses import scan_licenses
from spendlake.llm.mixing import mix_sources
from spendlake.llm.neighbours import nearest_vectors
from spendlake.llm.page_text import extract_pages
from spendlake.llm.recurrent_lm import score_documents
from spendlake.llm.repeated_spans import remove_repeats
from spendlake.llm.simhash import near_duplicates
from spendlake.llm.tables import load
from spendlake.llm.toxicity import score_toxicity

QUERY_STEP = 50


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document by word counts and by the recurrent model."""
    return score_documents(load(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and how much of the passage agrees."""
    return benchmark_overlaps(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones: sizes, and a digest of the rest."""
    found = remove_repeats(load(spark, folder, "documents").select("doc_id", "text"))
    return found.select("rest.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(load(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return score_toxicity(load(spark, folder, "documents"), load(spark, folder, "labels"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(load(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = load(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents replicated and thinned to flatter source shares, and shuffled."""
    return mix_sources(load(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicates(load(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document, of those with equal texts."""
    return find_duplicates(load(spark, folder, "documents"))
