"""A corpus made ready for training: toxic documents, near-duplicates, repeated
passages and benchmark leaks go, and the rest is mixed by source.

Each stage reads what the one before wrote, so a run that breaks off loses the
work of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.contamination import drop_contaminated
from spendlake.llm.mixing import mix_sources
from spendlake.llm.repeated_spans import without_repeats
from spendlake.llm.simhash import drop_near_duplicates
from spendlake.llm.tables import load, stored
from spendlake.llm.toxicity import drop_toxic

SHINGLE_WORDS = 3
MAX_BITS = 3


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't read as toxic."""
    return drop_toxic(docs, load(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)


def remove_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without passages that an earlier one has; n_chars follows the text."""
    return without_repeats(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in their target shares, shuffled, with the number of each copy."""
    return mix_sources(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_spans", remove_repeated_spans),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
