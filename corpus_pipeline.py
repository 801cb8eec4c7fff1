"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All stages except the last preserve the input columns, so extra columns pass through
regardless of their names. See each stage's operator for how it handles null, empty and very long
texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm import pii
from tarnhouse.llm.corpus import load
from tarnhouse.llm.decontamination import drop_contaminated
from tarnhouse.llm.jobs import training_mixture
from tarnhouse.llm.near_duplicates import drop_near_duplicates
from tarnhouse.llm.pii_examples import generate_synthetic_examples
from tarnhouse.llm.quality import filter_quality_documents
from tarnhouse.runtime import run_steps


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty texts."""
    return filter_quality_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Keeps one row per group, with the smallest id. Rows with no words or no id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted = pii.redact(docs, pii.train_tagger(generate_synthetic_examples(spark)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return text chunks to read in ``slot``, ``offset`` order. Texts with no words are skipped."""
    return training_mixture(docs).texts()


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents, writing each result to the shared directory as Parquet.

    To limit storage use, a stage's output is deleted once the next stage has written its own.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_steps(load(spark, sf_dir, "documents"), steps)
