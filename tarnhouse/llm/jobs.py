"""Jobs that apply one operator to a full corpus table and return per-row results.

Each takes a Spark session and a directory with one ``{name}.parquet`` per ``corpus.SCHEMAS`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.llm import pii
from tarnhouse.llm.bottom_k import SimilarityConfig
from tarnhouse.llm.corpus import load
from tarnhouse.llm.decontamination import contamination_report
from tarnhouse.llm.mixing import Mixture, mix_sources
from tarnhouse.llm.near_duplicates import find_near_duplicates
from tarnhouse.llm.pii_examples import generate_synthetic_examples
from tarnhouse.llm.quality import score_quality
from tarnhouse.llm.token_counts import count_tokens
from tarnhouse.llm.toxicity import fit_toxicity, score_toxicity
from tarnhouse.llm.url_filter import build_index, classify_urls

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Assigned round-robin to the sources, sorted by code point with nulls last.
SOURCE_WEIGHTS = [3, 1, 2]
URL_RULES = """
    VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, with match offsets."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return contamination_report(docs, benchmark)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the weighted quality rules."""
    return score_quality(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        "array_join(rejected_by, ',') AS rejected_by",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(load(spark, data_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    tagger = pii.train_tagger(generate_synthetic_examples(spark))
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return pii.find_personal_data(load(spark, data_dir, "documents"), tagger).select(
        "doc_id",
        *[
            count_spans(base_spans, kind).alias(f"n_{kind}")
            for kind in pii.BASE_RECOGNIZERS
        ],
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out about 20% of the labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = load(spark, data_dir, "documents")
    model = fit_toxicity(docs, load(spark, data_dir, "labels").where(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5x the corpus size, weighted by ``SOURCE_WEIGHTS``, capped at 2 epochs."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(SOURCE_WEIGHTS), source_index % len(SOURCE_WEIGHTS))
    return mix_sources(docs, weight, total_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return training_mixture(load(spark, data_dir, "documents")).usage()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85 on three-word shingles)."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(load(spark, data_dir, "documents"), config)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``. Pages that match no rule are allowed."""
    return classify_urls(
        load(spark, data_dir, "pages"), build_index(spark.sql(URL_RULES))
    )
