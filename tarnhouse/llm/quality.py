"""Quality filtering with weak supervision: a label model combines the votes of heuristic rules.

Requiring every rule to pass drops any good text that fails a single brittle rule. Instead, each
rule accepts, rejects or abstains. Rule accuracies are estimated without labels from their agreement
across the corpus, and each document is scored by its posterior probability of being good.

Each input row produces one output row, so null and duplicate ids pass through unchanged. Null texts
are treated as empty, texts are measured without truncation, and empty input produces empty output.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import apply_to_text, struct_array
from tarnhouse.llm.label_model import LabelModel, fit_label_model, vote
from tarnhouse.llm.words import (
    CONTINUATION_BYTES,
    SPACE_BYTES,
    WordOffsets,
    byte_class,
    window_coverage_mask,
    find_sorted,
    hash_ranges,
    hash_with_tags,
)
from tarnhouse.runtime import materialize

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_letters",
    "n_capitals",
    "n_stop_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_marked_words",
)
REPEAT_WINDOW = 3
# Hard filter for texts too short or repetitive to train on, regardless of rule votes.
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be at by this are from have
    der die das und ist zu den mit von nicht auf für sich ein eine
    de la le les et des un une du que est pour dans par sur au avec pas
    el los las y en por con para se del no su al es lo
"""

_WORD_CHARS = byte_class(set(range(256)) - {*SPACE_BYTES, *CONTINUATION_BYTES})
_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
# Non-ASCII letters are identified by UTF-8 lead byte, excluding 0xE2 (the symbol blocks).
_LETTERS = byte_class({*string.ascii_letters.encode(), *range(0xC3, 0xEE)} - {0xE2})
_SENTENCE_ENDS = byte_class(b".!?\"'")
_PUNCTUATION = byte_class(string.punctuation.encode())


@dataclass(frozen=True)
class Rule:
    """Accept and reject SQL predicates over ``METRICS``. The rule abstains if neither is true."""

    accept: str
    reject: str


def _max_ratio_rule(
    numerator: str, denominator: str, accept_below: float, reject_above: float
) -> Rule:
    return Rule(
        f"{numerator} < {accept_below}D * {denominator}",
        f"{numerator} > {reject_above}D * {denominator}",
    )


def _min_ratio_rule(
    numerator: str, denominator: str, accept_above: float, reject_below: float
) -> Rule:
    return Rule(
        f"{numerator} > {accept_above}D * {denominator}",
        f"{numerator} < {reject_below}D * {denominator}",
    )


RULES = {
    "word_length": Rule(
        "try_divide(word_chars, n_words) BETWEEN 3.5 AND 9",
        "try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
    ),
    "symbols": _max_ratio_rule("n_symbols", "n_words", 0.03, 0.1),
    "marked_words": _max_ratio_rule("n_marked_words", "n_words", 0.35, 0.45),
    "capitals": _max_ratio_rule("n_capitals", "n_letters", 0.15, 0.4),
    "duplicate_lines": _max_ratio_rule("n_dup_lines", "n_lines", 0.15, 0.3),
    "repeated_phrases": _max_ratio_rule("n_repeat_words", "n_words", 0.2, 0.35),
    "doubled_words": _max_ratio_rule("n_doubled_words", "n_words", 0.04, 0.1),
    "letters": _min_ratio_rule("n_letters", "word_chars", 0.88, 0.85),
    "stop_words": _min_ratio_rule("n_stop_words", "n_words", 0.1, 0.05),
    "ended_lines": _min_ratio_rule("n_ended_lines", "n_lines", 0.7, 0.4),
    # Vocabulary size follows a power law in text length (Heaps' law), so compare logarithms.
    "vocabulary": _min_ratio_rule("ln(n_distinct_words)", "ln(n_words)", 0.8, 0.7),
}


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute ``METRICS`` for each text. ``n_marked_words`` counts words ending in punctuation."""
    words = WordOffsets(texts)
    hashes = words.hashes()
    line_starts, line_ends, words_per_line = words.lines()
    last_word_indices = np.cumsum(words_per_line) - 1
    line_rows = words.rows[last_word_indices]
    line_hashes = hash_ranges(words.raw, line_starts, line_ends)
    stop_word_hashes = np.sort(WordOffsets(pa.array([STOP_WORDS])).hashes())
    doc_word_keys = hash_with_tags(hashes, words.rows)

    def count_distinct(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        duplicate_indices = order[1:][keys[order[1:]] == keys[order[:-1]]]
        return words.per_text(rows) - words.per_text(rows[duplicate_indices])

    return struct_array(
        n_words=words.counts,
        word_chars=words.count_bytes(_WORD_CHARS),
        n_symbols=words.count_bytes(_SYMBOLS),
        n_dup_lines=words.per_text(line_rows)
        - count_distinct(hash_with_tags(line_hashes, line_rows), line_rows),
        n_repeat_words=words.per_text(words.rows[_in_repeated_window(words, hashes)]),
        n_lines=words.per_text(line_rows),
        n_ended_lines=words.per_text(
            line_rows[words.mask(_SENTENCE_ENDS)[words.ends[last_word_indices] - 1]]
        ),
        n_letters=words.count_bytes(_LETTERS),
        n_capitals=words.count_bytes(_CAPITALS),
        n_stop_words=words.per_text(
            words.rows[find_sorted(stop_word_hashes, hashes) >= 0]
        ),
        n_distinct_words=count_distinct(doc_word_keys, words.rows),
        n_doubled_words=words.per_text(
            words.rows[1:][doc_word_keys[1:] == doc_word_keys[:-1]]
        ),
        n_marked_words=words.per_text(
            words.rows[words.mask(_PUNCTUATION)[words.ends - 1]]
        ),
    )


def _in_repeated_window(words: WordOffsets, hashes: np.ndarray) -> np.ndarray:
    starts, window_hashes = words.windows(hashes, REPEAT_WINDOW)
    window_hashes = hash_with_tags(window_hashes, words.rows[starts])
    sorted_hashes = np.sort(window_hashes)
    repeated = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    return window_coverage_mask(
        starts[find_sorted(repeated, window_hashes) >= 0], REPEAT_WINDOW, len(hashes)
    )


def fit_rules(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> LabelModel:
    """Estimate the accuracy of each rule from its votes on every ``text`` in ``docs``."""
    return fit_label_model(_with_metrics(docs), _build_rule_votes(rules))


def score_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``kept`` and ``p_good`` for each row.

    ``rejected_by`` lists the rules that voted against the document. Texts are read once, and only
    the vote pattern counts are shuffled.
    """
    metrics_df = materialize(_with_metrics(docs, "doc_id"))
    return _with_quality_scores(
        metrics_df,
        rules,
        fit_label_model(metrics_df, _build_rule_votes(rules)),
        min_probability,
    )


def filter_quality_documents(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`score_quality`, preserving all columns.

    Texts are never shuffled. They are read twice, or once given a ``model`` from :func:`fit_rules`.
    """
    metrics_df = _with_metrics(docs, F.struct("*").alias("document"))
    scored = _with_quality_scores(
        metrics_df, rules, model or fit_rules(docs, rules), min_probability
    )
    return scored.where("kept").select("document.*")


def _with_metrics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    metrics = apply_to_text(
        measure_texts, ", ".join(f"{name} long" for name in METRICS)
    )
    return (
        docs.select(*passthrough_cols, metrics.alias("of"))
        .select("*", "of.*")
        .drop("of")
    )


def _build_rule_votes(rules: Mapping[str, Rule]) -> dict[str, Column]:
    return {name: vote(rule.accept, rule.reject) for name, rule in rules.items()}


def _with_quality_scores(
    metrics_df: DataFrame,
    rules: Mapping[str, Rule],
    model: LabelModel,
    min_probability: float,
) -> DataFrame:
    votes = _build_rule_votes(rules)
    rejections = [F.when(rule_vote < 0, name) for name, rule_vote in votes.items()]
    scored = metrics_df.select(
        "*",
        F.expr(BASE_FAILED).alias("base_failed"),
        model.posterior(votes).alias("p_good"),
        F.array_compact(F.array(*rejections)).alias("rejected_by"),
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
    )
