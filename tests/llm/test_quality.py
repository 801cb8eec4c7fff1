"""Check quality metrics against brute force, and test filtering on clean and corrupted text."""

from collections import Counter
from pathlib import Path

from tarnhouse.llm import jobs
from tarnhouse.llm.corpus import load
from tarnhouse.llm.quality import (
    RULES,
    Rule,
    fit_rules,
    filter_quality_documents,
    score_quality,
)
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, to_multiset, get_query_plan

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

CLEAN_ROWS = [(n, generate_text(n, 60 + 3 * n), "web") for n in range(120)]
# Synthetic low-quality text: symbol-heavy, pipe-delimited and uppercase variants of clean prose.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "$$$ "),
    lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    lambda text: text.upper().replace(" ", "!! "),
)
LOW_QUALITY_ROWS = [
    (200 + n, TEXT_CORRUPTIONS[n % 3](generate_text(-n, 150)), "web") for n in range(21)
]


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_scores_and_filters_clean_corrupted_and_edge_case_rows(spark):
    rows = CLEAN_ROWS + LOW_QUALITY_ROWS + edge_case_rows()
    expected = [
        (
            doc_id,
            *metrics,
            not metrics[-1] and (doc_id, text, source) not in LOW_QUALITY_ROWS,
        )
        for doc_id, text, source in rows
        for metrics in [expected_base_metrics(text)]
    ]
    docs_df = create_documents_df(spark, rows)
    assert to_multiset(
        score_quality(docs_df).select(*BASE_COLUMNS, "kept")
    ) == to_multiset(expected)

    filtered_df = filter_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [row[:1] for row in expected if row[-1]]
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    assert filter_quality_documents(
        create_documents_df(spark, CLEAN_ROWS)
    ).count() == len(CLEAN_ROWS)


def test_downweights_uninformative_rule(spark):
    rules = {**RULES, "guess": Rule("n_words % 2 = 0", "n_words % 2 = 1")}
    docs_df = create_documents_df(spark, CLEAN_ROWS + LOW_QUALITY_ROWS)
    model = fit_rules(docs_df, rules)
    assert model.accuracies["guess"] < 0.6 < 0.9 < model.accuracies["stop_words"]
    filtered_df = filter_quality_documents(docs_df, rules, model=model)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [row[:1] for row in CLEAN_ROWS]
    )


def test_empty_table(spark):
    assert score_quality(create_documents_df(spark, [])).isEmpty()


def test_job_matches_sql_and_quality_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    report_df = jobs.document_quality(spark, data_dir)
    sql = (
        Path(jobs.__file__)
        .with_name("sql")
        .joinpath("quality_measures.sql")
        .read_text()
    )
    assert_matches_sql(report_df.select(*BASE_COLUMNS), data_dir, sql)
    labeled_df = report_df.where("NOT base_failed").join(
        load(spark, data_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_filtering_does_not_shuffle(spark, data_root):
    docs_df = load(spark, f"{data_root}/sf0.001", "documents")
    assert "Exchange" not in get_query_plan(filter_quality_documents(docs_df))
