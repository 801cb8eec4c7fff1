"""Test that each pipeline stage feeds the next, using a corpus with one injected case per stage."""

import pytest

import corpus_pipeline
from tarnhouse.runtime import materialize
from tests.llm.corpora import (
    DOCS_SCHEMA,
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [(n, generate_text(n, 120), f"source{n % 3}") for n in range(30)]
# Synthetic cases: low-quality text, a near duplicate, benchmark contamination and an email address.
DIRTY_ROWS = [
    (100, generate_text(100, 120).replace(" ", "### "), "source0"),
    (101, f"{CLEAN_ROWS[4][1]} Indeed.", "source0"),
    (102, f"{generate_text(102, 120)} {BENCHMARK_ITEM}", "source0"),
    (103, f"{generate_text(103, 120)} Write to kim@example.org today.", "source0"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, data_dir):
    docs_df = create_documents_df(
        spark, CLEAN_ROWS + DIRTY_ROWS + edge_case_rows()
    ).selectExpr("*", "0L AS n_chars")
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage.append(
            [
                row.doc_id
                for row in docs_df.where("doc_id < 200").orderBy("doc_id").collect()
            ]
        )
    assert ids_by_stage == [
        [*range(30), *remaining]
        for remaining in ([101, 102, 103], [102, 103], [103], [103])
    ]
    redacted = docs_df.where("doc_id = 103").first()
    assert redacted.text.endswith("Write to [EMAIL] today.")
    assert redacted.n_chars == len(redacted.text)

    segments = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    total_words = sum(len(split_words(row.text)) for row in docs_df.collect())
    assert sum(len(split_words(segment.text)) for segment in segments) == pytest.approx(
        1.5 * total_words, abs=3
    )


@pytest.mark.parametrize(
    "rows, mixed", [([], set()), (CLEAN_ROWS[:5] + DIRTY_ROWS[1:3], set(range(5)))]
)
def test_pipeline_runs_end_to_end(spark, data_dir, rows, mixed):
    docs_df = create_df(
        spark, DOCS_SCHEMA, [(doc_id, text, "web") for doc_id, text, _ in rows]
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    assert {
        segment.doc_id for segment in corpus_pipeline.run(spark, data_dir).collect()
    } == mixed
