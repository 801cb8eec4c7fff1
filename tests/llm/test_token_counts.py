"""Test that token counts summed over pre-tokens match tokenizing each document in full."""

import os
import random

import pytest
import sentencepiece

from tarnhouse.llm import jobs
from tarnhouse.llm.token_counts import count_tokens
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import to_multiset, read_rows


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


def expected_token_counts(model_path, rows):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]


@pytest.mark.parametrize("common_pretokens", [0, 200])
def test_counts_match_tokenizer_for_both_join_strategies(
    spark, as_if_large, model_path, common_pretokens
):
    rng = random.Random(1)
    parts = ["  ", " " * 17, "\r\n", "the", "ing", *" \n\t▁é€漢😀.7"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(1, 30))), "web")
        for n in range(300)
    ]
    rows += [
        (300 + n, generate_text(n, 200), "web") for n in range(20)
    ] + edge_case_rows()
    counts_df = count_tokens(
        create_documents_df(spark, rows), model_path, common_pretokens
    )
    assert to_multiset(counts_df) == to_multiset(
        expected_token_counts(model_path, rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", None)]])
def test_empty_table_or_empty_text(spark, model_path, rows):
    assert to_multiset(
        count_tokens(create_documents_df(spark, rows), model_path)
    ) == to_multiset(expected_token_counts(model_path, rows))


def test_job_counts_tokens_per_document(spark, data_root, model_path):
    data_dir = f"{data_root}/sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (*row, row[2] > 4096) for row in expected_token_counts(model_path, rows)
    ]
    assert to_multiset(jobs.document_tokens(spark, data_dir)) == to_multiset(expected)
