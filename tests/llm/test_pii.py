"""Check base PII spans against reference regexes, and the CRF against brute force and held-out data.

All addresses, numbers and names in these tests are synthetic.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tarnhouse.llm import jobs
from tarnhouse.llm.crf import (
    MAX_SEQUENCE_WORDS,
    PackedSequences,
    Span,
    forward_backward,
    viterbi,
)
from tarnhouse.llm.pii import find_personal_data, redact, train_tagger
from tarnhouse.llm.pii_examples import SCHEMA, generate_synthetic_examples
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import to_multiset, create_df, read_rows

PII_TYPES = ("email", "ip", "card", "phone")
LONG_RUNS = "7" * 200_000 + " " + "x" * 200_000


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def expected_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        weighted = [
            digit * (1 + n % 2)
            for n, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(n - 9 * (n > 9) for n in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    sequences = PackedSequences(pa.array(["a b c\nd", "", "e f g h i\n\nj k"]))
    emissions = rng.normal(size=(3, 11))
    transitions = rng.normal(size=(3, 3))
    best_tags, log_partition, marginals = [], 0, []
    for positions in (range(3), range(3, 4), range(4, 9), range(9, 11)):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        path_scores = emissions[paths, positions].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        best_tags += paths[path_scores.argmax()].tolist()
        log_partition += np.log(np.exp(path_scores).sum())
        marginals += (
            np.exp(path_scores) @ (paths == 1) / np.exp(path_scores).sum()
        ).tolist()

    packed_emissions = emissions[:, sequences.order]
    assert (
        viterbi(packed_emissions, transitions, sequences).tolist()
        == np.array(best_tags)[sequences.order].tolist()
    )
    actual_log_partition, actual_marginals, transition_counts = forward_backward(
        packed_emissions, transitions, sequences
    )
    assert actual_log_partition == pytest.approx(
        log_partition
    ) and transition_counts.sum() == pytest.approx(11 - 4)
    assert actual_marginals[1] == pytest.approx(np.array(marginals)[sequences.order])


def test_tags_held_out_sentences_with_exact_span_boundaries(spark, tagger):
    held_out = generate_synthetic_examples(spark, count=1_000, seed=1).collect()
    expected = {
        (n, Span(*span)) for n, row in enumerate(held_out) for span in row.spans
    }
    predictions = tagger.find_spans(pa.array([row.text for row in held_out]))
    actual = {(n, span) for n, spans in enumerate(predictions) for span in spans}
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_detects_span_across_chunk_boundary_in_long_line(tagger):
    text = "word " * (MAX_SEQUENCE_WORDS - 2) + "Dr. Alice Moreau" + " word" * 1_000_000
    [[span]] = tagger.find_spans(pa.array([text]))
    assert (span.kind, text[span.start : span.end]) == ("name", "Alice Moreau")


def test_base_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(5)
    parts = [
        "a",
        "_b",
        "@",
        "@x.y",
        ".",
        "-",
        " ",
        "+",
        "+1 (",
        ")",
        "é",
        "\n",
        "1",
        "0255",
        "256",
    ]
    parts += ["10.0.0.1", "4111 1111 1111 1111", "555-0100", "4111111111111111"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(1, 25))), "web")
        for n in range(1_500)
    ]
    spans_by_doc = dict(
        find_personal_data(create_documents_df(spark, rows), tagger).collect()
    )
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= set(
        PII_TYPES
    )
    for doc_id, text, _ in rows:
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.is_base
        ] == expected_base_spans(text), text


def test_redacts_pii_including_names_and_preserves_clean_and_edge_case_rows(
    spark, tagger
):
    redactions = {
        "é😀 Ask Dr. Alice Moreau, or call (415) 555-0100.": (
            "é😀 Ask Dr. [NAME], or call [LOCAL_PHONE]."
        ),
        "He lives at 12 Maple Street with tom@example.org": "He lives at [ADDRESS] with [EMAIL]",
        "ring +1 (415) 555-0100 or 10.0.0.1@example.org": "ring [PHONE] or [EMAIL]",
        f"{LONG_RUNS} a@b.c 1.2": f"{LONG_RUNS} [EMAIL] 1.2",
    }
    clean_texts = [
        "Licensed under the Apache License, Version 2.0.",
        *(generate_text(n, 300) for n in range(30)),
    ]
    rows = [
        (n, text, "web") for n, text in enumerate([*redactions, *clean_texts])
    ] + edge_case_rows()
    docs_df = create_documents_df(spark, rows)
    redacted_df = redact(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text, _ in rows]
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(expected)


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", [None, (None, 0, 1)])]]
)
def test_detects_only_base_spans_without_valid_training_examples(spark, examples):
    untrained_tagger = train_tagger(create_df(spark, SCHEMA, examples))
    docs_df = create_documents_df(spark, [(1, "Mr. Smith, a@b.c", "web")])
    assert find_personal_data(docs_df, untrained_tagger).first().spans == [
        ("email", 11, 16, True)
    ]
    assert find_personal_data(
        create_documents_df(spark, []), untrained_tagger
    ).isEmpty()


def test_job_counts_and_hashes_base_spans_per_document(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = []
    for row in read_rows(data_dir, "documents"):
        spans = expected_base_spans(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    report = jobs.personal_data(spark, data_dir).collect()
    assert to_multiset([row[:6] for row in report]) == to_multiset(expected)
    assert sum(bool(row.spans) and not any(row[1:5]) for row in report) <= 2
