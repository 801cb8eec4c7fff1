"""Check secret candidates against a reference regex, and evaluate the forest on held-out findings.

All keys and passwords in these tests are synthetic random strings.
"""

import random
import re
import string

import pytest

from tarnhouse.llm.secret_scan import (
    features,
    find_candidates,
    scan_for_secrets,
    train_forest,
)
from tests.llm.corpora import edge_case_rows, add_conflicting_columns
from tests.support import to_multiset, create_df, get_query_plan

FILES_SCHEMA = "doc_id long, text string, path string"
FINDINGS_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)


def generate_findings(seed, count):
    """Generate labeled findings. Each false-positive type differs from a secret in one feature group."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
        )
        words = rng.sample(
            ["get", "Default", "User", "Token", "Request", "Handler", "Config"], 5
        )
        secret = ("src/app.py", rng.choice(['api_key = "', "TOKEN="]), key, '"', True)
        rows.append(
            rng.choice(
                [
                    secret,
                    secret,
                    ("tests/app.py", *secret[1:4], False),
                    (secret[0], 'checksum = "', key, '"', False),
                    (*secret[:2], "".join(words), '"', False),
                    (*secret[:2], key * 20, '"', False),
                ]
            )
        )
    return rows


@pytest.fixture(scope="module")
def forest(spark):
    invalid_rows = [
        (*[None] * 4, True),
        ("a", "b", "c", "d", None),
        (None, None, "", None, False),
    ]
    return train_forest(
        create_df(spark, FINDINGS_SCHEMA, generate_findings(0, 600) + invalid_rows),
        trees=10,
    )


def test_classifies_held_out_findings(spark, forest):
    scored_df = forest.score(
        create_df(spark, FINDINGS_SCHEMA, generate_findings(1, 400))
    )
    assert (
        scored_df.selectExpr("avg(int((probability >= 0.5) = is_secret))").first()[0]
        > 0.97
    )


def test_extracts_candidate_features(spark):
    finding_df = create_df(
        spark,
        FINDINGS_SCHEMA,
        [("docs/.env", 'my_token = "', "userXq99", '" # sha', None)],
    )
    actual = finding_df.select(
        *[column.alias(name) for name, column in features().items()]
    ).first()
    assert actual.asDict() == {
        "length": 8,
        "class_changes": 4 / 8,
        "letter_digit_changes": 1 / 8,
        "case_changes": 1 / 8,
        "vowel_changes": 3 / 8,
        "repeats": 1 / 8,
        "digits": 2 / 8,
        "hex_digits": 3 / 8,
        "separators": 0,
        "dictionary": 4 / 8,
        "sample_path": True,
        "generated_path": False,
        "settings_path": True,
        "assigned": True,
        "named_as_secret": True,
        "named_as_harmless": False,
        "secret_words_near": 1,
        "harmless_words_near": True,
    }


def test_candidates_and_offsets_match_reference_regex(spark):
    rng = random.Random(2)
    parts = [
        "key",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "é😀",
        "abcdefgh",
        "A1b2C3d4E5f6G7h8",
        "=",
        "/",
        "!",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=30)), "a.py") for n in range(200)
    ] + edge_case_rows()
    rows += [rows[0], (None, "k" * 16 + " x=12345678 " * 3_000, None)]
    pattern = (
        r"""[=:] ?["']?((?!/)[^\s"'=:@,;&<>()]{8,}=?=?)|([A-Za-z0-9_+/-]{16,}=?=?)"""
    )
    expected = [
        (doc_id, *match.span(match.lastindex), match[match.lastindex])
        for doc_id, text, _ in set(rows)
        for match in re.finditer(pattern, text or "")
    ]
    candidates_df = find_candidates(
        add_conflicting_columns(create_df(spark, FILES_SCHEMA, rows))
    )
    assert to_multiset(
        candidates_df.select("doc_id", "start", "end", "candidate")
    ) == to_multiset(expected)


def test_scan_reports_secret_without_exposing_value_or_using_udfs(spark, forest):
    key = "q8ZrT2mVx0LpW7cYb4NsK9dJh3Gf"
    text = (
        f'checksum = "{key[::-1]}"\napi_key = "{key}"\nTOKEN=getDefaultUserRequestToken'
    )
    report_df = scan_for_secrets(
        create_df(spark, FILES_SCHEMA, [(1, text, "src/main.py")]), forest
    )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(report_df))
    rows = report_df.collect()
    assert [text[row.start : row.end] for row in rows if row.is_secret] == [key]
    assert len(rows) == 3 and key not in str(rows)


def test_empty_tables(spark):
    untrained_forest = train_forest(create_df(spark, FINDINGS_SCHEMA, []))
    assert (
        scan_for_secrets(
            create_df(spark, FILES_SCHEMA, [(1, "x" * 20, None)]), untrained_forest
        )
        .first()
        .is_secret
    )
    assert scan_for_secrets(
        create_df(spark, FILES_SCHEMA, []), untrained_forest
    ).isEmpty()
