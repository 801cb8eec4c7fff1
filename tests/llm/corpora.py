"""Small test corpora. All text, people and credentials are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string, source string"
# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "score",
    "spans",
    "of",
    "row",
    "row_key",
    "content",
    "words",
    "matches",
    "n_words",
    "host",
    "best",
    "turn",
    "document",
    "toxic",
    "is_chosen",
    "text_hash",
    "_salt",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
_FUNCTION_WORDS = "the of and to in is it".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate deterministic text of ``num_words`` synthetic words, several sentences per line."""
    rng = random.Random(seed)
    parts = []
    for n in range(1, num_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if n % 3 == 2 else word
        parts.append(word.capitalize() if n % 9 == 1 else word)
        parts.append(
            "."
            if n == num_words
            else ".\n" if n % 27 == 0 else ". " if n % 9 == 0 else " "
        )
    return "".join(parts)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\x0b\x0c\r",
    "one",
    "One  two",
    " a b c a b c ",
    "a\n\na\n \n \na \na",
    "ÉCOLE école İ ẞ 漢字 😀 a\u00a0b\u2028c",
    "\x00 nul\x00",
    "▁ ▁x▁▁y <s> </s> <unk>  ",
    "x" * 70_000,
    "la " * 5_000,
    generate_text("long", 30_000),
]


def edge_case_rows(first_id=9_000):
    """Return rows with null, empty and long text, null IDs and sources, and duplicate rows and IDs."""
    rows = [
        (first_id + n, text, None if n % 3 else "odd")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (first_id - 1, generate_text("repeated", 80), "odd")
    duplicate_id_rows = [
        (first_id - 2, generate_text(f"same id {n}", 60 + n), "odd") for n in range(2)
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text("no id", 70), None),
        (None,) * 3,
    ]


def add_conflicting_columns(df):
    return df.select(
        "*",
        *[F.create_map(F.lit(1), F.lit(2)).alias(name) for name in CONFLICTING_COLUMNS],
    )


def create_documents_df(spark, rows):
    """Create a three-partition DataFrame with ``DOCS_SCHEMA`` plus ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows).repartition(3))
