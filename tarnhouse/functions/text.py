"""Text normalisation. Column functions accept a column or a column name and preserve nulls."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters replaced with an underscore when converting to snake case.
SNAKE_CASE_SEPARATORS = " /.\\-"

# Street type abbreviations and their expansions.
STREET_ABBREVIATIONS = {"r": "rue", "av": "avenue", "bd": "boulevard", "pl": "place"}


def snake_case(text: Column | str) -> Column:
    """Lowercase and replace each separator with an underscore, without trimming or collapsing."""
    return F.translate(
        F.lower(text), SNAKE_CASE_SEPARATORS, "_" * len(SNAKE_CASE_SEPARATORS)
    )


def snake_case_name(name: str) -> str:
    """Apply the :func:`snake_case` conversion to a Python string."""
    return name.lower().translate(dict.fromkeys(map(ord, SNAKE_CASE_SEPARATORS), "_"))


def to_snake_case_df(df: DataFrame) -> DataFrame:
    """Convert all column names and all string column values to snake case."""
    renamed = df.toDF(*map(snake_case_name, df.columns))
    string_columns = [name for name, dtype in renamed.dtypes if dtype == "string"]
    return renamed.withColumns({name: snake_case(name) for name in string_columns})


def trim_lower(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return F.lower(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim, lowercase and strip accents for case- and accent-insensitive comparison."""
    accented, unaccented = _build_accent_mapping()
    return F.regexp_replace(
        F.translate(trim_lower(text), accented, unaccented), r"\p{M}", ""
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return lowercase characters that decompose into a base and combining marks, and their bases.

    Spark has no Unicode normalisation, so precomposed accents are removed with ``translate``.
    """
    accent_map = {}
    for character in map(chr, range(0x80, 0x10000)):
        base, *marks = unicodedata.normalize("NFD", character)
        if marks and character == character.lower():
            if all(unicodedata.category(mark).startswith("M") for mark in marks):
                accent_map[character] = base
    return "".join(accent_map), "".join(accent_map.values())


def letters_only(text: Column | str) -> Column:
    """Strip accents, lowercase and keep only the letters a to z."""
    return F.regexp_replace(normalize_text(text), "[^a-z]", "")


def digits_only(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Unlike ``nullif``, this evaluates its argument only once."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def clean_email(text: Column | str) -> Column:
    """Trim and lowercase an email address, or return null if it has no ``@``."""
    return F.when(F.contains(text, F.lit("@")), trim_lower(text))


def normalize_street(text: Column | str) -> Column:
    """Lowercase an address, collapse separators to single spaces and expand street types."""
    street = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    street = F.regexp_replace(street, r"[, \t\r\n\u00A0]+", " ")
    for abbreviation, expansion in STREET_ABBREVIATIONS.items():
        street = F.regexp_replace(street, rf" {abbreviation}\.?(?= )", f" {expansion}")
    return empty_to_null(F.trim(street))
