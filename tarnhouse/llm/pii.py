"""Detect and redact PII using validated regex matches and a conditional random field (CRF).

Regexes detect the base spans, which have fixed formats: email addresses, IPv4 addresses, card
numbers and international phone numbers. The CRF adds entities that depend on word shape and
context, such as names and street addresses, using the entity types in its training data. It never
removes or modifies a base span.

Scanning requires no shuffle. Each input row produces one output row, so null and duplicate ids pass
through unchanged. Null or empty texts have no spans, texts are scanned in linear time without
truncation, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import apply_to_text
from tarnhouse.llm.corpus import clean_text
from tarnhouse.llm.crf import Span, CrfTagger

MAX_EXAMPLES = 20_000

_SPANS = "array<struct<kind: string, start: long, end: long, is_base: boolean>>"
_ARROW_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": pa.bool_()}
)


class _PatternRecognizer(NamedTuple):
    """A regex ``pattern`` with a cheap ``hint`` to prefilter texts and a validator for matches."""

    hint: str
    pattern: str
    is_valid: Callable[[str], bool]


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = _digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The email and IP patterns never restart inside a failed run, which would take quadratic time.
BASE_RECOGNIZERS = {
    "email": _PatternRecognizer(
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda value: "@" in value,
    ),
    "ip": _PatternRecognizer(
        r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip
    ),
    "card": _PatternRecognizer("[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": _PatternRecognizer(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def train_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> CrfTagger:
    """Fit the CRF on at most ``max_examples`` labelled sentences, sampled by hash.

    ``examples`` has ``text`` and ``spans`` columns. Each span has a ``kind`` and code point offsets
    ``start`` and ``end``. Null arrays and incomplete spans contribute no labels; a tagger trained
    without any spans detects nothing.
    """
    valid_spans_sql = (
        "filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end) AS spans"
    )
    cleaned = examples.select(clean_text().alias("text"), F.expr(valid_spans_sql))
    sample = cleaned.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    spans = [[Span(s.kind, s.start, s.end) for s in row.spans or []] for row in sample]
    return CrfTagger.fit([row.text for row in sample], spans)


def find_personal_data(docs: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``is_base``) per row.

    Offsets are in code points, with ``end`` exclusive. Spans are sorted by start, then by kind in
    ``BASE_RECOGNIZERS`` order with CRF spans last. CRF spans contained in a base span are dropped.
    """
    spans = apply_to_text(partial(_detect_spans_arrow, tagger=tagger), _SPANS)
    return docs.select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans become one placeholder, named after the first. Texts without PII are unchanged.
    """
    redacted = apply_to_text(partial(_redact_texts, tagger=tagger), "string")
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _detect_spans(
    texts: pa.Array, tagger: CrfTagger
) -> list[list[tuple[str, int, int, bool]]]:
    base_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, recognizer in BASE_RECOGNIZERS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            matches = re.finditer(recognizer.pattern, texts[row].as_py())
            base_spans[row] += [
                Span(kind, *match.span())
                for match in matches
                if recognizer.is_valid(match[0])
            ]
    return [
        _merge_spans(base, crf)
        for base, crf in zip(base_spans, tagger.find_spans(texts))
    ]


def _merge_spans(
    base_spans: list[Span], crf_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in base_spans] + [
        (*span, False) for span in crf_spans
    ]
    merged, max_base_end = [], 0
    for kind, start, end, is_base in sorted(spans, key=lambda span: span[1]):
        if is_base or end > max_base_end:
            merged.append((kind, start, end, is_base))
        if is_base:
            max_base_end = max(max_base_end, end)
    return merged


def _detect_spans_arrow(texts: pa.Array, tagger: CrfTagger) -> pa.Array:
    return pa.array(_detect_spans(texts, tagger), pa.list_(_ARROW_SPAN))


def _redact_texts(texts: pa.Array, tagger: CrfTagger) -> pa.Array:
    """Return the redacted texts, with null where no PII was detected."""
    results = []
    for value, spans in zip(texts, _detect_spans(texts, tagger)):
        text = value.as_py() if spans else ""
        parts = []
        cursor = 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        results.append("".join(parts) + text[cursor:] if spans else None)
    return pa.array(results, pa.string())
