"""A small labelled dataset to bootstrap the PII tagger until real training data is available.

All sentences, names and numbers are synthetic. Names and filler are random letters, so the tagger
has to learn word shapes and context cues instead of memorizing specific values.
"""

from __future__ import annotations

import calendar
import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

# Each PII kind maps to pipe-separated context cues and value formats. Format placeholders:
# "#" is a digit, "%" a hex digit, "~" a word, "^" a capitalised word and "&" a month.
PII_TEMPLATES = {
    "name": (
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Monsieur|Señor|Señora|Dear|Name:|my name is|"
        "signed by|written by|Regards,|Author:",
        "^|^ ^|^ ^|^ ^-^",
    ),
    "address": (
        "|lives at|Address:|ship to",
        "## ^ Street|### ^ Avenue|#### ^ Road|# ^ Lane|### ^ ^ Drive|## ^ Boulevard|## rue ^",
    ),
    "local_phone": (
        "|call|Tel.|Phone:|Fax:",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0###/#######",
    ),
    "national_id": ("|SSN|SSN:|social security number", "###-##-####"),
    "birth_date": (
        "born|born on|DOB:|date of birth:|geboren am",
        "19##-0#-1#|1#/0#/19##|1#.0#.19##|1# & 19##|& 1#, 19##",
    ),
    "spelled_email": (
        "|Email:|write to",
        "~ [at] ~ [dot] ~|~ (at) ~ (dot) ~|~.~ [at] ~.~|~(at)~.~|~[at]~[dot]~",
    ),
}
# Hard negatives that resemble PII: capitalised words, numbers and codes.
NON_PII_TEMPLATES = (
    (
        "|^|^.|^.|^.|^,|^:|~.|~ ~|by|is|by.|is.|By.|Is.|~ by|~ is|licensed under the",
        "^|^|^ ^|^ ^|^ ^ ^|^ ^-^|^. ^|^, ^|^. ^. ^. ^. ^.|" + " ".join("^" * 16),
    ),
    (
        "|||in|on|version|order|ISBN|released on|Date:|page|token =",
        "#|##|###|####|#.#|#.##.#|20##-0#-1#|1#/0#/20##|1# & 20##|& 1#, 20##|$##.##|"
        "###-#-####-####-#|####-####|##:##|################|#### #### #### ####|###.###.###.###|"
        '"%%%%%%%%%%%%%%%%%%%%"|## ^|#### ^ ^|### ~ ~|(~)|[#]|~.~|https://~.~/~|~_~',
    ),
)
_FUNCTION_WORDS = (
    "the of and to a in is it on by at for der die und de la le et el en que y"
).split()
_LETTERS = string.ascii_lowercase + "aeiouäéñ"


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences with labelled ``spans``; about half contain PII."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMA)


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice([*PII_TEMPLATES, "name", "name", *[None] * 10])
    template = PII_TEMPLATES[kind] if kind else rng.choice(NON_PII_TEMPLATES)
    cue, value_format = (rng.choice(options.split("|")) for options in template)
    value = re.sub("[#%~^&]", lambda match: _fill_slot(match[0], rng), value_format)
    prefix = " ".join([*_random_filler_words(rng), *cue.split(), ""])
    suffix = " ".join([rng.choice(["", "", ".", ","]), *_random_filler_words(rng)])
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _fill_slot(slot: str, rng: random.Random) -> str:
    if slot in "~^":
        return _random_word(rng).capitalize() if slot == "^" else _random_word(rng)
    choices = {
        "#": string.digits,
        "%": "0123456789abcdef",
        "&": calendar.month_name[1:],
    }
    return rng.choice(choices[slot])


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_LETTERS, k=rng.randint(3, 9)))


def _random_filler_words(rng: random.Random) -> list[str]:
    """Generate up to six filler words, with occasional uppercase and random punctuation."""
    words, is_new_sentence = [], rng.random() < 0.1
    for _ in range(rng.randint(0, 6)):
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.4 else _random_word(rng)
        [apply_case] = rng.choices(
            [str.capitalize if is_new_sentence else str, str.upper], [20, 1]
        )
        noise = "".join(rng.choices(string.punctuation, k=2))
        [punctuation] = rng.choices(["", ".", ",", "!", noise], [30, 6, 3, 1, 2])
        words.append(apply_case(word) + punctuation)
        is_new_sentence = punctuation in (".", "!")
    return words
