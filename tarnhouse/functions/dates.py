"""Strict date parsing and calendar arithmetic.

Timestamps in the lakehouse are ``timestamp_ntz`` values in UTC. Nothing here depends on the
session time zone, so results are the same on every cluster. Functions take column names.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.sql import quote_name, quote_literal

# Date formats found in manually entered and carrier data, in order of precedence.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyyMMdd")

_DATE_FIELDS = ("yyyy", "MM", "dd")
_ZONE = r"(Z|[+-]\d\d(?::?\d\d)?)"
# The common ISO 8601 format, which Spark can cast directly.
_SIMPLE_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}\z"
)
# The general format. Groups: year, date within the year, time, fraction of the last unit, zone.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4})-?(\d\d-?\d\d|W\d\d-?[1-7]|\d{3})T(\d\d(?::?\d\d){0,2})(?:[.,](\d+))?"
    rf"{_ZONE}\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string with the first format that fully matches and gives a valid date, else null.

    A format consists of ``yyyy``, ``MM``, ``dd`` and literal separators. The input is trimmed.
    """
    return F.coalesce(*[F.expr(_date_sql(column, fmt)) for fmt in formats])


def matched_date_format(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that :func:`parse_date` uses for the value, or null if none matches."""
    cases = [
        f"WHEN {_date_sql(column, f)} IS NOT NULL THEN {quote_literal(f)}"
        for f in formats
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def _date_sql(column: str, fmt: str) -> str:
    """Build SQL to validate the format, reorder to ISO and cast, avoiding per-row exceptions."""
    if any(fmt.count(field) != 1 for field in _DATE_FIELDS):
        raise ValueError(f"A date format needs yyyy, MM and dd once each, not {fmt!r}")
    regex = re.escape(fmt).replace("dd", r"\d\d").replace("MM", r"\d\d")
    regex = r"\A" + regex.replace("yyyy", r"(?!0000)\d{4}") + r"\z"
    text = f"trim({quote_name(column)})"
    parts = ", ".join(
        f"substr({text}, {fmt.index(f) + 1}, {len(f)})" for f in _DATE_FIELDS
    )
    return f"if({text} RLIKE {quote_literal(regex)}, try_cast(concat_ws('-', {parts}) AS DATE), NULL)"


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to UTC; return null for other input.

    Supports calendar, week and ordinal dates in both basic and extended format. The time may end
    at the hour, minute or second, with an optional fraction of that unit, truncated to
    microseconds. Hour 24 and leap seconds return null.
    """
    text = quote_name(column)
    return to_utc_ntz(
        f"coalesce({_simple_timestamp_sql(text)}, {_iso_timestamp_sql(text)})"
    )


def parse_simple_timestamp(column: str) -> Column:
    """Like :func:`parse_iso_timestamp`, but only for the format ``2024-07-01T10:00:00.5+02:00``."""
    return to_utc_ntz(_simple_timestamp_sql(quote_name(column)))


def _simple_timestamp_sql(text: str) -> str:
    return f"if({text} RLIKE {quote_literal(_SIMPLE_TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP), NULL)"


def _iso_timestamp_sql(text: str) -> str:
    """Build SQL to extract the five parts, cast them in the common format and add the fraction."""
    pattern = quote_literal(_ISO_TIMESTAMP_PATTERN)
    time_digits = "replace(part[2], ':')"
    parts = f"split(regexp_replace({text}, {pattern}, '$1 $2 $3 $4 $5'), ' ')"
    date = _iso_date_sql("part[0]", "replace(part[1], '-')")
    time = f"regexp_replace(rpad({time_digits}, 6, '0'), '(..)(..)(..)', '$1:$2:$3')"
    base_micros = f"unix_micros(try_cast(string({date}) || 'T' || {time} || part[4] AS TIMESTAMP))"
    unit_micros = f"bigint(1000000 * power(60, 3 - length({time_digits}) / 2))"
    fraction = f"bigint(CAST('0.' || rpad(part[3], 15, '0') AS DECIMAL(15, 15)) * {unit_micros})"
    parsed = f"transform(array({parts}), part -> timestamp_micros({base_micros} + {fraction}))[0]"
    return f"if({text} RLIKE {pattern}, {parsed}, NULL)"


def _iso_date_sql(year: str, day: str) -> str:
    """Build SQL resolving ``0701``, ``W271`` or ``183`` to a date in ``year``; null if invalid."""
    year_start = f"try_cast({year} AS DATE)"
    week = f"int(substr({day}, 2, 2))"
    # ISO week 1 begins on the first Monday after 28 December.
    week_date = f"next_day({year_start} - 4, 'Mon') + (7 * ({week} - 1) + int(right({day}, 1)) - 1)"
    ordinal_date = f"{year_start} + (int({day}) - 1)"
    return f"""
        CASE WHEN startswith({day}, 'W') THEN if(weekofyear({week_date}) = {week}, {week_date}, NULL)
             WHEN length({day}) = 3 THEN if(dayofyear({ordinal_date}) = int({day}), {ordinal_date}, NULL)
             ELSE try_cast(concat_ws('-', {year}, left({day}, 2), right({day}, 2)) AS DATE) END"""


def to_utc_ntz(timestamp_sql: str) -> Column:
    """Convert a time-zone-aware SQL timestamp expression to ``timestamp_ntz`` in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({timestamp_sql}), {_EPOCH})")


def hour_start(column: str) -> Column:
    name = quote_name(column)
    return F.expr(
        f"CAST(date({name}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({name}))"
    )


def period_start(column: str, period: str) -> Column:
    """Return the first day of the ``"month"``, ``"quarter"`` or ``"year"`` as a date."""
    return F.trunc(F.to_date(column), period)


def epoch_seconds(column: str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return F.expr(f"bigint(floor({_epoch_seconds_sql(column)}))")


def epoch_micros(column: str) -> Column:
    return F.expr(f"bigint({_epoch_seconds_sql(column)} * 1000000)")


def _epoch_seconds_sql(column: str) -> str:
    return f"CAST({quote_name(column)} - {_EPOCH} AS DECIMAL(18, 6))"


def from_epoch_seconds(seconds_sql: str) -> Column:
    """Convert a SQL expression in Unix epoch seconds to a timestamp."""
    return F.expr(f"timestampadd(SECOND, {seconds_sql}, {_EPOCH})")


def with_year(df: DataFrame, column: str) -> DataFrame:
    """Add the ``_year`` partition column, derived from ``column``."""
    return df.withColumn("_year", F.year(column))
