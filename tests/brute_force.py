"""Pure Python reference implementations of the parsing and graph logic, to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from tests.support import read_rows


def feed_files(data_dir, feed):
    for file in read_rows(data_dir, "landing_files"):
        path = file["file_path"]
        if path.startswith(f"{feed.folder}/") and path.endswith(feed.suffix):
            yield path, file["modified_at"], file["file_bytes"].decode(
                "utf-8-sig", "replace"
            )


def split_lines(text):
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def feed_lines(data_dir, feed):
    """Yield ``(file_path, modified_at, line_no, line)`` for every line of a feed."""
    for path, modified_at, text in feed_files(data_dir, feed):
        for line_no, line in enumerate(split_lines(text), 1):
            yield path, modified_at, line_no, line


def csv_records(text):
    """Parse well-formed CSV into records, skipping blank lines."""
    records, record = [], []
    for field, delimiter in re.findall(
        r'("(?:[^"]|"")*"|[^,\r\n]*)(,|\r\n|\r|\n|\Z)', text
    ):
        record.append(field)
        if delimiter != ",":
            if record != [""]:
                records.append(
                    [f[1:-1].replace('""', '"') if f[:1] == '"' else f for f in record]
                )
            record = []
    return records


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def value_if_type(value, expected_type):
    return value if type(value) is expected_type else None


def parse_integer(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def parse_amount(value):
    if type(value) not in (int, Decimal) or abs(value) >= Decimal("9999999999.995"):
        return None
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_timestamp(value):
    try:
        timestamp = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else None
    )


def parse_date(text):
    text = (text or "").strip(" ")
    for pattern, length in (
        ("%Y-%m-%d", 10),
        ("%d/%m/%Y", 10),
        ("%m/%d/%Y", 10),
        ("%Y%m%d", 8),
    ):
        try:
            if len(text) == length and text.isascii():
                return datetime.strptime(text, pattern).date()
        except ValueError:
            continue
    return None


def find_components(nodes, edges):
    """Return the connected components as a set of frozensets."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = set(), set(nodes)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {n for node in frontier for n in neighbours[node]} - component
        ):
            component = component | frontier
        unvisited -= component
        components.add(frozenset(component))
    return components


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]
