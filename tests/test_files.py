"""Tests for listing directories, reading text files and archiving them in bronze."""

import gzip
import random
from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from tarnhouse import Table
from tarnhouse.bronze.archive import (
    TICKET_HEADERS,
    archive_csv,
    archive_lines,
    archive_snapshots,
)
from tarnhouse.runtime import session_settings
from tarnhouse.silver.tickets import publish_tickets
from tarnhouse.silver.website import publish_requests
from tarnhouse.sources.listing import FILES_PER_TASK, list_files
from tarnhouse.sources.text_files import (
    SMALL_FILE_BYTES,
    read_csv_records,
    read_lines,
    split_stored_csv,
    split_stored_files,
)
from tests.brute_force import csv_records, split_lines
from tests.support import to_multiset, read_directory_files, create_df, write_files


@pytest.fixture
def table(spark, lakehouse):
    return Table(spark, lakehouse.location("bronze"))


@pytest.fixture
def scanned_names(monkeypatch):
    """Record the file names that the driver passes to Spark's text and CSV readers."""
    names = []

    def make_spy(read_method):
        def spy(reader, paths, **options):
            names.extend(path.rpartition("/")[2] for path in paths)
            return read_method(reader, paths, **options)

        return spy

    for file_format in ("text", "csv"):
        monkeypatch.setattr(
            DataFrameReader,
            file_format,
            make_spy(getattr(DataFrameReader, file_format)),
        )
    return names


def make_small_files():
    return {f"many/{n}": f"a\n{n}\n".encode() for n in range(FILES_PER_TASK + 1)}


def override_split_size(spark, split_bytes):
    """Temporarily set the input split size to ``split_bytes``, with many splits per task."""
    settings = {"maxPartitionBytes": str(split_bytes), "maxPartitionNum": "8"}
    return session_settings(
        spark, {f"spark.sql.files.{k}": v for k, v in settings.items()}
    )


def generate_random_texts():
    """Generate file contents with many line endings, byte order marks and invalid UTF-8 bytes."""
    rng = random.Random(5)
    fragments = [
        b"a",
        b"\r",
        b"\n",
        b"\r\n",
        b"\xef\xbb\xbf",
        b"\xc3\xa9",
        b"\xe2\x82",
        b"\xff",
        b"\x0c",
    ]
    return {f"f{size}": b"".join(rng.choices(fragments, k=size)) for size in range(40)}


def expected_lines(texts):
    return to_multiset(
        (name, line_no, line)
        for name, content in texts.items()
        for line_no, line in enumerate(
            split_lines(content.decode("utf-8-sig", "replace")), 1
        )
    )


def test_lists_all_files_when_tree_spans_multiple_tasks(spark, tmp_path):
    files = {
        f"{a}/{b}/_{c}": b"x" * c for a in range(3) for b in range(3) for c in range(3)
    }
    write_files(tmp_path, files | {"top": b""})
    listing = list_files(spark, [f"file://{tmp_path}/"], entries_per_task=2)
    files_df = listing.files.select("file_path", "size_bytes")
    assert to_multiset(files_df) == to_multiset(
        (name, len(content)) for name, content in read_directory_files(tmp_path).items()
    )
    assert (listing.file_count, listing.total_bytes, listing.largest_bytes) == (
        28,
        27,
        2,
    )
    remaining = listing.without(listing.files.where("size_bytes = 2"))
    assert (remaining.file_count, remaining.total_bytes, remaining.largest_bytes) == (
        19,
        9,
        1,
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 1_000])
def test_lines_are_independent_of_split_size(spark, tmp_path, split_bytes):
    write_files(tmp_path, generate_random_texts())
    with override_split_size(spark, split_bytes):
        lines_df = read_lines(list_files(spark, [str(tmp_path)]), files_per_scan=25)
    assert to_multiset(lines_df.drop("modified_at")) == expected_lines(
        generate_random_texts()
    )


def test_line_spanning_multiple_splits_is_read_intact(spark, tmp_path):
    texts = {"long": b"x" * (50_000 + 65_534) + b"\r\n" + b"y" * 200_000}
    write_files(tmp_path, texts)
    with override_split_size(spark, 50_000):
        lines_df = read_lines(list_files(spark, [str(tmp_path)]))
    assert to_multiset(lines_df.drop("modified_at")) == expected_lines(texts)


def test_stored_files_yield_same_lines_as_files_on_disk(spark):
    stored_df = create_df(
        spark, "file_path string, content binary", generate_random_texts().items()
    )
    assert to_multiset(split_stored_files(stored_df, "content")) == expected_lines(
        generate_random_texts()
    )


def test_rerun_archives_only_new_files(spark, table, tmp_path):
    for new_files, expected_count in (
        ({"a": b"1\n\n1", "none": b""}, 3),
        ({"b": b"1\n"}, 1),
        ({}, 0),
    ):
        write_files(tmp_path, new_files)
        assert (
            archive_lines(list_files(spark, [str(tmp_path)]), table).rows_written
            == expected_count
        )
    assert sorted(read_directory_files(tmp_path)) == ["a", "b", "none"]


def test_archive_csv_maps_columns_by_header_and_tolerates_malformed_quotes(
    spark, table, tmp_path
):
    write_files(
        tmp_path,
        {
            "old": b'A.x,B y\r\n"1,""\r\n2", \\\r\n\r\nshort\r\n',
            "new": b"\xef\xbb\xbfB y,Other,A.x\n,o,"
            + b"z" * 200_000
            + b",extra" * 30_000,
            "header only": b"A.x\n",
            # Intentionally malformed for this test.
            "broken": b'A.x\n"never closed\nx"y"',
        },
    )
    archive_csv(list_files(spark, [str(tmp_path)]), table, ["A.x", "B y"])
    records_df = table.read().where("file_path != 'broken'")
    assert to_multiset(
        records_df.select("file_path", "record_no", "a_x", "b_y", "ragged")
    ) == to_multiset(
        [
            ("old", 1, '1,"\r\n2', " \\", False),
            ("old", 2, "short", None, True),
            ("new", 1, "z" * 200_000, None, True),
        ]
    )


@pytest.mark.parametrize("split_bytes", [1, 13, 10_000])
def test_csv_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(9)
    fields = ["", "é", '""', '""""', '"a,\r\nb"', '"\n\n""\n"']
    lines = [",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(60)]
    text = "\r\n".join(["", "b,a", *lines])
    write_files(tmp_path, {"f": b"\xef\xbb\xbf" + text.encode()})
    expected = to_multiset(
        (record_no, [*record, ""][1] or None, record[0] or None, len(record) != 2)
        for record_no, record in enumerate(csv_records(text)[1:], 1)
    )
    with override_split_size(spark, split_bytes):
        records_df = read_csv_records(
            list_files(spark, [str(tmp_path)]), {"a": "a", "b": "b"}
        )
    assert to_multiset(records_df.drop("file_path", "modified_at")) == expected
    stored_df = create_df(
        spark, "content binary", [(read_directory_files(tmp_path)["f"],)]
    )
    assert (
        to_multiset(split_stored_csv(stored_df, "content", {"a": "a", "b": "b"}))
        == expected
    )


def test_large_quoted_field_and_unescaped_quote_do_not_corrupt_records(spark, tmp_path):
    field = (b"x" * 999 + b"\n") * 70_000
    write_files(
        tmp_path, {".hidden": b'id,note\n1,5" disk\n2,"' + field + b'"\n3,last\n'}
    )
    records_df = read_csv_records(
        list_files(spark, [str(tmp_path)]), {"id": "id", "note": "note"}
    )
    assert to_multiset(
        records_df.selectExpr("record_no", "id", "length(note)", "ragged")
    ) == to_multiset(
        [(1, "1", 7, False), (2, "2", len(field), False), (3, "3", 4, False)]
    )


def test_small_csv_uses_small_parser_buffers_when_read_with_large_file(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {"small": b"a\n1\n", "large": b"a\n2" + b"," * 300_000})
    reader_options, options_by_file = {}, {}
    original_options = DataFrameReader.options
    original_csv = DataFrameReader.csv

    def options_spy(reader, **options):
        reader_options.update(options)
        return original_options(reader, **options)

    def csv_spy(reader, paths, **options):
        options_by_file.update(
            {path.rpartition("/")[2]: reader_options | options for path in paths}
        )
        return original_csv(reader, paths, **options)

    monkeypatch.setattr(DataFrameReader, "options", options_spy)
    monkeypatch.setattr(DataFrameReader, "csv", csv_spy)
    records_df = read_csv_records(list_files(spark, [str(tmp_path)]), {"a": "a"})
    assert to_multiset(records_df.select("file_path", "a", "ragged")) == to_multiset(
        [("small", "1", False), ("large", "2", True)]
    )
    assert (
        options_by_file["small"]["maxColumns"] <= 4_096
        and options_by_file["small"]["inputBufferSize"] <= 4_096
    )


def test_hundreds_of_small_files_are_read_in_one_task(spark, tmp_path):
    write_files(tmp_path, {f"f{n}": f"a\n{n}\n".encode() for n in range(400)})
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        records_df = read_csv_records(list_files(spark, [str(tmp_path)]), {"a": "a"})
    expected = to_multiset((f"f{n}", 1, str(n)) for n in range(400))
    assert to_multiset(records_df.select("file_path", "record_no", "a")) == expected
    # Each task writes one file, so expect one for the headers and one for the records.
    assert len(records_df.inputFiles()) == 2


def test_archives_comma_padded_csv_files_at_boundary_sizes(spark, table, tmp_path):
    sizes = [2**power + offset for power in (12, 14, 16, 18) for offset in (-1, 0, 9)]
    write_files(tmp_path, {f"f{size}": b"a\n1".ljust(size, b",") for size in sizes})
    archive_csv(list_files(spark, [str(tmp_path)]), table, ["a"])
    assert to_multiset(table.read().drop("modified_at")) == to_multiset(
        (f"f{n}", 1, "1", True) for n in sizes
    )


def test_many_small_csv_files_bypass_driver(spark, table, tmp_path, scanned_names):
    field = "x" * SMALL_FILE_BYTES
    write_files(tmp_path, make_small_files() | {"large": f"b,a\n1,{field}\n2".encode()})
    archive_csv(list_files(spark, [str(tmp_path)]), table, ["a"])
    expected = [
        (name, 1, name.removeprefix("many/"), False) for name in make_small_files()
    ]
    expected += [("large", 1, field, False), ("large", 2, None, True)]
    assert to_multiset(table.read().drop("modified_at")) == to_multiset(expected)
    assert scanned_names == ["large"]


def test_many_small_text_files_bypass_driver(spark, tmp_path, scanned_names):
    texts = make_small_files() | generate_random_texts()
    texts |= {
        "_50% [é]:": b"1\n",
        "large": b"x" * SMALL_FILE_BYTES + b"\ny",
        "z.gz": b"1\n2\n",
    }
    write_files(tmp_path, texts | {"z.gz": gzip.compress(texts["z.gz"])})
    lines_df = read_lines(list_files(spark, [str(tmp_path)]))
    assert to_multiset(lines_df.drop("modified_at")) == expected_lines(texts)
    assert sorted(scanned_names) == ["large", "z.gz"]


def test_csv_records_are_independent_of_file_count(spark, tmp_path):
    rng = random.Random(3)
    # Synthetic test data: valid fields and intentionally malformed ones.
    valid_fields = [
        b"",
        b" ",
        b"\xc3\xa9",
        b"\\",
        b'5" disk',
        b'""',
        b'""""',
        b'"a,\r\nb"',
        b'"\n\n"',
    ]
    malformed_fields = [
        b'"open',
        b'"a"b',
        b"a\rb",
        b"\x00",
        b"\xed\xa0\x80",
        b"\xef\xbb\xbf",
    ]
    headers = [b"a", b"a,b", b'\xef\xbb\xbf"b",c,a', b"\nb,a"]
    for n in range(200):
        fields = valid_fields + malformed_fields if n % 2 else valid_fields
        lines = [
            b",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(n % 5)
        ]
        line_ending = rng.choice([b"\n", b"\r\n"])
        write_files(
            tmp_path, {f"f{n}": line_ending.join([rng.choice(headers), *lines])}
        )

    def read_records():
        records_df = read_csv_records(
            list_files(spark, [str(tmp_path)]), {"a": "a", "b": "b"}
        )
        return to_multiset(records_df.where("startswith(file_path, 'f')"))

    baseline = read_records()
    write_files(tmp_path, make_small_files())
    assert baseline and read_records() == baseline


def test_invalid_tickets_and_unparseable_requests_are_quarantined(
    spark, lakehouse, table, tmp_path
):
    write_files(tmp_path, {"f": b"Ticket ID,Score\n1,5\nx,4\n3\n"})
    listing = list_files(spark, [str(tmp_path)])
    archive_csv(listing, table, TICKET_HEADERS)
    assert publish_tickets(lakehouse, table.read()).count() == 1
    quarantined_df = lakehouse.table("silver.helpdesk.tickets_quarantine").read()
    assert to_multiset(
        quarantined_df.select("file_path", "ticket_id", "reject_reason")
    ) == to_multiset([("f", "x", "bad_ticket_id"), ("f", "3", "ragged")])
    lines_df = read_lines(listing)
    assert publish_requests(lakehouse, lines_df).isEmpty()
    assert to_multiset(
        lakehouse.table("silver.website.requests_quarantine").read()
    ) == to_multiset(lines_df)


def test_redelivered_snapshots_write_no_rows(spark, table):
    rows = [("prod", date(2024, 1, 31), None)] * 2 + [("test", date(2024, 1, 31), 1)]
    stock_df = create_df(spark, "env string, snapshot_date date, on_hand int", rows)
    batches = (stock_df.where("env = 'prod'"), stock_df, stock_df)
    rows_written = [
        archive_snapshots(df, table, batch_no).rows_written
        for batch_no, df in enumerate(batches, 1)
    ]
    assert rows_written == [2, 1, 0]
