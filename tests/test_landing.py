"""Tests for moving files into the bronze layer and storing their content."""

import os
import threading
import time
from itertools import count

import pyarrow as pa
import pytest

from tarnhouse import Table, storage
from tarnhouse.sources.descriptors import (
    Feed,
    find_feed,
    list_feeds,
    read_descriptor_files,
)
from tests.support import at, read_directory_files, write_files

FILES = {
    "a.csv": b"1,2\n",
    "copy.csv": b"1,2\n",
    "empty": b"",
    "_READY": b"",
    ".upload": b"\x00\xff",
    "deep/_er/50% é:[x].gz": b"not compressed",
}


@pytest.fixture
def zone(spark, tmp_path):
    """Return a source directory with pending files, a target directory and a ledger table."""
    write_files(tmp_path / "source", FILES)
    return (
        str(tmp_path / "source"),
        str(tmp_path / "target"),
        Table(spark, f"{tmp_path}/ledger"),
    )


def test_copy_file_does_not_create_target_on_checksum_mismatch(tmp_path, monkeypatch):
    write_files(tmp_path, {"source": b"1"})
    monkeypatch.setattr(storage, "sha256", str)
    with pytest.raises(OSError, match="differs"):
        storage.copy_file(
            f"{tmp_path}/source", f"{tmp_path}/raw/target", f"{tmp_path}/drafts"
        )
    assert not read_directory_files(tmp_path / "raw")


def test_descriptor_files_are_parsed_into_descriptor_table(spark, tmp_path):
    lines = [
        "# entity: no",
        "source: shop # why",
        "entity: 'items_v2'",
        'transient_dir: "/a: {{env}}"',
    ]
    write_files(tmp_path, {"source/shop/item.yml": "\r\n".join(lines).encode()})
    feed = find_feed(
        read_descriptor_files(spark, str(tmp_path)), "/in", "dev", "shop", "item"
    )
    assert feed == Feed("dev", "source/shop/item.yml", "shop", "items_v2", "/a: dev")

    write_files(tmp_path, {"source/shop/half.yml": b"source: shop"})
    with pytest.raises(ValueError, match="half.yml"):
        list_feeds(read_descriptor_files(spark, str(tmp_path)), "/in")
