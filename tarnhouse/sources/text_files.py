"""Read the text files in a listing with Spark, tracking line and record numbers.

Text is decoded as UTF-8. A leading byte order mark is dropped and invalid bytes become U+FFFD.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Mapping
from functools import partial
from itertools import groupby, islice, tee

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse import storage
from tarnhouse.functions.sql import prevent_inlining, quote_name, quote_literal
from tarnhouse.operators.modelling import union_all
from tarnhouse.runtime import (
    intermediate_folder,
    materialize,
    session_settings,
    register_modules_by_value,
)
from tarnhouse.sources.listing import BYTES_PER_TASK, FILES_PER_TASK, Listing

# Spark keeps a scan's paths in driver memory, so larger listings are split into several scans.
FILES_PER_SCAN = 100_000
# Spark skips names that start with an underscore or a dot, and cannot open those with a colon.
IS_IGNORED_BY_SPARK = "file_path RLIKE '(^|/)[_.]|:'"
MAX_CSV_FIELDS = 1_000_000
# A task can hold all of its files in memory if none is larger than this.
SMALL_FILE_BYTES = 64 * 1024

_CSV_OPTIONS = {"multiLine": True, "escape": '"', "maxCharsPerColumn": -1}
# For each file, Spark preallocates memory for the maximum number of fields and buffered characters.
# A file of n bytes has at most n + 1 of either, so use the smallest capacity greater than n.
_CSV_CAPACITIES = (2**12, 2**14, 2**16, 2**18, 2**20)
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_VALID_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_VALID_CSV_PATTERN = (
    rf"\A{_VALID_FIELD_PATTERN}(?:(?:,|\r?\n){_VALID_FIELD_PATTERN})*+\z"
)
_UNSAFE_CHAR_PATTERN = r"[\x00\uFEFF]|\r(?!\n)"
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zstd?)\z"
_IS_BLANK = (
    r"size(array_compact(fields)) = 1 AND fields[0] IN ('\r', '\uFEFF', '\uFEFF\r')"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_ROW_POSITION_EXPRS = (
    "_metadata.file_path AS source",
    "_metadata.file_block_start AS block",
    "monotonically_increasing_id() AS serial",
)
_SCHEME_PATTERN = r"\A[A-Za-z][\w+.-]*:(//[^/]*)?"


def read_lines(listing: Listing, files_per_scan: int = FILES_PER_SCAN) -> DataFrame:
    """Return one row per line: ``file_path``, ``modified_at``, ``line_no`` and ``raw_line``.

    Line numbers are 1-based. Lines end at LF, CRLF or CR, and a trailing newline adds no extra row.
    """
    scan = partial(_scanned_lines, files_per_scan=files_per_scan)
    return _split_or_scan(listing, split_stored_files, scan, can_split=F.lit(True))


def read_csv_records(listing: Listing, columns: Mapping[str, str]) -> DataFrame:
    """Return one row per RFC 4180 record, with a string column for each header in ``columns``.

    ``columns`` maps headers to column names. Empty and missing fields are null. Also returns
    ``file_path``, ``modified_at``, a 1-based ``record_no``, and a ``ragged`` flag for records
    whose field count differs from the header's. Since quoted fields may contain line breaks, each
    file is streamed through a single task, regardless of its size.
    """
    split = partial(split_stored_csv, columns=columns)
    scan = partial(_scanned_records, columns=columns)
    # Always route malformed files to Spark's CSV reader, so it determines what can be recovered.
    text = F.expr(_decode_utf8("content"))
    is_well_formed = (
        F.is_valid_utf8("content")
        & text.rlike(_VALID_CSV_PATTERN)
        & ~text.rlike(_UNSAFE_CHAR_PATTERN)
    )
    return _split_or_scan(listing, split, scan, can_split=is_well_formed)


def split_stored_files(files: DataFrame, content: str) -> DataFrame:
    """Like :func:`read_lines`, for small files stored in the binary column ``content``."""
    lines_expr = rf"split(replace(replace({_decode_utf8(content)}, '\r\n', '\n'), '\r', '\n'), '\n')"
    return (
        files.withColumn("_parts", prevent_inlining(F.expr(lines_expr)))
        .selectExpr("*", "size(_parts) AS _count")
        .selectExpr("*", "posexplode(_parts) AS (_position, raw_line)")
        .where("raw_line != '' OR _position + 1 < _count")
        .selectExpr(
            *files.drop(content).columns, "_position + 1 AS line_no", "raw_line"
        )
    )


def split_stored_csv(
    files: DataFrame, content: str, columns: Mapping[str, str]
) -> DataFrame:
    """Like :func:`read_csv_records`, for small files stored in the binary column ``content``."""
    record_pattern = quote_literal(
        rf"({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:[\r\n]|\z)"
    )
    records_expr = f"filter(regexp_extract_all({_decode_utf8(content)}, {record_pattern}), r -> r != '')"
    unquote_expr = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    fields_expr = (
        f"regexp_extract_all(',' || r, {quote_literal(f',({_CSV_FIELD_PATTERN})')})"
    )
    parse_expr = (
        f"transform({records_expr}, r -> transform({fields_expr}, f -> {unquote_expr}))"
    )
    records = (
        files.withColumn("_records", prevent_inlining(F.expr(parse_expr)))
        .selectExpr("*", "get(_records, 0) AS header")
        .selectExpr("*", "posexplode(_records) AS (_position, fields)")
        .selectExpr(
            "*", "_position + 1 AS row_no", "size(fields) != size(header) AS ragged"
        )
    )
    return _map_fields_by_header(records, files.drop(content).columns, columns)


def strip_scheme_and_authority(location: Column | str) -> Column:
    """Remove the URI scheme and authority from a location and collapse repeated slashes."""
    return F.regexp_replace(F.regexp_replace(location, _SCHEME_PATTERN, ""), "/+", "/")


def scanned_path(file_path: str = "_metadata.file_path") -> Column:
    """Decode the URI of a row's source file and apply :func:`strip_scheme_and_authority`."""
    return strip_scheme_and_authority(
        F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    )


def _split_or_scan(
    listing: Listing,
    split: Callable[[DataFrame, str], DataFrame],
    scan: Callable[[Listing], DataFrame],
    can_split: Column,
) -> DataFrame:
    """Read each file with either ``split`` or ``scan``, which produce the same rows.

    For a ``scan``, the driver submits, checks and plans every path individually, which does not
    scale with more executors. For large listings, the executors therefore load small files
    into a ``content`` column and ``split`` those that satisfy ``can_split``.
    """
    if listing.file_count <= FILES_PER_TASK:
        return scan(listing)
    register_modules_by_value(__name__, storage.__name__)
    repartitioned = listing.files.where("size_bytes > 0").repartition(
        listing.task_count(), "location"
    )
    location = F.col("location")
    is_small = (F.col("size_bytes") <= SMALL_FILE_BYTES) & ~location.rlike(
        _COMPRESSED_FILE_PATTERN
    )
    content = F.arrow_udf(_contents, "binary")(F.when(is_small, location))
    fetched = repartitioned.withColumn("content", content)
    files = materialize(
        fetched.withColumn("content", F.when(can_split, F.col("content")))
    )
    files_to_split = files.where("content IS NOT NULL").select(
        "file_path", "modified_at", "content"
    )
    rows = split(files_to_split, "content")
    files_to_scan = Listing.of(files.where("content IS NULL").drop("content"))
    return rows.unionByName(scan(files_to_scan)) if files_to_scan.file_count else rows


def _scanned_lines(listing: Listing, files_per_scan: int) -> DataFrame:
    files = _prepare_readable_files(listing).withColumn("layout", F.struct())
    return _scan_with_row_numbers(files, _scan_lines, files_per_scan).selectExpr(
        "file_path", "modified_at", "row_no AS line_no", "content AS raw_line"
    )


def _scanned_records(listing: Listing, columns: Mapping[str, str]) -> DataFrame:
    register_modules_by_value(__name__, storage.__name__)
    repartitioned = _prepare_readable_files(listing).repartition(
        listing.task_count(), "location"
    )
    header_info = F.arrow_udf(_starts, "header array<string>, line_end string")(
        "location"
    )
    files = materialize(repartitioned.withColumn("start", header_info)).where(
        "size(start.header) > 0"
    )
    when_clauses = " ".join(
        f"WHEN size_bytes < {size} THEN {size}" for size in _CSV_CAPACITIES
    )
    capacity_expr = f"CASE {when_clauses} ELSE {_CSV_CAPACITIES[-1]} END"
    layout_expr = (
        f"struct(size(start.header), start.line_end, {capacity_expr}) AS layout"
    )
    records = _scan_with_row_numbers(
        files.selectExpr("*", layout_expr), _scan_records, FILES_PER_SCAN
    )
    records = records.select("*", "start.header", "content.*")
    return _map_fields_by_header(records, ["file_path", "modified_at"], columns)


def _prepare_readable_files(listing: Listing) -> DataFrame:
    """Return the non-empty files, copying any that Spark ignores to a path it can read."""
    non_empty = listing.files.where("size_bytes > 0")
    files = non_empty.select("file_path", "modified_at", "location", "size_bytes")
    ignored = files.where(IS_IGNORED_BY_SPARK)
    if ignored.isEmpty():
        return files
    register_modules_by_value(__name__, storage.__name__)
    target = F.concat(
        F.lit(f"{intermediate_folder(files.sparkSession)}/"), F.sha2("location", 256)
    )
    repartitioned = ignored.repartition(listing.task_count(), "location")
    copies = repartitioned.withColumn(
        "location", F.arrow_udf(_copies, "string")("location", target)
    )
    return files.where(f"NOT {IS_IGNORED_BY_SPARK}").union(materialize(copies))


def _scan_with_row_numbers(
    files: DataFrame, scan: Callable[..., DataFrame], files_per_scan: int
) -> DataFrame:
    """Scan files grouped by ``layout``, adding file metadata and a ``row_no`` to each row.

    Each task numbers the rows within the blocks it reads. Block offsets come from a running total
    of row counts per file, so numbering never requires moving a whole file into one partition.
    """
    spark, scan_results = files.sparkSession, []
    sorted_files = (
        files.select("layout", "location").repartition(1).sortWithinPartitions("layout")
    )
    # By default, Spark would launch one task per path just to fetch file sizes, and then
    # one task, with its own output file, for every 32 files, however small they are.
    settings = {
        _LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism),
        _OPEN_COST_SETTING: str(BYTES_PER_TASK // FILES_PER_TASK),
    }
    with session_settings(spark, settings):
        for layout, group in groupby(
            sorted_files.toLocalIterator(), key=lambda file: file.layout
        ):
            locations = (storage.escape_pattern(file.location) for file in group)
            while paths := list(islice(locations, files_per_scan)):
                scanned = scan(spark, paths, *layout)
                scan_results.append(
                    materialize(scanned.selectExpr("content", *_ROW_POSITION_EXPRS))
                )
    if not scan_results:
        content = F.lit(None).cast(scan(spark, []).schema["content"].dataType)
        return files.where("false").withColumns(
            {"content": content, "row_no": F.lit(1)}
        )

    rows = union_all(scan_results)
    row_offset_expr = "sum(count) OVER (PARTITION BY source ORDER BY block) - count"
    blocks = (
        rows.groupBy("source", "block")
        .agg(F.expr("min(serial) AS first"), F.expr("count(*) AS count"))
        .withColumns(
            {
                "shift": F.expr(f"{row_offset_expr} - first + 1"),
                "path": scanned_path("source"),
            }
        )
        .join(
            files.withColumn("path", strip_scheme_and_authority("location")),
            "path",
            "left",
        )
        .where(
            "assert_true(location IS NOT NULL, 'Not a listed file: ' || path) IS NULL"
        )
    )
    return rows.join(blocks, ["source", "block"]).selectExpr(
        "*", "int(serial + shift) AS row_no"
    )


def _scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths).withColumn("content", F.make_valid_utf8("value"))


def _scan_records(
    spark: SparkSession,
    paths: list[str],
    width: int = 1,
    line_end: str = "\n",
    capacity: int = _CSV_CAPACITIES[-1],
) -> DataFrame:
    """Scan CSV files with ``width`` fields per record.

    Spark marks records with a different field count as corrupt, but still fills them left to right.
    """
    field_names = [f"field{n}" for n in range(width)]
    schema = ", ".join(f"{name} string" for name in [*field_names, "misfit"])
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, columnNameOfCorruptRecord="misfit"
    )
    reader = reader.options(
        maxColumns=min(capacity, MAX_CSV_FIELDS), inputBufferSize=capacity
    )
    # Setting lineSep preserves CRLF inside quoted fields. An unquoted CRLF then leaves a trailing
    # CR on the last field, and a record containing only that CR is a blank line.
    is_last_field = f"forall(slice(fields, n + 2, {width}), later -> later IS NULL)"
    has_trailing_cr = rf"endswith(f, '\r') AND {is_last_field}"
    fields_expr = f"transform(fields, (f, n) -> if({has_trailing_cr}, left(f, length(f) - 1), f)) AS fields"
    return (
        reader.csv(paths, lineSep=line_end)
        .withColumn("fields", prevent_inlining(F.array(*field_names)))
        .where(f"({_IS_BLANK}) IS NOT TRUE")
        .withColumn(
            "content", F.expr(f"struct({fields_expr}, misfit IS NOT NULL AS ragged)")
        )
    )


def _map_fields_by_header(
    records: DataFrame, metadata_cols: list[str], columns: Mapping[str, str]
) -> DataFrame:
    """Map ``fields`` to named columns using each file's ``header``, and drop the header row."""
    column_exprs = [
        f"nullif(get(fields, int(array_position(header, {quote_literal(header)})) - 1), '') "
        f"AS {quote_name(name)}"
        for header, name in columns.items()
    ]
    data_rows = records.where("row_no > 1")
    return data_rows.selectExpr(
        *metadata_cols, "row_no - 1 AS record_no", *column_exprs, "ragged"
    )


def _decode_utf8(content: str) -> str:
    without_bom = (
        f"if(startswith({content}, X'EFBBBF'), substr({content}, 4), {content})"
    )
    return f"make_valid_utf8(string({without_bom}))"


def _copies(sources: pa.Array, targets: pa.Array) -> pa.Array:
    for source, target in zip(sources.to_pylist(), targets.to_pylist()):
        storage.copy_file(source, target)
    return targets


def _contents(locations: pa.Array) -> pa.Array:
    def read_bytes(location: str | None) -> bytes | None:
        if location is None:
            return None
        with storage.open_file(location) as stream:
            return stream.read()

    return pa.array(map(read_bytes, locations.to_pylist()), pa.binary())


def _starts(locations: pa.Array) -> pa.Array:
    """Return each file's header and line terminator, reading only the start of the file."""

    def read_header(location: str) -> tuple[list[str], str]:
        with io.TextIOWrapper(
            storage.open_file(location), "utf-8-sig", "replace", ""
        ) as stream:
            lines, raw_lines = tee(stream)
            reader = csv.reader(lines)
            header = next(filter(None, reader), [])
            return header, (
                "\r"
                if "".join(islice(raw_lines, reader.line_num)).endswith("\r")
                else "\n"
            )

    csv.field_size_limit(2**31 - 1)
    result_type = pa.struct({"header": pa.list_(pa.string()), "line_end": pa.string()})
    return pa.array(map(read_header, locations.to_pylist()), result_type)
