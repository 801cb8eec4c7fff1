"""Shared test helpers."""

import math
from collections import Counter
from contextlib import redirect_stdout, suppress
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnhouse import Table
from tarnhouse.operators.skew import SALTED_KEY_ROWS_SETTING
from tarnhouse.operators.timeline import SLICED_KEY_ROWS_SETTING

# Forces small test inputs through the code paths for large, skewed data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SALTED_KEY_ROWS_SETTING: "10",
    SLICED_KEY_ROWS_SETTING: "10",
}

at = datetime.fromisoformat


class Crash(RuntimeError):
    """Raised to simulate an application crash."""


class CrashesBeforeCommit(Table):
    def commit(self, version):
        raise Crash


class CrashesAfterCommit(Table):
    def commit(self, version):
        super().commit(version)
        raise Crash


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to nine digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{round(value, 9):.9g}")
    return tuple(value) if isinstance(value, list) else value


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run SQL in DuckDB over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    actual = df.toArrow()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (expected, actual)
    ]
    assert schemas[0] == schemas[1], schemas
    expected_rows, actual_rows = (
        to_multiset(row.values() for row in table.to_pylist())
        for table in (expected, actual)
    )
    assert (
        actual_rows == expected_rows
    ), f"missing {list(expected_rows - actual_rows)[:3]}, unexpected {list(actual_rows - expected_rows)[:3]}"


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the total bytes of new shuffle files."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(directory) for directory in disk_manager.localDirsString()]

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            path
            for directory in local_dirs
            for path in directory.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    result = action()
    return result, sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in sizes_before
    )


def write_files(root, contents):
    for name, content in contents.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def read_directory_files(root):
    file_paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in file_paths}
