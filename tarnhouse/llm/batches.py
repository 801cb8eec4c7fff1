"""Helpers for running vectorized functions on Arrow batches, chunked to limit worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.llm.corpus import clean_text
from tarnhouse.runtime import register_modules_by_value

CHUNK_BYTES = 2**20


def register_pickle_by_value() -> None:
    """Pickle the library's functions by value so executors do not need it installed."""
    register_modules_by_value("tarnhouse")


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield contiguous slices of ``texts``, each exceeding ``chunk_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def apply_arrow(
    function: Callable[..., pa.Array], result_type: str, *inputs: Column
) -> Column:
    """Apply ``function`` to ``inputs`` as an Arrow UDF that is evaluated once per row."""

    def wrapper(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    register_pickle_by_value()
    # The optimizer would duplicate a deterministic UDF call in every filter on its result.
    return F.arrow_udf(wrapper, result_type).asNondeterministic()(*inputs)


def apply_to_text(function: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``function`` to the cleaned ``text`` column in chunks that contain no nulls."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in iter_chunks(texts)])

    return apply_arrow(apply_in_chunks, result_type, clean_text())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row, given their ascending row indices in ``rows``."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
