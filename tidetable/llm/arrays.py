"""Helpers for passing text to NumPy in size-bounded chunks and operating on ragged arrays.

A ragged array is a flat array of values plus ``bounds``, the offsets of each row's contiguous run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20


def slice_by_bytes(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of roughly ``max_bytes`` each, without splitting any value."""
    starts = counts_to_bounds(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    chunk_bounds = run_bounds(starts // max_bytes).tolist()
    return [slice(start, end) for start, end in pairwise(chunk_bounds)]


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with roughly ``max_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. It must return columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column, max_bytes):
            yield pa.record_batch(list(func(chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks sized by the bytes in its first argument."""

    def run(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0]) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*[column[row_slice] for column in columns]) for row_slice in slices]
        )

    return arrow_udf(run, return_type)


def counts_to_bounds(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    bounds[1:] = np.cumsum(counts, dtype=np.int64)
    return bounds


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, start + count)``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    is_nonempty = bounds[1:] > bounds[:-1]
    nonempty_sums = np.add.reduceat(values[: bounds[-1]], bounds[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def distinct_per_run(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each run and their bounds."""
    return count_per_run(values, bounds)[:2]


def count_per_run(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`distinct_per_run`, but also return each value's count within its run."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[bounds] = True
    value_bounds = np.flatnonzero(is_boundary)
    return (
        values[value_bounds[:-1]],
        np.searchsorted(value_bounds, bounds),
        np.diff(value_bounds),
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each run into one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and per-row bounds, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
