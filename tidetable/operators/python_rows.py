"""Apply Python functions to rows and sorted groups using Arrow batches.

Rows are passed as named tuples, and struct values as plain tuples. Each group is an iterator over
a partition sorted by Spark, so it is never loaded fully into memory, and millions of small groups
do not incur the overhead of one DataFrame each.
"""

from __future__ import annotations

import heapq
import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise, repeat, starmap
from operator import itemgetter
from tempfile import TemporaryFile
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000
ROWS_PER_RUN = 100_000
ROWS_PER_READ = 256

KeyedRows = Iterator[tuple[tuple, tuple]]
GroupFunction = Callable[[tuple, Iterator[tuple]], Iterable[tuple]]


def map_partitions(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[KeyedRows], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of (key values, non-key values) pairs.

    ``func`` must yield tuples of the key values followed by the columns of ``schema``.
    """
    schema = StructType(
        [*[df.schema[key] for key in keys], *parse_schema(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    value_cols = [name for name in df.columns if name not in keys]

    def iter_keyed_rows(batches: Iterable[pa.RecordBatch]) -> KeyedRows:
        make_row = namedtuple("Row", value_cols, rename=True)._make
        for batch in batches:
            yield from zip(
                _batch_to_tuples(batch, keys),
                map(make_row, _batch_to_tuples(batch, value_cols)),
            )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_keyed_rows(batches)))
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            columns = zip(zip(*chunk, strict=True), arrow_schema, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` with each group's key values and its sorted rows, excluding the key columns.

    ``func`` must yield tuples matching ``schema``. The key columns are prepended to the result.
    """
    # After a join on the same keys, Spark may optimize away a repartition by those keys and then
    # split the join's partitions, so repartition by a hash instead.
    clustered_df = df.repartition(xxhash64(lit(0), *keys))
    return map_clustered_groups(clustered_df, keys, order_by, func, schema)


def map_clustered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_groups`, but assumes each group is already in a single partition."""

    def process_groups(keyed_rows: KeyedRows) -> Iterator[tuple]:
        for key, group in groupby(keyed_rows, itemgetter(0)):
            for result in func(key, map(itemgetter(1), group)):
                yield (*key, *result)

    return map_partitions(
        df.sortWithinPartitions(*keys, *order_by), keys, process_groups, schema
    )


def parse_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def python_values(array: pa.Array) -> list:
    """Convert an Arrow array to a Python list, in bulk where the type allows."""
    data_type = array.type
    if array.null_count:
        non_null_values = iter(python_values(array.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in python_values(array.is_valid())
        ]
    if pa.types.is_struct(data_type):
        return list(zip(*map(python_values, array.flatten())))
    if pa.types.is_temporal(data_type) or not (
        pa.types.is_primitive(data_type) or pa.types.is_string(data_type)
    ):
        return array.to_pylist()
    return array.to_numpy(zero_copy_only=False).tolist()


def chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield lists of ``size`` items; the last may be shorter."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def external_sort(
    rows: Iterable[tuple], key: Callable[[tuple], Any]
) -> Iterator[tuple]:
    """Sort rows within a task, as Spark cannot sort streams. Large inputs spill to a temporary file."""
    runs = chunks(rows, ROWS_PER_RUN)
    run = next(runs, [])
    if len(run) < ROWS_PER_RUN:
        yield from sorted(run, key=key)
        return

    def read_run(offset: int, end_offset: int) -> Iterator[tuple]:
        while offset < end_offset:
            spill_file.seek(offset)
            chunk = pickle.load(spill_file)
            offset = spill_file.tell()
            yield from chunk

    with TemporaryFile() as spill_file:
        run_offsets = [0]
        while run:
            for chunk in chunks(sorted(run, key=key), ROWS_PER_READ):
                pickle.dump(chunk, spill_file)
            run_offsets.append(spill_file.tell())
            run.clear()
            run = next(runs, [])
        yield from heapq.merge(*starmap(read_run, pairwise(run_offsets)), key=key)


def _batch_to_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterable[tuple]:
    if not columns:
        return repeat((), batch.num_rows)
    return zip(*[python_values(batch.column(name)) for name in columns])
