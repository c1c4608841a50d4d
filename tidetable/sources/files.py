"""Identify each row's source file, so that already processed files can be skipped."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

FILE_VERSION = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
"""SQL expression for a hash that identifies a row's source file and changes when it is modified."""


def path_id(path: str = "_metadata.file_path") -> str:
    """Return a SQL expression that hashes a URI, ignoring its scheme and the slashes after it."""
    return f"xxhash64(regexp_replace({path}, '^[^/]*/+', ''))"


def is_file_id_in(file_id: str, ids: Collection[int]) -> Column:
    """Check whether a file's ID is in ``ids``. Spark evaluates this before opening the file."""
    return (
        expr(f"{file_id} IN ({', '.join(f'{value}L' for value in ids)})")
        if ids
        else lit(False)
    )
