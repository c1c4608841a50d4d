"""Column expression helpers for numeric, boolean and string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, lower, trim


def is_finite(col_name: str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(col_name) < float("inf")


def clamp_non_negative(col_name: str) -> Column:
    """Replace null and negative values with 0."""
    return greatest(col_name, lit(0))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps rows where it was null."""
    return coalesce(condition, lit(False))


def normalize_search_term(col_name: str) -> Column:
    """Lowercase a search term and trim leading and trailing spaces."""
    return trim(lower(col_name))
