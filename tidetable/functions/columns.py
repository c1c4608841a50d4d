"""Column definitions with range limits, check constraints, comments and computed values.

Rules are held in each field's metadata as SQL text, so they are persisted with the table schema
and still apply when the table is reopened.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when
from pyspark.sql.types import DataType, StructField, StructType

from tidetable.functions.values import null_as_false


def column(
    name: str,
    data_type: DataType,
    comment: str | None = None,
    *,
    required: bool = False,
    unsigned_bits: int | None = None,
    check: str | None = None,
    default: str | None = None,
    on_write: str | None = None,
    on_read: str | None = None,
) -> StructField:
    """Define a column, storing its rules in the field metadata.

    Args:
        required: whether the value must be non-null.
        unsigned_bits: restricts the value to the range 0 to ``2**unsigned_bits - 1``.
        check: SQL predicate that non-null values must satisfy.
        default: SQL expression for the value stored in place of null.
        on_write: SQL expression for a stored generated column, always computed on insert.
        on_read: SQL expression for a virtual column, computed on every read and never stored.
    """
    rules = {
        "comment": comment,
        "required": required,
        "unsigned_bits": unsigned_bits,
        "check": check,
        "if_null": default,
        "on_write": on_write,
        "on_read": on_read,
    }
    return StructField(
        name, data_type, metadata={key: rule for key, rule in rules.items() if rule}
    )


def stored_fields(schema: StructType) -> StructType:
    """Return the physical schema, which excludes on-read columns."""
    return StructType([field for field in schema if "on_read" not in field.metadata])


def to_stored(df: DataFrame, schema: StructType) -> DataFrame:
    """Fill defaults, compute on-write columns and cast each stored column to its declared type."""
    for field in schema:
        if "if_null" in field.metadata:
            input_columns = [field.name] if field.name in df.columns else []
            df = df.withColumn(
                field.name, coalesce(*input_columns, expr(field.metadata["if_null"]))
            )

    def build_cast_expr(field: StructField) -> str:
        value_sql = field.metadata.get("on_write", f"`{field.name}`")
        return f"CAST({value_sql} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, stored_fields(schema)))


def from_stored(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the on-read columns to stored rows."""
    computed_columns = {
        field.name: expr(field.metadata["on_read"]).cast(field.dataType)
        for field in schema
        if "on_read" in field.metadata
    }
    return (
        df.withColumns(computed_columns).select(*schema.names)
        if computed_columns
        else df
    )


def is_allowed(field: StructField) -> Column:
    """Return a non-null predicate that checks an already cast column against the field's constraints."""
    value, rules = col(field.name), field.metadata
    conditions = [value.isNotNull()]
    if "unsigned_bits" in rules:
        conditions.append(
            expr(f"`{field.name}` BETWEEN 0 AND {2 ** rules['unsigned_bits'] - 1}")
        )
    if "check" in rules:
        conditions.append(null_as_false(expr(rules["check"])))
    is_valid = reduce(and_, conditions)
    return is_valid if rules.get("required") else value.isNull() | is_valid


def enforce_schema(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into valid rows, cast to the schema's types, and rejected rows.

    Rejected rows keep their original values, with ``rejected_column`` naming the first invalid column.
    """
    fields = [field for field in schema if field.name in df.columns]
    typed_df = df.withColumn("_given", struct(*df.columns)).withColumns(
        {field.name: col(field.name).try_cast(field.dataType) for field in fields}
    )

    def flag_invalid_column(field: StructField) -> Column:
        cast_failed = col(field.name).isNull() & col("_given")[field.name].isNotNull()
        return when(cast_failed | ~is_allowed(field), field.name)

    validated_df = typed_df.withColumn(
        "rejected_column", coalesce(*map(flag_invalid_column, fields))
    )
    return (
        validated_df.filter("rejected_column IS NULL").select(*df.columns),
        validated_df.filter("rejected_column IS NOT NULL").select(
            "_given.*", "rejected_column"
        ),
    )
