"""Strict decoding and encoding of single-line text records.

Spark's built-in readers are permissive: they round decimals, trim numbers, coerce numbers to strings
and ignore trailing content after a JSON object. This module parses a record exactly or rejects it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from tidetable.functions.columns import is_allowed

# A JSON string (group 1 is its body), or a JSON number that is not used as a key (group 2).
JSON_TOKEN = (
    r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    r"|(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*:)"
)
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


class RecordFormat(Protocol):
    """Serialization format for single-line records."""

    def split(self, line: Column, schema: StructType) -> Column:
        """Split the line into raw fields, in the representation the other methods expect."""

    def is_record(self, line: Column, raw: Column, schema: StructType) -> Column:
        """Check that the line is exactly one well-formed record with the expected kinds of fields."""

    def texts(self, raw: Column, schema: StructType) -> list[Column]:
        """Return each field as a string column, with null for missing values."""

    def encode(self, schema: StructType) -> Column:
        """Serialize the current row to a line that decodes back to the same row."""


@dataclass(frozen=True)
class Delimited:
    """Delimited fields, optionally double-quoted with inner quotes doubled. Empty fields are null."""

    separator: str

    def split(self, line: Column, schema: StructType) -> Column:
        separator = re.escape(self.separator)
        field_pattern = rf'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator}]*+){separator}'
        return regexp_extract_all(
            concat(line, lit(self.separator)), lit(field_pattern), 1
        )

    def is_record(self, line: Column, raw: Column, schema: StructType) -> Column:
        return (size(raw) == len(schema)) & (array_join(raw, self.separator) == line)

    def texts(self, raw: Column, schema: StructType) -> list[Column]:
        def unquote(text: Column) -> Column:
            unescaped = replace(
                text.substr(lit(2), length(text) - 2), lit('""'), lit('"')
            )
            return (
                when(text.isin("", '""'), None)
                .when(text.startswith('"'), unescaped)
                .otherwise(text)
            )

        return [unquote(get(raw, i)) for i in range(len(schema))]

    def encode(self, schema: StructType) -> Column:
        def quote_if_needed(text: Column) -> Column:
            quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
            needs_quotes = text.contains('"') | text.contains(self.separator)
            return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))

        string_cols = [col(name).cast("string") for name in schema.names]
        is_lossy = reduce(
            or_, [(text == "") | text.contains("\n") for text in string_cols]
        )
        error = raise_error("A delimited record cannot hold empty text or a line feed")
        return when(is_lossy, error).otherwise(
            concat_ws(self.separator, *map(quote_if_needed, string_cols))
        )


@dataclass(frozen=True)
class JsonObject:
    """One JSON object per line. ``keys`` maps column names to JSON keys where they differ.

    Before parsing, every string ``"a"`` is rewritten to ``"|a"`` and every number ``1.50`` to
    ``"1.50|"``, which preserves the JSON type of each value and the exact digits of each number.
    """

    keys: Mapping[str, str] = field(default_factory=dict)

    def split(self, line: Column, schema: StructType) -> Column:
        fields_ddl = ", ".join(
            f"`{self._tagged_key(name)}`: string" for name in schema.names
        )
        envelope_schema = (
            f"values array<struct<{fields_ddl}>>, end string, damage string"
        )
        # All input keys are tagged, so a line cannot close the envelope early without being detected.
        tagged = regexp_replace(line, JSON_TOKEN, '"$2|$1"')
        envelope_json = concat(lit('{"values":['), tagged, lit('],"end":""}'))
        return from_json(envelope_json, envelope_schema, STRICT_JSON)

    def is_record(self, line: Column, raw: Column, schema: StructType) -> Column:
        record = get(raw["values"], 0)
        is_well_formed = raw["damage"].isNull() & raw["end"].isNotNull()
        conditions = [is_well_formed, size(raw["values"]) == 1, record.isNotNull()]
        for name, text in zip(schema.names, self.texts(raw, schema)):
            conditions.append(
                record[self._tagged_key(name)].isNull() | text.isNotNull()
            )
        return reduce(and_, conditions)

    def texts(self, raw: Column, schema: StructType) -> list[Column]:
        def extract_value(struct_field: StructField) -> Column:
            value = get(raw["values"], 0)[self._tagged_key(struct_field.name)]
            if isinstance(struct_field.dataType, BooleanType):
                return when(value.isin("true", "false"), value)
            if isinstance(struct_field.dataType, NumericType):
                return when(~value.startswith("|"), substring_index(value, "|", 1))
            return when(value.startswith("|"), substr(value, lit(2)))

        return [extract_value(struct_field) for struct_field in schema]

    def encode(self, schema: StructType) -> Column:
        values = [col(name).alias(self.keys.get(name, name)) for name in schema.names]
        return to_json(struct(*values))

    def _tagged_key(self, name: str) -> str:
        return "|" + self.keys.get(name, name)


FORMATS: Mapping[str, RecordFormat] = {
    "csv": Delimited(","),
    "tsv": Delimited("\t"),
    "json": JsonObject(),
}


def decode(
    df: DataFrame, line_col: str, record_format: RecordFormat, schema: StructType
) -> DataFrame:
    """Parse ``line_col`` and append the columns of ``schema`` plus an ``is_valid`` flag.

    The parsed values are undefined for invalid lines.
    """

    def parse_fields(strings: Column) -> Column:
        values = [
            _parse_strict(strings[i], f).alias(f.name) for i, f in enumerate(schema)
        ]
        return _evaluate_once(
            struct(*values), lambda row: null_if_parse_failed(row, strings)
        )

    def null_if_parse_failed(row: Column, strings: Column) -> Column:
        checks = [
            strings[i].isNull() | row[name].isNotNull()
            for i, name in enumerate(schema.names)
        ]
        return when(reduce(and_, checks), row)

    def parse_record(raw: Column) -> Column:
        strings = array(*record_format.texts(raw, schema))
        return when(
            record_format.is_record(col(line_col), raw, schema),
            _evaluate_once(strings, parse_fields),
        )

    # Explode a single-element array so the optimizer does not repeat decoding per column and filter.
    decoded = explode(
        transform(array(record_format.split(col(line_col), schema)), parse_record)
    )
    is_valid = reduce(and_, map(is_allowed, schema), col("_record").isNotNull())
    flattened = df.withColumn("_record", decoded).select("*", "_record.*")
    return flattened.withColumn("is_valid", is_valid).drop("_record")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_strict(text: Column, struct_field: StructField) -> Column:
    """Cast ``text`` to the field's type, or null if that requires rounding, trimming or coercion."""
    data_type = struct_field.dataType
    value = text.try_cast(data_type)
    if isinstance(data_type, DecimalType) and data_type.scale:
        integer_digits = data_type.precision - data_type.scale
        digits_pattern = (
            rf"[0-9]{{1,{max(integer_digits, 1)}}}(\.[0-9]{{1,{data_type.scale}}})?"
        )
    elif isinstance(data_type, (DecimalType, IntegralType)):
        digits_pattern = "[0-9]+"
    else:
        return value
    sign_pattern = "" if "unsigned_bits" in struct_field.metadata else "-?"
    return when(text.rlike(rf"\A{sign_pattern}{digits_pattern}\z"), value)
