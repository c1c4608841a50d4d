"""Tests for record encoding and decoding. All corrupted lines are synthetic."""

import json
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, StringType, StructType

from tests.support.compare import assert_rows
from tests.support.rows import frame
from tidetable.functions.columns import column
from tidetable.functions.records import FORMATS, decode

USER_SCHEMA = StructType(
    [
        column("id", DecimalType(20, 0), required=True, unsigned_bits=64),
        column("name", StringType()),
    ]
)


class RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def parse_with_python(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            line,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    raw_id = parsed.get("id")
    name = parsed.get("name")
    if (
        type(raw_id) is RawJsonNumber
        and re.fullmatch("[0-9]+", raw_id)
        and int(raw_id) < 2**64
    ):
        return (int(raw_id), name) if name is None or type(name) is str else None
    return None


def test_json_decoding_matches_python_on_corrupted_lines(spark):
    rng = random.Random(0)
    valid_lines = [
        '{"id":18446744073709551615,"name":"a\\"b\\\\ 12|\\u00e9"}',
        ' {"name": null, "x": [1.5e3, {"id": -1}, true, "\\n"], "id": 0} ',
        '{"id":7,"end":"","name":""}',
    ]
    fragments = [
        *"{}[]:,\"\\ \t|-.e019'/",
        "null",
        "NaN",
        ',"id":3',
        '{"end":""}',
        "1:",
    ]
    lines = list(valid_lines)
    for _ in range(20_000):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(["", *fragments])
                + line[position + rng.choice([0, 1, 1, 5]) :]
            )
        lines.append(line)

    decoded = decode(
        frame(spark, "line string", [(line,) for line in lines]),
        "line",
        FORMATS["json"],
        USER_SCHEMA,
    )
    expected = [
        (line, *record) for line in lines if (record := parse_with_python(line))
    ]
    assert len(expected) > 500
    assert_rows(decoded.filter("is_valid").select("line", "id", "name"), expected)


@pytest.mark.parametrize("name", FORMATS)
def test_encode_decode_round_trip(spark, name):
    rows = [
        (-1, 'a,"b"\t\\', Decimal("-0.50"), 1.5e-7, True, date(2020, 6, 5)),
        (2**62, " 技术部 ", Decimal("9999999.99"), None, False, None),
        (3, None, None, 2.0, None, None),
    ]
    schema = (
        "id bigint, text string, money decimal(9,2), x double, flag boolean, day date"
    )
    original = frame(spark, schema, rows)
    encoded = original.select(FORMATS[name].encode(original.schema).alias("line"))
    decoded = decode(encoded, "line", FORMATS[name], original.schema)
    assert_rows(decoded.filter("is_valid").select(*original.columns), rows)
