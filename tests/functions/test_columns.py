from decimal import Decimal

from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, ShortType, StructType

from tests.support.compare import assert_rows
from tests.support.rows import frame
from tidetable.functions import measures as m
from tidetable.functions.columns import column, enforce_schema


def test_enforce_schema_casts_valid_rows_and_reports_failing_column(spark):
    schema = StructType(
        [
            column("age", ShortType(), required=True, unsigned_bits=8),
            column("salary", DecimalType(9, 2), check="salary >= 0"),
        ]
    )
    valid_rows = [("25", "20000"), ("255", None)]
    bad_ages = [(None, "1"), ("256", "1"), ("-1", "1"), ("old", "x")]
    bad_salaries = [("1", "-1"), ("1", "10000000")]
    df = frame(spark, "age string, salary string", valid_rows + bad_ages + bad_salaries)
    accepted, rejected = enforce_schema(df, schema)
    assert_rows(accepted, [(25, Decimal("20000.00")), (255, None)])
    assert_rows(
        rejected,
        [(*row, "age") for row in bad_ages]
        + [(*row, "salary") for row in bad_salaries],
    )


def test_merged_partial_aggregates_match_direct_aggregation(spark):
    rows = [(1, 1, 4), (1, 2, 4), (1, 2, 1), (1, 3, None), (2, 1, None)]
    df = frame(spark, "key int, part int, x bigint", rows)
    measures = m.Measures(
        n=m.count(),
        n_big=m.count(col("x") > 1),
        total=m.total("x"),
        strict=m.sum_or_null("x"),
        low=m.minimum("x"),
        high=m.maximum("x"),
        mean=m.mean("x"),
        values=m.distinct_values("x"),
        n_values=m.approx_distinct("x"),
    )
    expected = [
        (1, 4, 2, 9, 9, 1, 4, 3.0, [1, 4], 2),
        (2, 1, 0, 0, None, None, None, None, [], 0),
    ]
    assert_rows(measures.aggregate(df, ["key"]), expected)
    assert_rows(
        measures.combine(measures.start(df, ["key", "part"]), ["key"]), expected
    )
