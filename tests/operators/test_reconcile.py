from datetime import date
from itertools import product

import pytest

from tests.support.compare import assert_rows
from tests.support.rows import at, frame, group_by_key
from tidetable.operators.reconcile import (
    collapse,
    collapse_versions,
    keep_latest,
    aggregate_change_log,
    sum_by_key,
    to_change_log,
)

CHANGE_SCHEMA = "key int, seq int, salary int, sign tinyint, ver int"
UPDATE_ROWS = [(1, 1, 20000, 1, 1), (1, 2, 20000, -1, 1), (1, 3, 30000, 1, 2)]
CANCEL_FIRST_ROWS = [(2, 4, 20000, -1, 1), (2, 5, 20000, 1, 1)]


@pytest.mark.parametrize(
    ("kind", "old", "new"),
    [
        ("int", 1, 2),
        ("date", date(2020, 1, 1), date(2020, 1, 2)),
        ("timestamp", at("12:00"), at("12:01")),
    ],
)
def test_keep_latest_orders_by_version_then_sequence(spark, kind, old, new):
    rows = [(1, 1, new), (1, 2, new), (1, 3, old), (1, 4, None)]
    df = frame(spark, f"key int, seq int, ver {kind}", rows)
    assert_rows(keep_latest(df, ["key"], "seq", "ver"), [(1, 2, new)])
    assert_rows(keep_latest(df, ["key"], "seq"), [(1, 4, None)])


def test_sum_by_key_takes_non_summed_columns_from_first_row(spark):
    schema = "key int, seq int, age int, depart string, salary int"
    df = frame(spark, schema, [(1, 2, 26, "Sales", 10000), (1, 1, 25, None, 20000)])
    assert_rows(sum_by_key(df, ["key"], "seq", ["salary"]), [(1, 1, 25, None, 30000)])
    assert_rows(sum_by_key(df, ["key"], "seq"), [(1, 1, 51, None, 30000)])


def test_out_of_order_cancel_row_collapses_only_with_versions(spark):
    changes_df = frame(spark, CHANGE_SCHEMA, UPDATE_ROWS + CANCEL_FIRST_ROWS)
    assert_rows(
        collapse(changes_df, ["key"], "seq"), UPDATE_ROWS[2:] + CANCEL_FIRST_ROWS
    )
    assert_rows(collapse_versions(changes_df, ["key"], "seq", "ver"), UPDATE_ROWS[2:])
    assert_rows(
        aggregate_change_log(changes_df, ["key"], "net", {"total": "salary"}),
        [(1, 1, 30000)],
    )


def test_full_and_incremental_collapse_match_stack_reference(spark):
    logs = [
        signs for length in range(1, 9) for signs in product((1, -1), repeat=length)
    ]
    rows = [
        (key, seq, sign)
        for key, signs in enumerate(logs)
        for seq, sign in enumerate(signs)
    ]
    expected = []
    for log in group_by_key(rows).values():
        stack = []
        for row in log:
            if row[2] == -1 and stack and stack[-1][2] == 1:
                stack.pop()
            else:
                stack.append(row)
        expected += stack

    changes_df = frame(spark, "key int, seq int, sign tinyint", rows)
    assert_rows(collapse(changes_df, ["key"], "seq"), expected)
    partly_collapsed_df = collapse(
        changes_df.filter("seq < 4"), ["key"], "seq"
    ).unionByName(changes_df.filter("seq >= 4"))
    assert_rows(collapse(partly_collapsed_df, ["key"], "seq"), expected)


def test_change_log_from_upserts_collapses_to_latest_rows(spark, hot_groups):
    upserts_df = spark.range(200).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS key", "id AS seq", "nullif(id % 7, 0) AS x"
    )
    changes_df = to_change_log(upserts_df, ["key"], "seq", "ver").selectExpr(
        "*", "seq * 2 + int(sign > 0) AS position"
    )
    collapsed_df = collapse_versions(changes_df, ["key"], "position", "ver")
    assert_rows(
        collapsed_df.select(*upserts_df.columns),
        keep_latest(upserts_df, ["key"], "seq"),
    )
