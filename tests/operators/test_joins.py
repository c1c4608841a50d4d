import random

import pytest

from tests.support.compare import assert_rows
from tests.support.rows import frame, ms
from tidetable.operators.callbacks import apply_to_pairs
from tidetable.operators.joins import (
    interval_join,
    split_by_membership,
    session_join,
    unwindowed_join,
    window_join,
)
from tidetable.operators.windows import Windows
from tidetable.plans.salting import HotKeys
from tidetable.plans.splits import SkewSplit, SkewSplits

# Sample rows: (order ID, amount or item ID, time of day).
AMOUNTS = [(1, 22.1, "13:01"), (2, 22.2, "13:03"), (4, 22.3, "13:04")]
AMOUNTS += [(4, 22.4, "13:05"), (5, 22.5, "13:07"), (6, 22.6, "13:09")]
ITEMS = [(1, 121, "13:01"), (2, 122, "13:03"), (3, 123, "13:04")]
ITEMS += [(4, 124, "13:05"), (5, 125, "13:07"), (7, 126, "13:09")]

MATCHED = [(1, 22.1, 121), (2, 22.2, 122), (4, 22.4, 124), (5, 22.5, 125)]
UNMATCHED_AMOUNTS = [(4, 22.3, 0), (6, 22.6, 0)]
UNMATCHED_ITEMS = [(3, 0.0, 123), (7, 0.0, 126)]
DEFAULTS = {"amount": 0.0, "item_id": 0}
PAIR_COLUMNS = ("order_id", "amount", "item_id")


@pytest.fixture
def logs(spark):
    return [
        frame(
            spark,
            f"order_id bigint, {field_ddl}, event_ms bigint",
            [(*row[:2], ms(row[2])) for row in rows],
        )
        for field_ddl, rows in (("amount double", AMOUNTS), ("item_id bigint", ITEMS))
    ]


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [
        ("inner", []),
        ("left", UNMATCHED_AMOUNTS),
        ("right", UNMATCHED_ITEMS),
        ("full", UNMATCHED_AMOUNTS + UNMATCHED_ITEMS),
    ],
)
def test_window_join(logs, how, unmatched):
    joined_df = window_join(*logs, ["order_id"], Windows("5 minutes"), how, DEFAULTS)
    assert_rows(joined_df.select(*PAIR_COLUMNS), MATCHED + unmatched)


@pytest.mark.parametrize(
    ("how", "unmatched"), [("inner", []), ("left", [(6, 22.6, 0)])]
)
def test_interval_join_matches_across_window_boundaries(logs, how, unmatched):
    joined_df = interval_join(
        *logs, ["order_id"], "-2 minutes", "1 minute", how, DEFAULTS
    )
    assert_rows(joined_df.select(*PAIR_COLUMNS), [*MATCHED, (4, 22.3, 124), *unmatched])


@pytest.mark.parametrize(("lower", "upper"), [(-2, 1), (0, 0), (3, 5), (-9, -7)])
def test_interval_bucketing_emits_each_pair_exactly_once(spark, lower, upper):
    left = spark.range(-40, 40).selectExpr("1 AS key", "id AS event_ms", "id AS l")
    right = left.withColumnRenamed("l", "r")
    joined_df = interval_join(left, right, ["key"], f"{lower} ms", f"{upper} ms")
    times = range(-40, 40)
    assert_rows(
        joined_df.select("l", "r"),
        [(a, b) for a in times for b in times if lower <= b - a <= upper],
    )


def test_session_join_keeps_unmatched_rows(logs):
    joined_df = session_join(*logs, ["order_id"], "5 seconds", DEFAULTS)
    assert_rows(
        joined_df.select(*PAIR_COLUMNS), MATCHED + UNMATCHED_AMOUNTS + UNMATCHED_ITEMS
    )
    assert_rows(
        joined_df.filter("has_left").select(*PAIR_COLUMNS), MATCHED + UNMATCHED_AMOUNTS
    )


def test_hot_key_split_on_both_sides_emits_each_pair_exactly_once(spark):
    left = spark.range(40).selectExpr("nullif(id % 4 % 3, 2) AS key", "id AS l")
    right = left.withColumnRenamed("l", "r")
    splits = SkewSplits("key", [SkewSplit(0, 3)], [SkewSplit(0, 2), SkewSplit(1, 2)])
    assert_rows(unwindowed_join(left, right, ["key"], splits), left.join(right, "key"))


@pytest.mark.parametrize("how", ["left", "right", "full", "interval"])
def test_skew_splits_on_either_side_preserve_outer_join_results(spark, how):
    rng = random.Random(1)
    left, right = (
        frame(
            spark,
            f"key int, event_ms bigint, {name} int",
            [(n % 3, rng.randrange(400), n) for n in range(200)],
        )
        for name in "lr"
    )

    def run_join(splits):
        if how == "interval":
            return interval_join(
                left, right, ["key"], "-4 ms", "2 ms", "left", splits=splits
            )
        return window_join(
            left, right, ["key"], Windows("10 ms", slide="5 ms"), how, splits=splits
        )

    assert_rows(
        run_join(
            SkewSplits(
                "key",
                [SkewSplit(0, 3), SkewSplit(1, 4, 150)],
                [SkewSplit(0, 5, 100), SkewSplit(2, 9)],
            )
        ),
        run_join(None),
    )


def test_pair_callback_works_with_window_and_interval_joins(logs):
    def minutes_apart(amount, item, amount_ms, item_ms):
        return [(amount.amount, item.item_id, (item_ms - amount_ms) // 60_000)] * (
            amount.order_id == 4
        )

    def apply_callback(df):
        return apply_to_pairs(
            df,
            PAIR_COLUMNS[:2],
            ["item_id"],
            minutes_apart,
            "amount double, item bigint, apart int",
        )

    assert_rows(
        apply_callback(window_join(*logs, ["order_id"], Windows("5 minutes"))),
        [(22.4, 124, 0)],
    )
    interval_joined_df = interval_join(*logs, ["order_id"], "-2 minutes", "1 minute")
    assert_rows(apply_callback(interval_joined_df), [(22.3, 124, 1), (22.4, 124, 0)])


def test_split_by_membership_returns_matched_and_unmatched_rows(spark):
    df = frame(spark, "key int, n int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    split = split_by_membership(
        df, frame(spark, "key int", [(1,), (1,), (None,)]), HotKeys("key", [1], ways=4)
    )
    assert_rows(split.kept, [(1, 1), (1, 2)])
    assert_rows(split.dropped, [(2, 3), (None, 4)])
