import random

from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.rows import at, frame
from tidetable.operators import callbacks
from tidetable.operators.callbacks import (
    Aggregator,
    aggregate_with,
    apply_to_cogroups,
    apply_to_windows,
    map_rows,
)
from tidetable.operators.python_rows import map_groups
from tidetable.operators.windows import Windows
from tidetable.session import overridden

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def test_values_round_trip_through_python(spark):
    schema = (
        "n bigint, x double, text string, ts timestamp, flag boolean, items array<int>"
    )
    rows = [(2**63 - 1, float("nan"), "", at("12:00"), False, [1, None]), (None,) * 6]
    assert_rows(map_rows(frame(spark, schema, rows).coalesce(1), tuple, schema), rows)


def test_reduce_matches_builtin_aggregation_when_accumulator_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(callbacks, "MAX_OPEN_ACCUMULATORS", 3)
    df = spark.range(500).selectExpr(
        "nullif(id % 10, 0) AS key", "id * 7 % 101 AS x", "id AS n"
    )
    aggregator = Aggregator.from_reduce(
        lambda a, b: (min(a[0], b[0]), a[1] + b[1]), "x bigint, n bigint"
    )
    assert_rows(
        aggregate_with(df, ["key"], aggregator),
        df.groupBy("key").agg(F.min("x"), F.sum("n")),
    )


def test_window_callback_receives_key_bounds_and_sorted_rows_across_batches(spark):
    def describe_window(key, window, rows):
        yield key[0], window.end_ms, [row.event_ms for row in rows]

    times = random.Random(0).sample(range(100), 100)
    df = frame(spark, "key int, event_ms bigint", [(t % 2, t) for t in times])
    schema = "seen_key int, end_ms bigint, times array<bigint>"
    with overridden(spark, SMALL_BATCH_CONF):
        result = apply_to_windows(
            df, ["key"], Windows("50 ms"), ["event_ms"], describe_window, schema
        )
        expected = [
            (k, t, k, t + 50, list(range(t + k, t + 50, 2)))
            for k in (0, 1)
            for t in (0, 50)
        ]
        assert_rows(result, expected)


def test_map_groups_receives_complete_groups_after_aqe_skew_join(spark):
    left = spark.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id % 50, 0) AS key", "id"
    )
    joined_df = left.join(spark.range(50, numPartitions=8).toDF("key"), "key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, skew_join_conf):
        counts_df = map_groups(
            joined_df,
            ["key"],
            [],
            lambda _, rows: [(sum(1 for _ in rows),)],
            "n_rows int",
        )
        assert_rows(counts_df, left.groupBy("key").count())


def test_cogroup_callback_can_read_sides_in_any_order(spark):
    def read_right_then_left(key, window, left_rows, right_rows):
        yield [row.b for row in right_rows], [row.a for row in left_rows]

    left = frame(
        spark, "key int, event_ms bigint, a int", [(1, 2, 20), (1, 1, 10), (2, 1, 30)]
    )
    right = frame(
        spark,
        "key int, event_ms bigint, b int",
        [(1, 3, 1), (1, 4, 2), (1, 5, 3), (3, 1, 4)],
    )
    schema = "rights array<int>, lefts array<int>"
    windows = Windows("1 second")
    result = apply_to_cogroups(
        left, right, ["key"], windows, ["event_ms"], read_right_then_left, schema
    )
    assert_rows(
        result, [(1, 0, [1, 2, 3], [10, 20]), (2, 0, [], [30]), (3, 0, [4], [])]
    )
