import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import frame, group_by_key
from tidetable.plans import sampling
from tidetable.plans.materialize import broadcast_if_small
from tidetable.plans.pieces import (
    RANGE_ID,
    RANGES_PER_PARTITION,
    WindowFrame,
    RangePartitioner,
    RunningAggregate,
)
from tidetable.plans.salting import HotKeys
from tidetable.session import overridden, get_shuffle_partitions

FRAME_PREDICATES = {
    WindowFrame.BEFORE: lambda current, other: other < current,
    WindowFrame.THROUGH: lambda current, other: other <= current,
    WindowFrame.ONWARD: lambda current, other: other >= current,
    WindowFrame.AFTER: lambda current, other: other > current,
    WindowFrame.WHOLE: lambda current, other: True,
}


def make_skewed_df(spark, n_rows):
    """Build a DataFrame with a third of its rows on key 0 and an unevenly spaced ordering column."""
    return spark.range(n_rows).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id * id AS position"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_scan_matches_brute_force(spark, hot_groups, keys):
    rng = random.Random(0)
    values = [None, *range(-5, 9)]
    rows = [
        (rng.choice([None, None, 1, 1, n]), n - 40, rng.choice(values))
        for n in range(150)
    ]
    df = frame(spark, "key int, position int, x int", rows)
    partitioner = RangePartitioner.find(df, keys, "position")
    assert partitioner.is_split

    cases = [
        (agg_fns, bounds)
        for agg_fns in ((F.sum, sum), (F.min, min), (F.max, max))
        for bounds in WindowFrame
    ]
    running_aggs = {
        f"c{n}": RunningAggregate(agg_fn, "x", bounds)
        for n, ((agg_fn, _), bounds) in enumerate(cases)
    }

    def brute_force(row, group):
        for (_, agg_fn), bounds in cases:
            values = [
                x
                for _, position, x in group
                if FRAME_PREDICATES[bounds](row[1], position) and x is not None
            ]
            yield agg_fn(values) if values else None

    groups = group_by_key(rows, lambda row: row[: len(keys)]).values()
    expected = [(*row, *brute_force(row, group)) for group in groups for row in group]
    assert_rows(partitioner.scan(df, **running_aggs), expected)


def test_splits_only_hot_key_into_small_ranges(spark):
    df = make_skewed_df(spark, 900_000)
    labelled_df = RangePartitioner.find(df, ["key"], "position").label(df)
    sizes = collect_rows(
        labelled_df.filter(col(RANGE_ID).isNotNull()).groupBy("key", RANGE_ID).count()
    )
    assert {key for key, _, _ in sizes} == {0}
    assert max(size for _, _, size in sizes) < 900_000 / get_shuffle_partitions(spark)
    assert len(sizes) <= RANGES_PER_PARTITION * get_shuffle_partitions(spark)


def test_scan_handles_thousands_of_ranges(spark, hot_groups):
    df = make_skewed_df(spark, 30_000)
    with overridden(spark, {"spark.sql.shuffle.partitions": "20000"}):
        partitioner = RangePartitioner.find(df, ["key"], "position")
    assert partitioner.most_cuts > 3_000
    ranks_df = (
        partitioner.scan(df, rank=RunningAggregate(F.sum, lit(1)))
        .filter("key = 0")
        .select("position", "rank")
    )
    assert_rows(ranks_df, [(9 * n * n, n + 1) for n in range(10_000)])


def test_detects_and_salts_hot_keys(spark):
    df = make_skewed_df(spark, 900_000)
    hot_keys = HotKeys.find(df, "key")
    assert hot_keys.values == [0]
    assert (
        hot_keys.scatter(df, "salt").filter("key = 0").select("salt").distinct().count()
        == hot_keys.ways
    )


def test_oversized_sample_is_resampled_from_full_dataset(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_FETCHED_ROWS", 200)
    sampled_ids = sampling.bounded_sample(spark.range(100_000), 0.5, 100)[
        "id"
    ].to_pylist()
    assert len(sampled_ids) == 100
    assert min(sampled_ids) < 10_000 and max(sampled_ids) > 90_000


def test_skips_broadcast_above_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert_rows(broadcast_if_small(df, max_rows=10), df)
