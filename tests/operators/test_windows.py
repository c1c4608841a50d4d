import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows
from tests.support.rows import at, frame, ms
from tidetable.functions.measures import Measures, count, total
from tidetable.operators.keyed import collect_sorted
from tidetable.operators.sessions import merge_intervals, sessions, timestamp_bounds
from tidetable.operators.windows import WINDOW_MS, Windows, window_start


def test_tumbling_windows_are_half_open(spark):
    counts = [("12:00", 1), ("12:04", 2), ("12:03", 3), ("12:08", 4), ("12:10", 5)]
    events_df = frame(
        spark,
        "event_ms bigint, n int",
        [(ms(time_of_day), n) for time_of_day, n in counts],
    )
    totals_df = Windows("5 minutes").aggregate(
        events_df, [], Measures(total=total("n"))
    )
    expected = [(at("12:00"), 6), (at("12:05"), 4), (at("12:10"), 5)]
    assert_rows(totals_df.select(window_start(), "total"), expected)


@pytest.mark.parametrize(("size", "slide"), [(4, 4), (6, 2), (7, 3), (2, 5)])
def test_assigns_each_row_to_windows_containing_its_event_time(spark, size, slide):
    times = range(-12, 13)
    assigned_df = Windows(f"{size} ms", f"{slide} ms").assign(
        frame(spark, "event_ms bigint", zip(times))
    )
    expected = [
        (t, start)
        for t in times
        for start in range(-60, 60, slide)
        if start <= t < start + size
    ]
    assert_rows(assigned_df.select("event_ms", WINDOW_MS), expected)


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="positive"):
        Windows("0 seconds")


def test_session_splits_only_when_inactivity_exceeds_gap(spark):
    df = frame(
        spark,
        "key int, ts timestamp",
        [(1, at(t)) for t in ("12:00", "12:01", "12:02:00.000001")],
    )
    sessions_df = sessions(df, ["key"], col("ts"), "1 minute", Measures(n=count()))
    expected = [
        (at("12:00"), at("12:02"), 2),
        (at("12:02:00.000001"), at("12:03:00.000001"), 1),
    ]
    assert_rows(sessions_df.select(*timestamp_bounds("session"), "n"), expected)


def test_merge_intervals_accepts_zero_or_more_intervals_per_row(spark):
    intervals = [
        [],
        [("12:00", "12:30"), ("14:00", "14:01")],
        [("12:05", "12:06")],
        [("12:30", "12:31")],
    ]
    rows = [
        (1, [(at(start), at(end)) for start, end in row_intervals])
        for row_intervals in intervals
    ]
    df = frame(
        spark, "key int, spans array<struct<start: timestamp, end: timestamp>>", rows
    )
    merged_df = merge_intervals(df, ["key"], col("spans"), Measures(n=count()))
    expected = [(at("12:00"), at("12:31"), 3), (at("14:00"), at("14:01"), 1)]
    assert_rows(merged_df.select(*timestamp_bounds("window"), "n"), expected)


def test_collect_sorted_returns_all_hot_key_values_in_order(spark, hot_groups):
    df = spark.range(500).selectExpr(
        "1 AS key", "id AS value", "nullif(-id, 0) AS position"
    )
    assert_rows(
        collect_sorted(df, ["key"], "value", "position", "values"),
        [(1, list(range(499, -1, -1)))],
    )
