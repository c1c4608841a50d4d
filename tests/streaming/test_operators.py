"""Test stateful operators against worked examples and row-by-row references, in batch and micro-batch mode."""

import random
from functools import partial
from itertools import pairwise
from operator import ge, gt

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import at, frame, group_by_key, ms
from tidetable.functions.measures import Measures, count, maximum, total
from tidetable.operators.windows import Windows
from tidetable.session import overridden
from tidetable.streaming.arrivals import BATCH_MS, WatermarkTimeline, arrival_batches
from tidetable.streaming.conditions import (
    PredicateCondition,
    PatternCondition,
    IncreaseRule,
    VolumeCondition,
)
from tidetable.streaming.counting import emit_count_panes, aggregate_count_windows
from tidetable.streaming.lateness import emit_window_updates
from tidetable.streaming.series import SpikeRule, count_windows_with_gaps, spike_signals
from tidetable.streaming.sessions import emit_session_changes
from tidetable.streaming.state import HistoryTable, State, StateFolder, StoredState
from tidetable.streaming.thresholds import emit_threshold_panes
from tidetable.tables import table


@pytest.fixture
def in_steps(spark, tmp_path, monkeypatch):
    """Return a helper that runs an operator over micro-batches with early state compaction and collects its output."""
    monkeypatch.setattr(table, "PARTS_PER_LEVEL", 2)

    def run(operator, schema, batches):
        results = []
        for batch_id, rows in enumerate(batches):
            state_folder = StateFolder(spark, str(tmp_path))
            state = StoredState(
                state_folder, batch_id, input_ended=batch_id == len(batches) - 1
            )
            results += collect_rows(operator(state, frame(spark, schema, rows)))
            state.commit()
            state.release()
        return results

    return run


def split_into_batches(rows, *split_indices):
    return [rows[start:end] for start, end in pairwise([0, *split_indices, len(rows)])]


def test_late_rows_retract_sessions_they_merge(in_steps):
    arrivals = [
        [(5, "12:00:25"), (7, "12:02:05")],
        [(3, "12:03:35"), (4, "12:03:50"), (3, "12:04:15")],
        [(8, "12:02:50")],
        [(9, "12:01:15")],
        [(3, "12:06:40")],
        [(8, "12:07:20"), (1, "12:07:45")],
    ]
    expected_changes = [[5, 7], [10], [-7, -10, 25], [-5, -25, 39], [3], [-3, 12]]

    def operator(state, df):
        changelog_df = emit_session_changes(
            state, df, ["key"], "1 minute", {"total": col("value")}
        )
        return changelog_df.selectExpr(BATCH_MS, "sign * total")

    batches = [
        [(1, value, ms(ts), n) for value, ts in rows] for n, rows in enumerate(arrivals)
    ]
    result = in_steps(
        operator, f"key int, value int, event_ms bigint, {BATCH_MS} bigint", batches
    )
    assert_rows(
        result,
        [
            (batch_id, change)
            for batch_id, changes in enumerate(expected_changes)
            for change in changes
        ],
    )


def test_delayed_row_is_assigned_to_open_batch(in_steps):
    batches = [
        [(1, at("12:00:10")), (2, at("12:01:10"))],
        [(3, at("12:00:50"))],
        [(4, at("12:02:00"))],
    ]
    operator = partial(arrival_batches, arrival="ts", period="1 minute")
    result = in_steps(operator, "n int, ts timestamp", batches)
    assert_rows(
        result, [(1, ms("12:00")), (2, ms("12:01")), (3, ms("12:01")), (4, ms("12:02"))]
    )


def generate_skewed_rows(n_rows, value_fn):
    """Generate (key, seq, value) rows, most of which share one hot key."""
    rng = random.Random(n_rows)
    return [
        (rng.choice([1, 1, 1, 1, None, 2 + seq % 9]), seq, value_fn(rng, seq))
        for seq in range(n_rows)
    ]


@pytest.mark.parametrize(("size", "slide"), [(6, 4), (2, 5)])
def test_count_windows_support_any_size_and_slide(in_steps, hot_groups, size, slide):
    rows = generate_skewed_rows(120, lambda rng, _: rng.randrange(100))
    expected = [
        (
            key,
            end // slide,
            group[end - 1][1],
            max(x for _, _, x in group[max(end - size, 0) : end]),
        )
        for key, group in group_by_key(rows).items()
        for end in range(slide, len(group) + 1, slide)
    ]

    def operator(state, df):
        return aggregate_count_windows(
            state, df, ["key"], "seq", Measures(top=maximum("x")), size, slide
        )

    assert_rows(
        in_steps(
            operator,
            "key int, seq bigint, x int",
            split_into_batches(rows, 50, 51, 51, 54),
        ),
        expected,
    )


def test_count_panes_carry_state_across_small_batches(in_steps):
    rows = generate_skewed_rows(30, lambda rng, _: rng.randrange(100))
    expected = []
    for key, group in group_by_key(rows).items():
        _, seqs, values = zip(*group)
        for end in range(4, len(group) + 1, 4):
            expected.append(
                (
                    key,
                    end // 4,
                    seqs[end - 1],
                    [sum(values[end - 4 : end])],
                    [sum(values[:end])],
                )
            )

    def operator(state, df):
        return emit_count_panes(
            state, df, ["key"], "seq", Measures(total=total("x")), every=4
        )

    assert_rows(
        in_steps(
            operator,
            "key int, seq bigint, x int",
            split_into_batches(rows, 2, 3, 14, 15),
        ),
        expected,
    )


def stretches(rows, should_fire):
    """Yield the expected completed panes for each key, closing a pane whenever ``should_fire`` returns true."""
    for key, group in group_by_key(rows).items():
        pane, baseline, pane_no = [], group[0], 0
        for row in group:
            pane.append(row[2])
            if should_fire(pane, baseline[2]):
                pane_no += 1
                yield key, pane_no, row[1], len(pane)
                pane, baseline = [], row


def make_pane_operator(rule):
    def operator(state, df):
        panes_df = emit_threshold_panes(
            state, df, ["key"], "seq", rule, Measures(n_rows=count())
        )
        return panes_df.select("key", "pane_no", "row.seq", "n_rows")

    return operator


ODOMETER_GENERATORS = {
    "steady": lambda rng, seq: seq * 2.0,
    "noisy": lambda rng, seq: seq + rng.randrange(-90, 90) / 10,
    "reset": lambda rng, seq: seq % 170 * (1.0 + seq // 340),
    "crawling": lambda rng, seq: seq / 20,
}


@pytest.mark.parametrize("odometer", ODOMETER_GENERATORS)
def test_increase_rule_on_split_key_matches_single_pass(spark, hot_groups, odometer):
    rows = generate_skewed_rows(600, ODOMETER_GENERATORS[odometer])
    inclusive = odometer == "steady"
    compare = ge if inclusive else gt
    expected = stretches(rows, lambda pane, baseline: compare(pane[-1] - baseline, 10))
    operator = make_pane_operator(IncreaseRule("x", 10.0, inclusive))
    assert_rows(
        operator(State(), frame(spark, "key int, seq bigint, x double", rows)), expected
    )


def test_panes_span_arrow_batches(spark):
    rows = generate_skewed_rows(300, lambda rng, _: rng.randrange(6))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        panes = collect_rows(
            make_pane_operator(VolumeCondition("full", "x", 20))(
                State(), frame(spark, "key int, seq bigint, x int", rows)
            )
        )
    assert_rows(panes, stretches(rows, lambda pane, _: sum(pane) >= 20))


def test_conditions_combine_with_all_and_any(in_steps, hot_groups):
    def should_fire(pane, _):
        return (
            (pane[-1] == 0 and sum(pane) >= 12)
            or pane[-2:] == [1, 2]
            or sum(pane) >= 40
        )

    x = col("x")
    rule = (
        PredicateCondition("zero", x == 0) & VolumeCondition("some", "x", 12)
    ) | PatternCondition("step", x == 1, x == 2)
    rows = generate_skewed_rows(500, lambda rng, _: rng.choice([0, 1, 2, 3, 3, 5, 5]))
    operator = make_pane_operator(rule | VolumeCondition("full", "x", 40))
    result = in_steps(
        operator, "key int, seq bigint, x int", split_into_batches(rows, 201, 202)
    )
    assert_rows(result, stretches(rows, should_fire))


def test_micro_batch_order_takes_precedence_over_order_column(in_steps):
    batches = [
        [(1, 10, 4), (1, 11, 4), (1, 12, 4)],
        [(1, 1, 4), (1, 2, 4)],
        [(1, 5, 4)],
    ]
    result = in_steps(
        make_pane_operator(VolumeCondition("full", "x", 8)),
        "key int, seq bigint, x int",
        batches,
    )
    assert_rows(result, [(1, 1, 11, 2), (1, 2, 1, 2), (1, 3, 5, 2)])


def test_window_is_updated_until_grace_period_ends(in_steps):
    def operator(state, df):
        windows = Windows("5 minutes")
        timeline = WatermarkTimeline.of(state, df, "0 ms")
        windowed_df = windows.assign(timeline.stamp(df))
        measures = Measures(total=total("n"))
        return emit_window_updates(
            state,
            windowed_df,
            [],
            windows,
            measures,
            timeline.progress,
            grace="2 minutes",
        )

    arrivals = [
        ("12:01", 1),
        ("12:06:59", 2),
        ("12:02", 4),
        ("12:07", 8),
        ("12:03", 16),
    ]
    batches = [[(ms(ts), n, batch_id)] for batch_id, (ts, n) in enumerate(arrivals)]
    expected = [(ms("12:00"), 1), (ms("12:05"), 2), (ms("12:00"), 5), (ms("12:05"), 10)]
    assert_rows(
        in_steps(operator, f"event_ms bigint, n int, {BATCH_MS} bigint", batches),
        expected,
    )


def test_spike_starts_above_baseline_and_stops_on_empty_window(spark, in_steps):
    windows = Windows("10 ms")
    rule = SpikeRule(n_baseline=2, min_count=3, deviations=1)
    rows_per_window = {0: 1, 10: 2, 20: 4, 30: 4, 40: 5, 50: 9, 90: 2}
    df = frame(
        spark,
        "event_ms bigint",
        [(start + n,) for start, size in rows_per_window.items() for n in range(size)],
    )
    counts = sorted(collect_rows(count_windows_with_gaps(df, [], windows)))
    assert counts == sorted({**rows_per_window, 60: 0, 100: 0}.items())
    operator = partial(spike_signals, keys=[], windows=windows, rule=rule)
    expected = [(20, "start", 4), (30, "stop", 4), (40, "start", 5), (60, "stop", 0)]
    assert_rows(
        in_steps(
            operator,
            "window_ms bigint, n_rows bigint",
            split_into_batches(counts, 3, 4, 6),
        ),
        expected,
    )


def test_small_batch_prunes_scan_of_large_state(spark, tmp_path):
    state_folder = StateFolder(spark, str(tmp_path))
    history = HistoryTable("totals", ["id"])
    first_state = StoredState(state_folder, 0, input_ended=False)
    first_state.remember(history, spark.range(2_000_000, numPartitions=2))
    first_state.commit()

    second_state = StoredState(state_folder, 1, input_ended=False)
    second_state.cache = lambda df: df
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = second_state.recall(
            history, frame(spark, "id bigint", [(7,), (1_500_000,)])
        )
        assert_rows(matched_df.collect(), [(7,), (1_500_000,)])
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.longMetric("numOutputRows").value() <= 50_000
