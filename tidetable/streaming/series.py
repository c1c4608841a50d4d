"""Cross-window state for comparing each key's results with its earlier windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from tidetable.functions.measures import Measures, count
from tidetable.functions.values import null_as_false
from tidetable.operators.reconcile import keep_latest
from tidetable.operators.windows import EVENT_MS, WINDOW_MS, Windows
from tidetable.plans.pieces import WindowFrame
from tidetable.streaming.state import HistoryTable, State


def compare_across_windows(
    state: State, partials_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Compare each closed window's partial aggregates with those of the key's earlier windows.

    Returns a 1-based ``window_no`` and four result structs: ``current``, ``previous`` (the preceding
    window, regardless of age), ``earlier`` (all preceding windows) and ``running`` (all windows up
    to and including this one). State holds one row per key.
    """
    history = HistoryTable(
        "series", keys, shrink=partial(keep_latest, keys=keys, order=WINDOW_MS)
    )
    windows_df = partials_df.withColumns(
        {"current": struct(*measures.finished()), "window_no": lit(1)}
    )
    # The state row holds the window count and merged aggregates up to and including its own window.
    windows_df = state.with_recalled(
        history, windows_df.withColumn("_is_new", lit(True))
    )
    preceding_spec, running_spec = (
        frame.window(keys, WINDOW_MS)
        for frame in (WindowFrame.BEFORE, WindowFrame.THROUGH)
    )
    cumulative_df = state.shared(
        windows_df.withColumns(
            {
                "window_no": F.sum("window_no").over(running_spec),
                "previous": lag("current").over(
                    Window.partitionBy(*keys).orderBy(WINDOW_MS)
                ),
                "earlier": struct(*measures.finished_over(preceding_spec)),
                **{
                    name: merge(col(name)).over(running_spec)
                    for name, merge in measures.mergers.items()
                },
            }
        )
    )
    state.remember(
        history, history.shrink(cumulative_df.drop("previous", "earlier", "_is_new"))
    )
    result_df = cumulative_df.filter("_is_new").withColumn(
        "running", struct(*measures.finished())
    )
    return result_df.drop("_is_new", *measures.columns)


@dataclass(frozen=True)
class SpikeRule:
    """Flags a window whose row count spikes above its baseline.

    A spike has at least ``min_count`` rows and exceeds the baseline mean by more than ``deviations``
    population standard deviations. The baseline covers the preceding ``n_baseline`` windows,
    including empty ones.
    """

    n_baseline: int = 12
    min_count: int = 5
    deviations: int = 3

    def spikes(
        self, n_rows: Column, baseline_sum: Column, baseline_sum_squares: Column
    ) -> Column:
        """Return whether a window is a spike, avoiding division and square roots to keep the result exact."""
        excess = n_rows * self.n_baseline - baseline_sum
        scaled_variance = (
            baseline_sum_squares * self.n_baseline - baseline_sum * baseline_sum
        )
        return (
            (n_rows >= self.min_count)
            & (excess > 0)
            & (excess * excess > scaled_variance * self.deviations**2)
        )


def count_windows_with_gaps(
    rows: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Return ``n_rows`` for every non-empty tumbling window and every empty window directly after one."""
    size_ms = windows.size_ms
    midpoint_ms = col(WINDOW_MS) + size_ms
    sliding_windows = Windows(f"{2 * size_ms} ms", slide=windows.size)
    counts = sliding_windows.aggregate(
        rows, keys, Measures(n_rows=count(col(EVENT_MS) >= midpoint_ms))
    )
    return counts.select(*keys, midpoint_ms.alias(WINDOW_MS), "n_rows")


def spike_signals(
    state: State,
    counts: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    rule: SpikeRule,
) -> DataFrame:
    """Emit a 'start' or 'stop' ``signal``, with ``n_rows``, whenever a key starts or stops spiking.

    Takes closed windows from :func:`count_windows_with_gaps` and keeps those needed for later
    baselines in state.
    """
    size_ms = windows.size_ms
    window_start = col(WINDOW_MS)
    counts = state.shared(
        state.with_held("recent_windows", counts.withColumn("_is_new", lit(True)))
    )
    retention_cutoff_ms = (
        state.advance("newest_window", counts, window_start).now
        - rule.n_baseline * size_ms
    )
    state.hold(
        "recent_windows",
        counts.filter(window_start >= retention_cutoff_ms).drop("_is_new"),
    )

    n_rows = col("n_rows").cast("decimal(15,0)")
    window_spec = Window.partitionBy(*keys).orderBy(window_start)
    baseline_spec = window_spec.rangeBetween(-rule.n_baseline * size_ms, -size_ms)
    baseline_sum = coalesce(F.sum(n_rows).over(baseline_spec), lit(0))
    baseline_sum_squares = coalesce(F.sum(n_rows * n_rows).over(baseline_spec), lit(0))
    flagged_df = counts.withColumn(
        "_spikes", rule.spikes(n_rows, baseline_sum, baseline_sum_squares)
    )
    with_previous_df = flagged_df.withColumn(
        "_spiked",
        null_as_false(
            F.max("_spikes").over(window_spec.rangeBetween(-size_ms, -size_ms))
        ),
    )
    signal = when(col("_spikes"), "start").otherwise("stop").alias("signal")
    return with_previous_df.filter("_is_new AND _spikes != _spiked").select(
        *keys, WINDOW_MS, signal, "n_rows"
    )
