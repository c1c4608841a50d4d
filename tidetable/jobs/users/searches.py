"""Spike detection and prefix aggregation for user search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.functions.measures import Measures, count, total
from tidetable.functions.values import normalize_search_term
from tidetable.jobs.datasets import USER_EVENTS
from tidetable.jobs.users.events import WATERMARK_DELAY, FIVE_MINUTES
from tidetable.operators.keyed import aggregate_by_prefix
from tidetable.operators.windows import window_start
from tidetable.options import RunOptions
from tidetable.streaming.job import LateRowSpec, MicroBatch, StreamJob
from tidetable.streaming.series import SpikeRule, count_windows_with_gaps, spike_signals


def search_spike_signals(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    rule: SpikeRule = SpikeRule(),
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Emit a signal when a term's search volume starts or stops spiking, using 5-minute windows.

    On live input, searches that arrive after their window has closed go to the ``late`` table.
    """

    def process_batch(batch: MicroBatch) -> DataFrame:
        signals = spike_signals(batch.state, batch.rows, ["term"], FIVE_MINUTES, rule)
        search_signals = signals.withColumnRenamed("n_rows", "n_searches")
        return search_signals.select("term", window_start(), "signal", "n_searches")

    job = StreamJob(spark, options)
    searches = job.on_event_time(
        _extract_searches(job.stream(USER_EVENTS, data_dir)).select(
            "seq", "term", "event_ms"
        ),
        delay,
    )
    counts = count_windows_with_gaps(searches, ["term"], FIVE_MINUTES)
    return job.stepwise_result(
        "signals",
        counts,
        process_batch,
        ends=False,
        late=LateRowSpec(searches, FIVE_MINUTES.closes_ms()),
    )


def search_prefix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate searches by term prefix for autocomplete suggestions."""
    measures = Measures(n_searches=count(), total=total("event_count"))
    return aggregate_by_prefix(
        _extract_searches(USER_EVENTS.read(spark, data_dir)), "term", measures
    )


def _extract_searches(events: DataFrame) -> DataFrame:
    searches = events.filter("event_kind = 'search' AND trim(detail) != ''")
    return searches.withColumn("term", normalize_search_term("detail"))
