"""All-time running totals per user."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tidetable.jobs.datasets import USER_EVENTS
from tidetable.jobs.users.events import (
    USER_KEY,
    filter_events_with_user,
    count_and_total_measures,
)
from tidetable.operators.reconcile import keep_latest
from tidetable.options import RunOptions
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.tables.table import Layout


def totals_per_user(events: DataFrame) -> DataFrame:
    """Return each user's all-time ``n_rows`` and ``total`` from a batch or streaming DataFrame."""
    return count_and_total_measures().aggregate(
        filter_events_with_user(events), USER_KEY
    )


def user_running_totals(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Maintain each user's running total in a keyed table, upserting only the totals that changed."""
    job = StreamJob(spark, options)
    totals_table = job.table(
        "totals", Layout(sort_by=USER_KEY, merge=partial(keep_latest, order="revision"))
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(
            totals_table,
            batch.rows.withColumn("revision", batch.revision),
            is_merged=True,
        )

    updated_totals = totals_per_user(job.stream(USER_EVENTS, data_dir))
    job.for_each_batch(updated_totals, process_batch, mode="update", ends=False)
    return job.run().read("totals").drop("revision")


def wall_clock_emission(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Refresh all user totals at a fixed processing-time interval, even when the input is idle.

    The interval is ``options.interval``, and ``refreshed_ts`` records the time of the last refresh.
    """
    job = StreamJob(spark, options)
    totals_table = job.table("totals")
    events = job.kept_running(job.stream(USER_EVENTS, data_dir))
    refreshed_totals = totals_per_user(events).withColumn(
        "refreshed_ts", current_timestamp()
    )
    job.for_each_batch(
        refreshed_totals,
        lambda batch: totals_table.overwrite(batch.rows),
        mode="complete",
        ends=False,
    )
    return job.run().read("totals")
