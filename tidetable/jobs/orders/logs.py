"""Shared constants and helpers for the order jobs. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis, when

from tidetable.functions.time import (
    START_OF_TIME_MS,
    TIME_LIMIT_MS,
    is_valid_event_time,
)
from tidetable.jobs.datasets import ORDER_AMOUNTS, ORDER_ITEMS
from tidetable.operators.joins import IS_LEFT, union_tagged_sides
from tidetable.operators.windows import EVENT_TIME, WINDOW_MS, Windows
from tidetable.plans.splits import SkewSplit, SkewSplits
from tidetable.streaming.job import LateRowSpec, StreamJob

ORDER_KEY = ("order_id",)
PAIR_COLUMNS = ("order_id", "amount", "item_id")
FIVE_MINUTES = Windows("5 minutes")

WATERMARK_DELAY = "5 seconds"
"""How long, in event time, the jobs wait for out-of-order rows."""

UNMATCHED_DEFAULTS = {"amount": 0.0, "item_id": 0}
"""Default values for the missing side of an unmatched row in an outer join."""


def read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the amount and item logs as batch DataFrames."""
    return [dataset.read(spark, data_dir) for dataset in (ORDER_AMOUNTS, ORDER_ITEMS)]


def stream_logs(job: StreamJob, data_dir: str) -> list[DataFrame]:
    """Read the amount and item logs as streaming DataFrames."""
    return [job.stream(dataset, data_dir) for dataset in (ORDER_AMOUNTS, ORDER_ITEMS)]


def stream_logs_with_row_index(job: StreamJob, data_dir: str) -> list[DataFrame]:
    """Stream both logs with each row's index in its file, so salting can spread even exact duplicates."""
    return [
        log.withColumn(f"_{side}_position", col("_metadata.row_index"))
        for side, log in zip(("amount", "item"), stream_logs(job, data_dir))
    ]


def stream_logs_with_watermark(
    job: StreamJob, data_dir: str, delay: str
) -> list[DataFrame]:
    """Stream both logs with event-time watermarks. The slower stream determines the global watermark."""
    return [
        job.on_event_time(log.drop("arrival_ts"), delay)
        for log in stream_logs_with_row_index(job, data_dir)
    ]


def build_late_row_rule(
    amounts: DataFrame, items: DataFrame, windows: Windows | None = None
) -> LateRowSpec:
    """Define a join's late rows by when their ``windows`` close, or by event time if there are no windows."""
    rows = union_tagged_sides(amounts, items).select(
        *PAIR_COLUMNS, "event_ms", col(IS_LEFT).alias("is_amount"), EVENT_TIME
    )
    return LateRowSpec(
        rows, windows.closes_ms() if windows else unix_millis(EVENT_TIME)
    )


def hot_orders(
    job: StreamJob,
    data_dir: str,
    sink: str = "pairs",
    windows: Windows | None = FIVE_MINUTES,
) -> SkewSplits:
    """Return each log's skew splits for the hot order IDs found in this or any earlier run's backlog.

    Skew is measured per window, or over the whole backlog if ``windows`` is None. An order that becomes
    hot after some of its rows were processed is split only after their latest event time.
    """
    logs = read_logs(job.spark, data_dir)
    is_processed = job.was_read(sink)

    def get_latest_processed_times(order_ids: list[int]) -> dict[int, int]:
        processed_rows = union_tagged_sides(
            *[
                log.filter(is_processed & col("order_id").isin(order_ids))
                for log in logs
            ]
        )
        time_ms = when(is_valid_event_time("event_ms"), col("event_ms")).otherwise(
            -TIME_LIMIT_MS
        )
        return dict(processed_rows.groupBy("order_id").agg(F.max(time_ms)).collect())

    def update_splits(stored_splits: list | None) -> list:
        backlogs = [
            usable(log if is_processed is None else log.filter(~is_processed))
            for log in logs
        ]
        sides, window_keys = (
            (map(windows.assign, backlogs), [WINDOW_MS]) if windows else (backlogs, [])
        )
        detected_splits, stored_splits = SkewSplits.find(
            "order_id", *sides, window_keys
        ), stored_splits or [[], []]
        new_splits = [
            [
                split
                for split in splits
                if split.value not in {order_id for order_id, *_ in existing}
            ]
            for splits, existing in zip(
                (detected_splits.left, detected_splits.right), stored_splits
            )
        ]
        order_ids = [split.value for splits in new_splits for split in splits]
        latest_times = (
            get_latest_processed_times(order_ids)
            if order_ids and is_processed is not None
            else {}
        )
        return [
            [
                *existing,
                *[
                    split._replace(
                        after_ms=latest_times.get(split.value, START_OF_TIME_MS)
                    )
                    for split in splits
                ],
            ]
            for splits, existing in zip(new_splits, stored_splits)
        ]

    return SkewSplits(
        "order_id",
        *[
            [SkewSplit(*fields) for fields in side]
            for side in job.revised("hot_orders", update_splits)
        ],
    )


def is_valid_log_row() -> Column:
    """Return whether a row has a non-null order ID and a valid event time."""
    return col("order_id").isNotNull() & is_valid_event_time("event_ms")


def usable(log: DataFrame) -> DataFrame:
    """Keep rows with an order ID and a valid event time, and drop ``arrival_ts``."""
    return log.filter(is_valid_log_row()).drop("arrival_ts")
