"""Jobs that group and cogroup rows by order ID."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import zip_longest
from math import isfinite
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    col,
    size,
    sort_array,
    when,
)

from tidetable.jobs.datasets import ORDER_ITEMS
from tidetable.jobs.orders.logs import (
    WATERMARK_DELAY,
    FIVE_MINUTES,
    ORDER_KEY,
    UNMATCHED_DEFAULTS,
    is_valid_log_row,
    build_late_row_rule,
    read_logs,
    stream_logs,
    usable,
)
from tidetable.operators.callbacks import WindowBounds, apply_to_cogroups
from tidetable.operators.joins import IS_LEFT, union_tagged_sides, window_cogroup
from tidetable.operators.keyed import collect_sorted
from tidetable.operators.windows import window_start
from tidetable.options import RunOptions
from tidetable.streaming.arrivals import BATCH_MS, WatermarkTimeline, arrival_batches
from tidetable.streaming.closing import emit_closed_window_rows, is_late_for_all_windows
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.tables.table import Layout


def order_window_cogroup(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Cogroup each order's amounts and items per 5-minute window, even when one side is empty."""
    job = StreamJob(spark, options)
    amounts, items = (
        job.on_event_time(usable(log), delay) for log in stream_logs(job, data_dir)
    )
    groups = window_cogroup(amounts, items, ORDER_KEY, FIVE_MINUTES).select(
        "order_id",
        window_start(),
        size("left_rows").cast("long").alias("n_amount_rows"),
        size("right_rows").cast("long").alias("n_item_rows"),
        sort_array(array_compact("left_rows.amount")).alias("amounts"),
        sort_array(array_compact("right_rows.item_id")).alias("item_ids"),
    )
    return job.result(
        "groups", groups, late=build_late_row_rule(amounts, items, FIVE_MINUTES)
    )


def pair_in_turn(
    key: tuple, window: WindowBounds, amounts: Iterator[Any], items: Iterator[Any]
) -> Iterator[tuple]:
    """Pair amounts and items by position, padding the shorter side with default values."""
    for pair_no, (amount_row, item_row) in enumerate(zip_longest(amounts, items), 1):
        yield (
            pair_no,
            amount_row.amount if amount_row else UNMATCHED_DEFAULTS["amount"],
            item_row.item_id if item_row else UNMATCHED_DEFAULTS["item_id"],
        )


def order_cogroup_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair amounts and items one-to-one per order and window using a Python cogroup function."""
    amounts, items = map(usable, read_logs(spark, data_dir))
    order_by = ["event_ms", asc_nulls_last("amount"), asc_nulls_last("item_id")]
    schema = "pair_no bigint, amount double, item_id bigint"
    pairs = apply_to_cogroups(
        amounts, items, ORDER_KEY, FIVE_MINUTES, order_by, pair_in_turn, schema
    )
    return pairs.select("order_id", window_start(), "pair_no", "amount", "item_id")


def share_among_items(
    key: tuple, window: WindowBounds, amounts: Iterator[Any], items: Iterator[Any]
) -> Iterator[tuple]:
    """Allocate the sum of finite amounts evenly across item rows, or to item 0 if there are none."""
    total_amount, item_counts = 0.0, Counter()
    for amount_row, item_row in zip_longest(amounts, items):
        if amount_row and amount_row.amount is not None and isfinite(amount_row.amount):
            total_amount += amount_row.amount
        if item_row:
            item_counts[item_row.item_id] += 1
    item_counts = item_counts or Counter([UNMATCHED_DEFAULTS["item_id"]])
    amount_per_row = total_amount / item_counts.total()
    return ((item_id, amount_per_row * count) for item_id, count in item_counts.items())


def order_settlement_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    function: Callable[
        [tuple, WindowBounds, Iterator[Any], Iterator[Any]], Iterable[tuple]
    ] = share_among_items,
    schema: str = "item_id bigint, amount double",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Settle each order with a cogroup function as its window closes, routing late rows to side outputs.

    The watermark advances per one-minute arrival batch. The ``settlements`` table is partitioned by
    ``output_tag``: 'main', 'late_amount' and 'late_item'.
    """
    job = StreamJob(spark, options)
    is_amount = col(IS_LEFT)
    side_filters = [is_amount, ~is_amount]
    settlements = job.table("settlements", Layout(partition_by="output_tag"))

    def process_batch(batch: MicroBatch) -> None:
        arrivals = arrival_batches(
            batch.state, batch.rows, "arrival_ts", "1 minute", side_filters
        )
        timeline = WatermarkTimeline.of(batch.state, arrivals, delay, side_filters)
        watermarked = batch.state.cache(timeline.stamp(arrivals).drop(BATCH_MS))
        closed_window_rows = emit_closed_window_rows(
            batch.state, watermarked, FIVE_MINUTES, timeline.progress
        )
        sides = map(closed_window_rows.where, side_filters)
        settled = apply_to_cogroups(
            *sides,
            ORDER_KEY,
            FIVE_MINUTES,
            ["event_ms", "amount", "item_id"],
            function,
            schema,
        )
        late_rows = FIVE_MINUTES.assign(
            watermarked.filter(is_late_for_all_windows(FIVE_MINUTES))
        )
        tag = (
            when(is_amount, "late_amount")
            .when(~is_amount, "late_item")
            .otherwise("main")
        )
        value_cols = dict.fromkeys(
            [*settled.columns[len(ORDER_KEY) + 1 :], "item_id", "amount", "event_ms"]
        )
        combined = settled.unionByName(late_rows, allowMissingColumns=True)
        batch.emit(
            settlements,
            combined.select(
                tag.alias("output_tag"), *ORDER_KEY, window_start(), *value_cols
            ),
        )

    logs = [log.filter(is_valid_log_row()) for log in stream_logs(job, data_dir)]
    return (
        job.for_each_batch(union_tagged_sides(*logs), process_batch)
        .run()
        .read("settlements")
    )


def order_items_gathered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each order's item IDs into an array sorted by event time."""
    items = ORDER_ITEMS.read(spark, data_dir).dropna(subset=["order_id", "item_id"])
    items_by_order = collect_sorted(items, ORDER_KEY, "item_id", "event_ms", "item_ids")
    return items_by_order.select(
        "order_id", size("item_ids").cast("long").alias("n_items"), "item_ids"
    )
