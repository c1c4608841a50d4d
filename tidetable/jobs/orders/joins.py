"""Jobs that join order amounts to order items."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidetable.functions.measures import Measures, count, total
from tidetable.functions.time import timestamp_literal, is_valid_event_time, utc_date
from tidetable.functions.values import is_finite
from tidetable.jobs.orders.logs import (
    WATERMARK_DELAY,
    FIVE_MINUTES,
    ORDER_KEY,
    PAIR_COLUMNS,
    UNMATCHED_DEFAULTS,
    hot_orders,
    build_late_row_rule,
    stream_logs_with_row_index,
    read_logs,
    usable,
    stream_logs_with_watermark,
)
from tidetable.operators.callbacks import apply_to_pairs
from tidetable.operators.joins import (
    HAS_LEFT,
    HAS_RIGHT,
    IS_LEFT,
    interval_join,
    union_tagged_sides,
    unwindowed_join,
    window_join,
)
from tidetable.operators.sessions import timestamp_bounds
from tidetable.operators.windows import EVENT_TIME, WINDOW_MS, Windows, window_start
from tidetable.options import RunOptions
from tidetable.plans.splits import SkewSplits
from tidetable.streaming.job import LATE, STEPS, MicroBatch, StreamJob
from tidetable.streaming.sessions import join_closed_sessions
from tidetable.tables.table import Layout

ITEM_INTERVAL = ("-2 minutes", "1 minute")
"""Interval join bounds on an item's event time, relative to the amount's event time."""


def order_window_join_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Inner join amounts and items by order within 5-minute event-time windows."""
    return _join_in_windows(StreamJob(spark, options), data_dir, "inner", delay)


def order_window_left_join_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Left join within 5-minute windows, defaulting ``item_id`` to 0 for unmatched amounts."""
    return _join_in_windows(StreamJob(spark, options), data_dir, "left", delay)


def order_window_right_join_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Right join within 5-minute windows, defaulting ``amount`` to 0.0 for unmatched items."""
    return _join_in_windows(StreamJob(spark, options), data_dir, "right", delay)


def order_window_full_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Full outer join within 5-minute windows, keeping unmatched rows from both logs for auditing."""
    return _join_in_windows(StreamJob(spark, options), data_dir, "full", delay)


def _join_in_windows(job: StreamJob, data_dir: str, how: str, delay: str) -> DataFrame:
    amounts, items = stream_logs_with_watermark(job, data_dir, delay)
    pairs = window_join(
        amounts,
        items,
        ORDER_KEY,
        FIVE_MINUTES,
        how,
        UNMATCHED_DEFAULTS,
        hot_orders(job, data_dir),
    )
    return job.result(
        "pairs",
        pairs.select(*PAIR_COLUMNS),
        late=build_late_row_rule(amounts, items, FIVE_MINUTES),
    )


def order_sliding_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Join in 2-minute windows that slide every minute, so nearby rows still match across a boundary."""
    job = StreamJob(spark, options)
    amounts, items = stream_logs_with_watermark(job, data_dir, delay)
    sliding_windows = Windows("2 minutes", slide="1 minute")
    pairs = window_join(
        amounts, items, ORDER_KEY, sliding_windows, splits=hot_orders(job, data_dir)
    )
    return job.result(
        "pairs",
        pairs.select(window_start(), *PAIR_COLUMNS),
        late=build_late_row_rule(amounts, items, sliding_windows),
    )


def order_interval_join_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Join each amount to its order's items from 2 minutes before it to 1 minute after it."""
    return _join_in_interval(StreamJob(spark, options), data_dir, "inner", delay)


def order_interval_left_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Left join by interval, emitting an unmatched amount with ``item_id`` 0 once its interval expires."""
    return _join_in_interval(StreamJob(spark, options), data_dir, "left", delay)


def _join_in_interval(job: StreamJob, data_dir: str, how: str, delay: str) -> DataFrame:
    amounts, items = stream_logs_with_watermark(job, data_dir, delay)
    pairs = interval_join(
        amounts,
        items,
        ORDER_KEY,
        *ITEM_INTERVAL,
        how,
        UNMATCHED_DEFAULTS,
        hot_orders(job, data_dir),
    )
    return job.result(
        "pairs", pairs.select(*PAIR_COLUMNS), late=build_late_row_rule(amounts, items)
    )


ITEM_DELAY_SCHEMA = (
    "order_id bigint, amount double, item_id bigint, amount_ms bigint, item_ms bigint, delay_ms bigint, "
    "pair_ts timestamp"
)


def item_delay(amount: Any, item: Any, amount_ms: int, item_ms: int) -> Iterator[tuple]:
    """Yield the amount-to-item delay if both are non-null; ``pair_ts`` is the later time in microseconds."""
    if amount.amount is not None and item.item_id is not None:
        yield *amount, item.item_id, amount_ms, item_ms, item_ms - amount_ms, max(
            amount_ms, item_ms
        ) * 1000


def order_pair_function(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    function: Callable[[Any, Any, int, int], Iterable[tuple]] = item_delay,
    schema: str = ITEM_DELAY_SCHEMA,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Join by interval and apply a Python function to each pair; by default, compute the item's delay."""
    job = StreamJob(spark, options)
    amounts, items = stream_logs_with_watermark(job, data_dir, delay)
    pairs = interval_join(
        amounts, items, ORDER_KEY, *ITEM_INTERVAL, splits=hot_orders(job, data_dir)
    )
    results = apply_to_pairs(
        pairs, [*ORDER_KEY, "amount"], [*ORDER_KEY, "item_id"], function, schema
    )
    return job.result("pairs", results, late=build_late_row_rule(amounts, items))


def joined_item_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Join by interval and sum the paid amounts per item and hour in the same streaming query."""
    job = StreamJob(spark, options)
    amounts, items = stream_logs_with_watermark(job, data_dir, delay)
    non_null_items = items.filter("item_id IS NOT NULL")
    splits = hot_orders(job, data_dir, "hours")
    pairs = interval_join(
        amounts, non_null_items, ORDER_KEY, *ITEM_INTERVAL, splits=splits
    )
    paid_amount = when(is_finite("amount") & (col("amount") > 0), col("amount"))
    measures = Measures(n_pairs=count(), paid_total=total(paid_amount))
    hourly_aggregates = Windows("1 hour").aggregate(pairs, ["item_id"], measures)
    totals = hourly_aggregates.select(
        "item_id", window_start("hour_start"), *measures.names
    )
    return job.result(
        "hours", totals, late=build_late_row_rule(amounts, non_null_items)
    )


def order_session_join(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    gap: str = "5 seconds",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Join within each order's session windows; ``sides`` distinguishes matched from unmatched rows.

    On live input, rows that arrive after their session has closed are written to the ``late`` table.
    """
    match_status = (
        when(~col(HAS_RIGHT), "amount_only")
        .when(~col(HAS_LEFT), "item_only")
        .otherwise("both")
    )

    def process_batch(batch: MicroBatch) -> DataFrame:
        pairs, late_rows = join_closed_sessions(
            batch.state,
            batch.rows,
            ORDER_KEY,
            gap,
            ["item_id"],
            batch.watermark,
            UNMATCHED_DEFAULTS,
        )
        if batch.watermark.before > 0:
            batch.emit(
                late_table,
                late_rows.select(
                    *PAIR_COLUMNS, "event_ms", col(IS_LEFT).alias("is_amount")
                ),
            )
        return pairs.select(
            "order_id",
            *timestamp_bounds("session"),
            "amount",
            "item_id",
            match_status.alias("sides"),
        )

    job = StreamJob(spark, options)
    late_table = job.table(LATE)
    logs = [
        job.on_event_time(usable(log), delay).drop(EVENT_TIME)
        for log in stream_logs_with_row_index(job, data_dir)
    ]
    return job.stepwise_result("pairs", union_tagged_sides(*logs), process_batch)


def order_unwindowed_join(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Join on ``order_id`` with no time bound, emitting each pair once both rows have arrived."""
    job = StreamJob(spark, options)
    logs = [log.drop("arrival_ts") for log in stream_logs_with_row_index(job, data_dir)]
    pairs = unwindowed_join(*logs, ORDER_KEY, hot_orders(job, data_dir, windows=None))
    return job.result("pairs", pairs.select(*PAIR_COLUMNS))


def order_join_backfill_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    streamed_before: str = "2024-03-01",
) -> DataFrame:
    """Stream the window join up to an arrival-time cutoff, then backfill the dates affected by later rows.

    The stream keeps all windows open until the end of its input, so no rows are dropped as late. The
    backfill is idempotent: it recomputes and overwrites the affected date partitions from the full
    logs and leaves other partitions untouched.
    """
    job = StreamJob(spark, replace(options, live=False))
    pairs_table = job.table("pairs", Layout(partition_by="event_date"))
    is_before_cutoff = col("arrival_ts") < timestamp_literal(streamed_before)
    splits = hot_orders(job, data_dir, STEPS)
    streams = [
        job.on_event_time(log.filter(is_before_cutoff))
        for log in stream_logs_with_row_index(job, data_dir)
    ]
    streamed_pairs = _daily_pairs(streams, "stream", splits)
    job.for_each_batch(
        streamed_pairs, lambda batch: batch.emit(pairs_table, batch.rows), ends=False
    ).run()

    logs = read_logs(spark, data_dir)
    event_date = utc_date(col("event_ms"))
    late_rows = union_tagged_sides(*logs).filter(
        ~is_before_cutoff & is_valid_event_time("event_ms")
    )
    # Only one value per affected partition is collected to the driver.
    affected_dates = [
        row[0] for row in late_rows.select(event_date).distinct().collect()
    ]
    affected_logs = [
        log.filter(is_valid_event_time("event_ms")).filter(
            event_date.isin(affected_dates)
        )
        for log in logs
    ]
    pairs_table.replace_partitions(
        affected_dates, _daily_pairs(affected_logs, "backfill", splits)
    )
    pairs_table.purge()
    return pairs_table.read()


def _daily_pairs(logs: list[DataFrame], origin: str, splits: SkewSplits) -> DataFrame:
    pairs = window_join(*map(usable, logs), ORDER_KEY, FIVE_MINUTES, splits=splits)
    event_date = utc_date(col(WINDOW_MS)).alias("event_date")
    return pairs.select(event_date, *PAIR_COLUMNS, lit(origin).alias("origin"))
