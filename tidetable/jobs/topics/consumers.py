"""Consumers for a topic whose messages contain one user record per line.

Redelivered messages are deduplicated. Each job reads the stored copy of the topic from its data
directory, or reads from Kafka if ``brokers`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    size,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import DecimalType, StringType, StructType

from tidetable.functions.columns import column
from tidetable.functions.measures import Measures, count, maximum, total
from tidetable.functions.records import FORMATS
from tidetable.jobs.datasets import TOPIC_MESSAGES, USER_DIRECTORY
from tidetable.operators.reconcile import keep_latest
from tidetable.operators.windows import EVENT_MS, Windows, window_columns, window_start
from tidetable.options import RunOptions
from tidetable.sources.topics import (
    BLANK,
    BROKEN,
    GOOD,
    POSITION_COLUMNS,
    decode_messages,
    read_kafka_messages,
)
from tidetable.streaming.counting import emit_complete_blocks
from tidetable.streaming.dedupe import deduplicate_deliveries
from tidetable.streaming.job import LateRowSpec, MicroBatch, StreamJob
from tidetable.tables.loading import load_in_order
from tidetable.tables.table import Layout

USER_UPDATE_TOPICS = ("user_updates",)
USER_ID_TYPE = DecimalType(20, 0)
USER_SCHEMA = StructType(
    [
        column("id", USER_ID_TYPE, required=True, unsigned_bits=64),
        column("name", StringType()),
    ]
)
LINE_KEY = (*POSITION_COLUMNS, "line_no")
BLOCK_KEY = ("topic", "partition_no", "block_no")


def topic_ingest_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    brokers: str | None = None,
    topics: Sequence[str] = USER_UPDATE_TOPICS,
    message_format: str = "json",
) -> DataFrame:
    """Deduplicate and decode messages, persisting the records to the ``users`` table for repeated reads.

    Malformed lines go to the ``quarantine`` table with their position; the rest of the message is still loaded.
    """
    job = StreamJob(spark, options)
    users_table = job.table("users", Layout(sort_by=["id"]))
    quarantine_table = job.table("quarantine")

    def process_batch(batch: MicroBatch) -> None:
        messages = deduplicate_deliveries(
            batch.state, batch.rows, POSITION_COLUMNS, "broker_ts"
        )
        lines = batch.state.cache(
            decode_messages(messages, FORMATS[message_format], USER_SCHEMA)
        )
        batch.emit(users_table, _select_valid_users(lines))
        batch.emit(
            quarantine_table,
            lines.filter(col("status") == BROKEN).select(*LINE_KEY, "piece"),
        )

    job.for_each_batch(
        _stream_messages(job, data_dir, brokers, topics), process_batch, ends=False
    )
    return job.run().read("users").drop("topic")


def topic_broken_messages(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    brokers: str | None = None,
    row_delimiter: str = "\n",
    block_size: int = 100,
    tolerance: int = 5,
) -> DataFrame:
    """Consume messages in blocks, rejecting any block with more than ``tolerance`` malformed messages.

    Valid lines of accepted blocks go to the ``users`` table. Malformed lines, and all non-blank lines
    of rejected blocks, go to ``quarantine``. Returns each block's counts and acceptance status.
    """
    job = StreamJob(spark, options)
    users_table = job.table("users", Layout(sort_by=["id"]))
    quarantine_table = job.table("quarantine")
    blocks_table = job.table("blocks")
    status = col("status")
    is_accepted = col("accepted")
    malformed_offsets = collect_set(when(status == BROKEN, col("offset_no")))

    def process_batch(batch: MicroBatch) -> None:
        messages = deduplicate_deliveries(
            batch.state, batch.rows, POSITION_COLUMNS, "broker_ts"
        )
        blocks = emit_complete_blocks(
            batch.state, messages, ["topic", "partition_no"], "offset_no", block_size
        )
        lines = batch.state.cache(
            decode_messages(blocks, FORMATS["json"], USER_SCHEMA, row_delimiter)
            .withColumn(
                "n_broken",
                size(malformed_offsets.over(Window.partitionBy(*BLOCK_KEY))).cast(
                    "long"
                ),
            )
            .withColumn("accepted", col("n_broken") <= tolerance)
        )
        should_quarantine = (status == BROKEN) | (~is_accepted & (status != BLANK))
        batch.emit(users_table, _select_valid_users(lines.filter(is_accepted)))
        batch.emit(
            quarantine_table,
            lines.filter(should_quarantine).select(
                *LINE_KEY, "piece", "block_no", is_accepted
            ),
        )
        measures = Measures(
            n_messages=count(col("line_no") == 1),
            n_rows_loaded=count(is_accepted & (status == GOOD)),
        )
        batch.emit(
            blocks_table,
            measures.aggregate(lines, [*BLOCK_KEY, "n_broken", "accepted"]),
        )

    job.for_each_batch(
        _stream_messages(job, data_dir, brokers, USER_UPDATE_TOPICS), process_batch
    )
    columns = [
        "partition_no",
        "block_no",
        "n_messages",
        "n_broken",
        "accepted",
        "n_rows_loaded",
    ]
    return job.run().read("blocks").select(*columns)


def topic_directory_upsert(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    brokers: str | None = None,
) -> DataFrame:
    """Upsert records from the topic into the user directory, inserting new users and updating names.

    Each row stores the topic position of its last update, so an older message delivered later is ignored.
    """
    job = StreamJob(spark, options)
    merge_latest = partial(keep_latest, order="set_by")
    users_table = job.table("users", Layout(sort_by=["id"], merge=merge_latest))
    position_type = "struct<broker_ts: timestamp, partition_no: bigint, offset_no: bigint, line_no: int>"

    def prepare_initial_users(directory: DataFrame) -> DataFrame:
        user_id = col("user_id").cast(USER_ID_TYPE).alias("id")
        return directory.select(
            user_id, "user_name", lit(None).cast(position_type).alias("set_by")
        )

    directory = USER_DIRECTORY.read(spark, data_dir)
    load_in_order(
        users_table,
        directory,
        "user_id",
        prepare=prepare_initial_users,
        is_merged=True,
        whole_files=True,
    )

    def process_batch(batch: MicroBatch) -> None:
        lines = decode_messages(batch.rows, FORMATS["json"], USER_SCHEMA).filter(
            col("status") == GOOD
        )
        update_position = struct(
            "broker_ts", "partition_no", "offset_no", "line_no"
        ).alias("set_by")
        updates = lines.select("id", col("name").alias("user_name"), update_position)
        batch.emit(users_table, merge_latest(updates, ["id"]), is_merged=True)

    job.for_each_batch(
        _stream_messages(job, data_dir, brokers, USER_UPDATE_TOPICS),
        process_batch,
        ends=False,
    )
    origin = (
        when(col("set_by").isNull(), "directory").otherwise("topic").alias("origin")
    )
    return job.run().read("users").select("id", "user_name", origin)


def topic_ingestion_time_windows(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    partition_lag: str = "1 minute",
) -> DataFrame:
    """Count each topic's messages and bytes per 2-minute window of broker ingestion time.

    Stored messages are never late. On live input, ``partition_lag`` is the watermark delay that allows
    for lagging partitions; messages that are later still are written to the ``late`` table.
    """
    job = StreamJob(spark, options)
    messages = job.stream(TOPIC_MESSAGES, data_dir).select(
        *POSITION_COLUMNS,
        unix_millis("broker_ts").alias(EVENT_MS),
        octet_length("payload").alias("size"),
    )
    watermarked_messages = job.on_event_time(messages, partition_lag)
    windows = Windows("2 minutes")
    deduplicated_messages = windows.aggregate(
        watermarked_messages, POSITION_COLUMNS, Measures(size=maximum("size"))
    )
    measures = Measures(n_messages=count(), n_bytes=total("size"))
    traffic = measures.aggregate(
        deduplicated_messages, ["topic", *window_columns(deduplicated_messages)]
    )
    results = traffic.select("topic", window_start(), *measures.names)
    return job.result_with_late(
        "traffic", results, LateRowSpec(watermarked_messages, windows.closes_ms())
    )


def _stream_messages(
    job: StreamJob, data_dir: str, brokers: str | None, topics: Sequence[str]
) -> DataFrame:
    if brokers:
        return read_kafka_messages(job.spark, brokers, topics)
    return job.stream(TOPIC_MESSAGES, data_dir).filter(col("topic").isin(*topics))


def _select_valid_users(lines: DataFrame) -> DataFrame:
    return lines.filter(col("status") == GOOD).select(
        *LINE_KEY, "id", col("name").alias("user_name")
    )
