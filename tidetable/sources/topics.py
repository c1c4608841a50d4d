"""Read messages from partitioned topics and decode their payloads into records.

A message stream has the columns ``topic``, ``partition_no``, ``offset_no``, ``broker_ts`` and
``payload``, whether it comes from a broker or from a stored copy.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode, split, trim, when
from pyspark.sql.types import StructType

from tidetable.functions.records import RecordFormat, decode

POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
"""The columns that identify a message."""

GOOD, BROKEN, BLANK = "good", "broken", "blank"


def read_kafka_messages(
    spark: SparkSession, brokers: str, topics: Sequence[str]
) -> DataFrame:
    """Subscribe to topics from the earliest offsets. Requires Spark's Kafka connector on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    return df.selectExpr(
        "offset AS offset_no",
        "topic",
        "CAST(partition AS bigint) AS partition_no",
        "timestamp AS broker_ts",
        "CAST(value AS string) AS payload",
    )


def decode_messages(
    messages_df: DataFrame,
    record_format: RecordFormat,
    schema: StructType,
    row_delimiter: str = "\n",
) -> DataFrame:
    """Split each payload into lines and decode them. Every message produces at least one row.

    Adds a one-based ``line_no``, the raw line as ``piece``, the columns of ``schema``, and a
    ``status``: ``GOOD`` if valid, ``BROKEN`` if malformed, or ``BLANK`` if empty or only spaces.
    """
    lines = split(coalesce("payload", lit("")), re.escape(row_delimiter))
    lines_df = messages_df.select(
        "*", posexplode(lines).alias("line_no", "piece")
    ).drop("payload")
    status = (
        when(trim("piece") == "", BLANK).when(col("is_valid"), GOOD).otherwise(BROKEN)
    )
    return (
        decode(lines_df, "piece", record_format, schema)
        .withColumns({"line_no": col("line_no") + 1, "status": status})
        .drop("is_valid")
    )
