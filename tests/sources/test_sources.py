from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows
from tests.support.rows import at, frame
from tidetable.jobs.datasets import TOPIC_MESSAGES
from tidetable.sources.topics import from_kafka_rows

EMPLOYEES = [
    (1, 'Ada "A", \\ B\t', "上海", 25, " Audit", Decimal("20000.00")),
    (2, None, None, None, None, None),
]


def make_remote_df(spark, rows):
    numbered_rows = [(*row, seq) for seq, row in enumerate(rows)]
    return frame(spark, "id bigint, name string, amount float, seq int", numbered_rows)


def test_converts_kafka_rows_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_rows(
        frame(spark, schema, [(None, "é".encode(), "users", 3, 17, at("12:00"))])
    )
    assert messages_df.dtypes == frame(spark, TOPIC_MESSAGES.schema, []).dtypes
    assert_rows(messages_df, [(17, "users", 3, at("12:00"), "é")])
