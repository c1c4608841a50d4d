import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows
from tests.support.rows import frame
from tidetable.functions.time import (
    duration_ms,
    floor_div,
    floor_to,
    format_minute,
    to_epoch_ms,
    is_valid_event_time,
    parse_minute,
)


def test_duration_parsing():
    assert [duration_ms(text) for text in ("5 minutes", "-2 minutes", "1 ms")] == [
        300_000,
        -120_000,
        1,
    ]
    with pytest.raises(ValueError, match="whole number"):
        duration_ms("5")


def test_naive_timestamps_default_to_utc():
    assert (
        to_epoch_ms("1970-01-02") == to_epoch_ms("1970-01-02 08:00+08:00") == 86_400_000
    )


def test_floor_functions_round_down_without_precision_loss(spark):
    values = [-11, -10, -1, 0, 9, 10, 2**62 + 7]
    rounded = frame(spark, "x bigint", [(x,) for x in values]).select(
        floor_to(col("x"), 10), floor_div(col("x"), 10)
    )
    assert_rows(rounded, [(x // 10 * 10, x // 10) for x in values])


def test_minute_format_round_trips_including_dst_gap(spark):
    rows = [("2020-12-15 12:04",), ("2024-03-10 02:30",), ("1970-01-01 00:00",)]
    parsed = parse_minute(col("text"))
    result = frame(spark, "text string", rows).select(parsed, format_minute(parsed))
    assert_rows(result, [(to_epoch_ms(text), text) for (text,) in rows])


def test_null_and_out_of_range_event_times_are_invalid(spark):
    df = frame(spark, "t bigint", [(None,), (-1,), (1_700_000_000_000_000_000,)])
    assert_rows(
        df.filter(~is_valid_event_time("t")), [(None,), (1_700_000_000_000_000_000,)]
    )
