"""With ``keep_late``, joins and windows write exactly the rows they drop from live input to the late table."""

from dataclasses import replace

import pytest

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.concurrent import parametrize_concurrently
from tests.support.odd_data import write_rows
from tests.support.rows import at, ms
from tidetable.jobs.catalog import all_jobs, get_reference_sql
from tidetable.jobs.datasets import (
    ORDER_AMOUNTS,
    ORDER_ITEMS,
    SENSOR_READINGS,
    USER_EVENTS,
)
from tidetable.options import RunOptions, RunUntil
from tidetable.tables.table import Table

JOBS = all_jobs()

# Per job, with the watermark at 13:19: (latest event time dropped as late, earliest event time fully counted).
LATENESS_BOUNDARIES = {
    "chained_hourly_peaks": ("13:14:59.999", "13:15"),
    "joined_item_hourly_totals": ("13:19", "13:19:00.001"),
    "order_interval_left_join": ("13:19", "13:19:00.001"),
    "order_pair_function": ("13:19", "13:19:00.001"),
    "order_sliding_join": ("13:17:59.999", "13:19"),
    "order_window_cogroup": ("13:14:59.999", "13:15"),
    "order_window_full_join": ("13:14:59.999", "13:15"),
    "sensor_average_job": ("13:18:59.999", "13:19"),
    "sensor_high_low_job": ("13:18:59.999", "13:19"),
    "unkeyed_time_windows": ("13:18:59.999", "13:19"),
    "user_count_window_job": ("13:14:59.999", "13:15"),
}


def write_events(data_dir, *event_times):
    write_rows(
        data_dir, ORDER_AMOUNTS, [(1, 1.5, ms(ts), at(ts)) for ts in event_times]
    )
    write_rows(data_dir, ORDER_ITEMS, [(1, 7, ms(ts), at(ts)) for ts in event_times])
    write_rows(
        data_dir,
        SENSOR_READINGS,
        [(ms(ts), "kiln", ms(ts), 20.0, at(ts)) for ts in event_times],
    )
    return write_rows(
        data_dir,
        USER_EVENTS,
        [(ms(ts), 1, ms(ts), 2, "tap", None, at(ts)) for ts in event_times],
    )


@parametrize_concurrently(LATENESS_BOUNDARIES)
def test_each_row_is_processed_or_written_to_late_table(spark, tmp_dir, name):
    job, (too_late, in_time) = JOBS[name], LATENESS_BOUNDARIES[name]
    final_options = RunOptions(str(tmp_dir / "output"), keep_late=True)
    catch_up_options = replace(final_options, until=RunUntil.CAUGHT_UP, live=True)
    job(
        spark,
        write_events(tmp_dir, "13:00", "13:20"),
        catch_up_options,
        delay="1 minute",
    )
    result_df = job(
        spark, write_events(tmp_dir, too_late, in_time), final_options, delay="1 minute"
    )

    assert_matches_sql(
        result_df,
        write_events(tmp_dir / "timely", "13:00", "13:20", in_time),
        get_reference_sql(job),
    )
    late_df = Table(spark, f"{final_options.output}/late").read()
    if "order_id" in late_df.columns:
        assert_rows(
            late_df,
            [(1, 1.5, None, ms(too_late), True), (1, None, 7, ms(too_late), False)],
        )
    else:
        assert_rows(late_df.select("event_ms"), [(ms(too_late),)])


@pytest.mark.parametrize("at_first", [False, True])
def test_keep_late_cannot_change_for_existing_checkpoint(spark, tmp_path, at_first):
    job = JOBS["sensor_min_job"]
    data_dir = write_events(tmp_path, "13:00")
    options = RunOptions(
        str(tmp_path / "output"), until=RunUntil.CAUGHT_UP, keep_late=at_first
    )
    job(spark, data_dir, options)
    with pytest.raises(ValueError, match="same in all runs"):
        job(spark, data_dir, replace(options, keep_late=not at_first))


def test_job_without_late_rows_rejects_keep_late(spark, tmp_path):
    with pytest.raises(ValueError, match="does not apply"):
        JOBS["order_unwindowed_join"](
            spark, write_events(tmp_path, "13:00"), RunOptions(keep_late=True)
        )
