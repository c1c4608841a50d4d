"""Test watermarks, crash recovery and processing-time behavior on real streaming queries."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import input_file_name

from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.odd_data import EdgeCaseData, write_rows
from tests.support.rows import at, ms
from tidetable.jobs.catalog import all_jobs, get_reference_sql
from tidetable.jobs.datasets import (
    ORDER_AMOUNTS,
    ORDER_ITEMS,
    SENSOR_READINGS,
    USER_EVENTS,
)
from tidetable.jobs.users.records import address_parameters
from tidetable.operators.callbacks import flat_map
from tidetable.options import RunOptions, RunUntil
from tidetable.streaming.job import StreamJob
from tidetable.streaming.signals import InputEndedError
from tidetable.streaming.state import StoredState
from tidetable.tables.table import Table

JOBS = all_jobs()


@pytest.fixture
def finishing(tmp_path):
    return RunOptions(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture
def pausing(finishing):
    return replace(finishing, until=RunUntil.CAUGHT_UP, live=True)


def make_events(*timed_counts):
    return [
        (n, 1, ms(ts) if ts else None, n, "view", "/?a=1", at("13:00"))
        for ts, n in timed_counts
    ]


def make_readings(*event_times):
    return [(0, "kiln", ms(ts), 20.0, at(ts)) for ts in event_times]


@contextmanager
def live(spark, job, data_dir, options, **parameters):
    """Run a job in the background with a one-second trigger interval until the context exits."""
    options = replace(
        options, until=RunUntil.STOPPED, interval="1 second", stop_after="3 minutes"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, options, **parameters)
        try:
            yield
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()


def wait_for(condition):
    deadline = time.monotonic() + 120
    while time.monotonic() < deadline:
        try:
            if value := condition():
                return value
        except (AnalysisException, FileNotFoundError):
            pass
        time.sleep(0.3)
    raise TimeoutError


def test_windows_close_on_watermark_and_at_end_of_input(
    spark, tmp_path, pausing, finishing
):
    job = JOBS["user_count_window_job"]
    first_batch = make_events(
        ("12:00", 1), ("12:04", 2), ("12:03", 3), ("12:08", 4), ("12:10", 5), (None, 6)
    )
    data_dir = write_rows(tmp_path, USER_EVENTS, first_batch)
    assert_rows(job(spark, data_dir, pausing), [("2020-12-15 12:00", 1, 6)])

    write_rows(tmp_path, USER_EVENTS, make_events(("12:01", 100), ("12:06", 10)))
    expected = [
        ("2020-12-15 12:00", 1, 6),
        ("2020-12-15 12:05", 1, 14),
        ("2020-12-15 12:10", 1, 5),
    ]
    assert_rows(job(spark, data_dir, finishing), expected)
    assert_rows(job(spark, data_dir, finishing), expected)
    assert_rows(spark.read.parquet(f"{finishing.output}/rejected"), first_batch[-1:])


@pytest.mark.parametrize(
    "name", ["order_window_left_join_job", "order_interval_left_join"]
)
def test_left_join_emits_unmatched_row_only_after_watermark(
    spark, tmp_path, pausing, name
):
    def append_and_run(order_id, ts):
        write_rows(tmp_path, ORDER_AMOUNTS, [(order_id, 1.5, ms(ts), at(ts))])
        write_rows(tmp_path, ORDER_ITEMS, [(99, 7, ms(ts), at(ts))])
        return JOBS[name](spark, str(tmp_path), pausing)

    assert_rows(append_and_run(1, "13:04"), [])
    assert_rows(append_and_run(2, "13:05:04"), [])
    assert_rows(append_and_run(3, "13:05:06"), [(1, 1.5, 0)])


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize("name", ["user_window_retractions", "ad_billing_daily_job"])
def test_micro_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, pausing, finishing, monkeypatch, name, after_commit
):
    job = JOBS[name]
    data = EdgeCaseData(late=True)
    original_commit = StoredState.commit

    def failing_commit(state):
        if after_commit:
            original_commit(state)
        raise RuntimeError("power cut")

    job(spark, data.write(tmp_path, 0, 3), pausing)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredState, "commit", failing_commit)
        job(spark, data.write(tmp_path, 1, 3), pausing)
    assert_matches_sql(
        job(spark, data.write(tmp_path, 2, 3), finishing),
        tmp_path,
        get_reference_sql(job),
    )


def test_join_distributes_duplicate_rows_across_tasks(
    spark, tmp_path, finishing, hot_groups
):
    write_rows(tmp_path, ORDER_AMOUNTS, [(1, 1.5, ms("13:00"), at("13:00"))] * 200)
    write_rows(tmp_path, ORDER_ITEMS, [(1, 7, ms("13:01"), at("13:01"))])
    joined_df = JOBS["order_window_left_join_job"](spark, str(tmp_path), finishing)
    assert_rows(joined_df, [(1, 1.5, 7)] * 200)
    assert joined_df.select(input_file_name()).distinct().count() > 1


@pytest.mark.parametrize("name", ["order_window_full_join", "order_interval_left_join"])
def test_splits_join_key_that_becomes_hot_after_first_run(
    spark, tmp_path, pausing, finishing, hot_groups, name
):
    def append_and_run(ts, n_items, options):
        write_rows(
            tmp_path,
            ORDER_AMOUNTS,
            [(1, 1.5, ms(ts) + offset_ms, at(ts)) for offset_ms in (0, 600_000)],
        )
        write_rows(tmp_path, ORDER_ITEMS, [(1, n_items, ms(ts), at(ts))] * n_items)
        return JOBS[name](spark, str(tmp_path), options)

    append_and_run("13:00", 1, replace(pausing, live=False))
    write_rows(tmp_path, ORDER_ITEMS, [(1, 2, ms("13:00"), at("14:00"))] * 5)
    joined_df = append_and_run("14:00", 300, finishing)
    assert_matches_sql(joined_df, tmp_path, get_reference_sql(JOBS[name]))
    assert (
        joined_df.filter("item_id = 300").select(input_file_name()).distinct().count()
        > 1
    )


def test_open_session_row_is_counted_and_closed_session_row_goes_to_late_table(
    spark, tmp_path, pausing, finishing
):
    job = JOBS["user_sessions"]
    job(
        spark,
        write_rows(
            tmp_path, USER_EVENTS, make_events(("11:00", 1), ("12:00", 2), ("12:10", 4))
        ),
        pausing,
    )
    result_df = job(
        spark,
        write_rows(tmp_path, USER_EVENTS, make_events(("12:05", 8), ("11:01", 16))),
        finishing,
    )
    assert_rows(
        result_df,
        [(1, at("11:00"), at("11:30"), 1, 1), (1, at("12:00"), at("12:40"), 3, 14)],
    )
    assert_rows(Table(spark, f"{finishing.output}/late").read().select("seq"), [(16,)])


def test_live_job_processes_initial_backlog_without_dropping_rows(
    spark, tmp_path, pausing
):
    for row in make_events(("12:30", 1), ("12:31", 2), ("12:32", 4), ("12:01", 8)):
        write_rows(tmp_path, USER_EVENTS, [row])
    closed_windows_df = JOBS["user_count_window_job"](
        spark, str(tmp_path), replace(pausing, max_files_per_batch=1)
    )
    assert_rows(closed_windows_df, [("2020-12-15 12:00", 1, 8)])


def test_session_join_writes_closed_session_rows_to_late_table(
    spark, tmp_path, pausing, finishing
):
    def append_and_run(event_times, options):
        write_rows(
            tmp_path, ORDER_AMOUNTS, [(1, 1.5, ms(ts), at(ts)) for ts in event_times]
        )
        write_rows(
            tmp_path, ORDER_ITEMS, [(2, 7, ms(event_times[-1]), at(event_times[-1]))]
        )
        return JOBS["order_session_join"](spark, str(tmp_path), options)

    append_and_run(
        ["13:00:00", "13:00:05", "13:00:10", "13:00:15", "13:00:20"], pausing
    )
    append_and_run(["13:00:21"], pausing)
    joined_df = append_and_run(["12:00", "13:00:01", "13:00:22"], finishing).filter(
        "order_id = 1"
    )
    assert_rows(
        joined_df.select("session_start", "session_end"),
        [(at("13:00"), at("13:00:27"))] * 8,
    )
    assert_rows(
        Table(spark, f"{finishing.output}/late").read(),
        [(1, 1.5, None, ms("12:00"), True)],
    )


@pytest.mark.parametrize(
    ("name", "error"),
    [
        ("user_periodic_panes", StreamingQueryException),
        ("user_sessions", InputEndedError),
        ("unkeyed_time_windows", InputEndedError),
    ],
)
def test_raises_on_rows_after_end_of_input(spark, tmp_path, finishing, name, error):
    JOBS[name](
        spark, write_rows(tmp_path, USER_EVENTS, make_events(("12:00", 1))), finishing
    )
    with pytest.raises(error, match="after the end of the input"):
        JOBS[name](
            spark,
            write_rows(tmp_path, USER_EVENTS, make_events(("12:01", 2))),
            finishing,
        )


def test_flat_map_supports_streaming_input(spark, tmp_path, finishing):
    job = StreamJob(spark, finishing)
    views_df = job.stream(
        USER_EVENTS, write_rows(tmp_path, USER_EVENTS, make_events(("12:00", 5)))
    )
    url_params_df = flat_map(
        views_df,
        address_parameters,
        "seq bigint, number int, name string, value string",
    )
    assert_rows(job.result("parameters", url_params_df), [(5, 1, "a", "1")])


def test_totals_refresh_on_processing_time_while_source_is_idle(
    spark, tmp_path, finishing
):
    data_dir = write_rows(tmp_path, USER_EVENTS, make_events(("12:00", 1), (None, 2)))
    [(*totals, first_refresh)] = collect_rows(
        JOBS["wall_clock_emission"](spark, data_dir, finishing)
    )
    assert totals == [1, 2, 3]
    table = StreamJob(spark, finishing).table("totals")
    version = table.snapshot().version
    with live(spark, JOBS["wall_clock_emission"], data_dir, finishing):
        wait_for(lambda: table.snapshot().version >= version + 2)
    [(*totals, last_refresh)] = collect_rows(table.read())
    assert totals == [1, 2, 3] and last_refresh > first_refresh


def test_processing_time_windows_close_while_source_is_idle(spark, tmp_path, finishing):
    data_dir = write_rows(tmp_path, SENSOR_READINGS, make_readings("12:00", "15:00"))
    with live(
        spark, JOBS["sensor_processing_time_windows"], data_dir, finishing, clock=None
    ):
        closed_windows = wait_for(
            lambda: collect_rows(spark.read.parquet(f"{finishing.output}/windows"))
        )
    [(window_type, _, start, n_readings, _)] = closed_windows
    assert (window_type, n_readings) == ("tumbling", 2) and start.year > 2020


def test_writes_stream_to_console_sink(spark, tmp_path, finishing):
    job = StreamJob(spark, finishing)
    stream_df = job.stream(
        USER_EVENTS, write_rows(tmp_path, USER_EVENTS, make_events(("12:00", 5)))
    )
    job.print("console", stream_df).run()
    assert (tmp_path / "checkpoint/sinks/console/commits/0").exists()
    with pytest.raises(ValueError, match="already has a sink"):
        job.write("console", stream_df)
