"""Tests for job side outputs, persisted tables and read behavior."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.odd_data import write_rows
from tests.support.rows import at, ms
from tidetable.cli import main
from tidetable.jobs.catalog import all_jobs, get_reference_sql
from tidetable.jobs.datasets import (
    ORDER_AMOUNTS,
    ORDER_ITEMS,
    SENSOR_READINGS,
    USER_EVENTS,
    VIDEO_PLAYS,
)
from tidetable.operators.evictors import keep_trailing
from tidetable.operators.windows import Windows
from tidetable.options import RunOptions
from tidetable.tables.table import Table

JOBS = all_jobs()


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    return lambda name, **parameters: JOBS[name](
        spark, odd_dir, RunOptions(str(tmp_path)), **parameters
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


@pytest.fixture
def exact(odd_dir):
    return lambda sql: collect_rows(run_sql(odd_dir, sql))


def test_on_time_and_late_outputs_account_for_all_events(run, stored, exact):
    late = run("late_rows_side_output").select(col("event_count").alias("total"))
    combined_total = stored("totals").select("total").union(late).agg(F.sum("total"))
    assert_rows(
        combined_total,
        exact(
            "SELECT sum(event_count) FROM user_events WHERE user_id + event_ms IS NOT NULL"
        ),
    )


def test_every_event_is_sessionized_or_written_unchanged_to_late_output(
    spark, odd_dir, run, stored, exact
):
    [(n_sessionized,)] = collect_rows(
        run("user_session_timed_retractions").selectExpr("sum(sign * n_rows)")
    )
    [(n_valid,)] = exact("SELECT count(user_id + event_ms) FROM user_events")
    events = USER_EVENTS.read(spark, odd_dir)
    late = stored("late")
    assert (
        0 < late.count() == n_valid - n_sessionized and late.exceptAll(events).isEmpty()
    )


def test_late_data_rewrites_only_the_affected_view_partition(spark, tmp_path):
    def ingest_play(play_id, day):
        start = at("12:00").replace(day=day)
        data_dir = write_rows(
            tmp_path,
            VIDEO_PLAYS,
            [(play_id, 1, 9, None, start, 10 * play_id, None, None, start)],
        )
        return JOBS["video_daily_view_job"](
            spark, data_dir, RunOptions(str(tmp_path / "output"))
        )

    def list_partition_files(day):
        return (
            Table(spark, str(tmp_path / "output/figures"))
            .read([date(2020, 12, day)])
            .inputFiles()
        )

    ingest_play(1, 14), ingest_play(2, 15)
    files_before = list_partition_files(15)
    assert_rows(
        ingest_play(3, 14),
        [
            (date(2020, 12, 14), 9, 2, 1, 40, 20.0),
            (date(2020, 12, 15), 9, 1, 1, 20, 20.0),
        ],
    )
    assert list_partition_files(15) == files_before and not set(
        list_partition_files(14)
    ) & set(files_before)


def test_settlement_excludes_amounts_arriving_after_window_closes(spark, tmp_path):
    def make_log_rows(*rows):
        return [
            (order_id, value, ms(event_time), at(arrival))
            for order_id, value, event_time, arrival in rows
        ]

    amounts = make_log_rows(
        (1, 9.0, "12:01", "12:01"),
        (2, 1.0, "12:06", "12:06"),
        (1, 5.0, "12:02", "12:07"),
    )
    items = make_log_rows(
        *[(1, item_id, "12:01", "12:01") for item_id in (7, 7, 8)],
        (3, 7, "12:06", "12:06"),
    )
    write_rows(tmp_path, ORDER_AMOUNTS, amounts)
    result = JOBS["order_settlement_job"](
        spark, write_rows(tmp_path, ORDER_ITEMS, items)
    )
    shares = [
        (1, at("12:00"), 7, 6.0),
        (1, at("12:00"), 8, 3.0),
        (2, at("12:05"), 0, 1.0),
        (3, at("12:05"), 7, 0.0),
    ]
    late_row = "late_amount", 1, at("12:00"), None, 5.0, ms("12:02")
    assert_rows(result, [late_row, *[("main", *share, None) for share in shares]])


def test_streaming_time_evictor_runs_before_window_function(spark, tmp_path):
    readings = [
        ("12:00:05", 9.0, "12:01"),
        ("12:00:50", 1.0, "12:01"),
        ("12:00:45", 4.0, "12:01"),
    ]
    readings += [("12:03", 2.0, "12:03"), ("12:00:55", 7.0, "12:04")]
    rows = [
        (seq, "kiln", ms(event_ts), value, at(arrival))
        for seq, (event_ts, value, arrival) in enumerate(readings)
    ]
    data_dir = write_rows(tmp_path, SENSOR_READINGS, rows)
    evict = partial(keep_trailing, order="seq", span="10 s")
    result = JOBS["sensor_full_window_job"](
        spark, data_dir, windows=Windows("1 minute"), evict=evict
    )
    windows = [(at("12:00"), 2, 3, 1.0, 4.0, 3.0), (at("12:03"), 3, 1, 2.0, 2.0, None)]
    assert_rows(
        result,
        [
            ("late", "kiln", None, 4, *[None] * 4),
            *[("main", "kiln", *window) for window in windows],
        ],
    )


def test_second_reconciliation_finds_no_discrepancies(run):
    first_run = collect_rows(run("stream_batch_reconcile"))
    assert any(n_missing for _, _, n_missing, *_ in first_run)
    assert_rows(
        run("stream_batch_reconcile"),
        [(hour, n, 0, 0, total, total) for hour, n, *_, total in first_run],
    )


def test_events_passing_validation_keep_their_schema(spark, odd_dir, run, tmp_path):
    n_passed = collect_rows(run("user_event_checks"))[-1][2]
    passed = spark.read.parquet(str(tmp_path / "checked" / "outcome=passed"))
    assert (
        passed.dtypes == USER_EVENTS.read(spark, odd_dir).dtypes
        and passed.count() == n_passed
    )


def test_output_is_partitioned_by_tag(spark, run, tmp_path):
    hot_windows = (
        run("sensor_tagged_outputs").filter("output_tag = 'hot'").drop("output_tag")
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "windows" / "output_tag=hot")), hot_windows
    )


def test_every_ad_impression_is_billed_or_quarantined(run, stored, exact):
    [(n_billed,)] = collect_rows(run("ad_billing_daily_job").agg(F.sum("n_views")))
    reasons = [
        reason for (reason,) in collect_rows(stored("quarantine").select("reason"))
    ]
    assert set(reasons) == {"unknown ad", "no start time", "no valid viewing time"}
    [(n_impressions,)] = exact(
        "SELECT count(DISTINCT play_id) FROM video_plays WHERE ad_id IS NOT NULL"
    )
    assert n_billed + len(reasons) == n_impressions


@pytest.mark.parametrize("name", ["topic_ingest_job", "topic_broken_messages"])
def test_every_topic_line_is_ingested_or_quarantined(run, stored, exact, name):
    run(name)
    key_cols = ["partition_no", "offset_no", "line_no"]
    expected = exact("""
        SELECT DISTINCT partition_no, offset_no, line_no
        FROM topic_messages, unnest(string_split(payload, chr(10))) WITH ORDINALITY lines(piece, line_no)
        WHERE topic = 'user_updates' AND trim(piece, ' ') <> ''
    """)
    assert_rows(
        stored("users").select(key_cols).union(stored("quarantine").select(key_cols)),
        expected,
    )


def test_changes_with_invalid_sign_are_rejected(run, stored, exact):
    run("emp_collapsing_table_job")
    expected = exact("SELECT seq FROM emp_changes WHERE abs(sign) IS DISTINCT FROM 1")
    assert_rows(stored("rejected").select("seq"), expected)


def test_incremental_rollup_matches_single_run(odd_dir, run):
    run("sensor_age_rollup", as_of="2024-02-29")
    assert_matches_sql(
        run("sensor_age_rollup"), odd_dir, get_reference_sql(JOBS["sensor_age_rollup"])
    )


def test_incremental_retention_matches_single_run_at_later_cutoff(odd_dir, run):
    run("emp_row_expiry", as_of="2023-12-01")
    assert_matches_sql(
        run("emp_row_expiry"), odd_dir, get_reference_sql(JOBS["emp_row_expiry"])
    )


def test_time_range_read_prunes_partitions_and_pushes_down_filters(run, capsys):
    result = run("emp_pruned_read")
    assert {path.split("=")[-1][:6] for path in result.inputFiles()} <= {
        "202306",
        "202307",
        "202308",
    }
    result.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(depart,Logistics)" in plan and "GreaterThanOrEqual(inserted_ts" in plan
    )


def test_cli_forwards_paths_and_job_parameters(spark, odd_dir, tmp_path, exact):
    sample_dir, windows_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("sample", "windows", "progress")
    )
    main(
        ["user_sample", "--input", odd_dir, "--output", sample_dir, "--fraction", "1"],
        spark,
    )
    assert [(spark.read.parquet(sample_dir).count(),)] == exact(
        "SELECT count(user_id) FROM user_events"
    )

    path_args = [
        "--input",
        odd_dir,
        "--output",
        windows_dir,
        "--checkpoint",
        checkpoint_dir,
    ]
    main(
        [
            "user_count_window_job",
            *path_args,
            "--until",
            "caught-up",
            "--live",
            "--delay",
            "1 minute",
        ],
        spark,
    )
    n_closed = spark.read.parquet(f"{windows_dir}/totals").count()
    main(["user_count_window_job", *path_args, "--delay", "1 minute"], spark)
    assert 0 < n_closed < spark.read.parquet(f"{windows_dir}/totals").count()
