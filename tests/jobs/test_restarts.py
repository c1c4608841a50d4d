"""Test that splitting input across restarts and micro-batches gives the same result as a single run.

The input includes rows that arrive days late and timestamps before the Unix epoch.
"""

from tests.support.concurrent import parametrize_concurrently
from tests.support.odd_data import EdgeCaseData, write_rows
from tests.support.row_by_row import assert_matches_reference
from tests.support.settings import LOW_SKEW_THRESHOLD_CONF
from tidetable.jobs.catalog import all_jobs
from tidetable.jobs.datasets import ORDER_AMOUNTS, ORDER_ITEMS
from tidetable.options import RunOptions, RunUntil
from tidetable.session import overridden

JOBS = all_jobs()
EDGE_CASE_DATA = EdgeCaseData(late=True)

NATIVE_WATERMARK_JOBS = [
    "chained_hourly_peaks",
    "joined_item_hourly_totals",
    "order_interval_join_job",
    "order_interval_left_join",
    "order_pair_function",
    "order_session_join",
    "order_sliding_join",
    "order_window_cogroup",
    "order_window_full_join",
    "order_window_join_job",
    "order_window_left_join_job",
    "order_window_right_join_job",
    "search_spike_signals",
    "sensor_average_job",
    "sensor_coldest_reading",
    "sensor_drift_alerts",
    "sensor_keyed_state",
    "sensor_live_median_mode",
    "sensor_processing_time_windows",
    "sensor_sliding_average",
    "sensor_tagged_outputs",
    "topic_ingestion_time_windows",
    "user_count_window_job",
    "user_custom_trigger",
    "user_merging_custom_trigger",
    "user_sessions",
]
ALWAYS_RESUMABLE = [
    "ad_billing_daily_job",
    "depart_payroll_view",
    "emp_aggregating_table_job",
    "emp_collapsing_table_job",
    "emp_max_version_table_job",
    "emp_replacing_table_job",
    "emp_row_expiry",
    "emp_salary_view_job",
    "emp_summing_table_job",
    "emp_versioned_collapsing_job",
    "order_unwindowed_join",
    "sensor_age_rollup",
    "topic_directory_upsert",
    "topic_ingest_job",
    "unpopular_ads",
    "user_activity_levels",
    "user_count_trigger_panes",
    "user_data_driven_panes",
    "user_event_checks",
    "user_event_lookup",
    "user_running_totals",
    "user_sliding_row_windows",
    "user_tumbling_row_windows",
    "vehicle_top_speed_job",
    "video_daily_view_job",
]


@parametrize_concurrently(NATIVE_WATERMARK_JOBS)
def test_backlog_with_one_file_per_batch_matches_reference_after_restart(
    spark, folder, name
):
    with overridden(spark, LOW_SKEW_THRESHOLD_CONF):
        for stages, until in (
            ((0, 1, 2), RunUntil.CAUGHT_UP),
            ((3,), RunUntil.END_OF_INPUT),
        ):
            for stage in stages:
                data_dir = EDGE_CASE_DATA.write(folder / "input", stage, n_stages=4)
            options = RunOptions(
                str(folder / "output"), until=until, max_files_per_batch=1
            )
            result = JOBS[name](spark, data_dir, options)
    assert_matches_reference(name, result, data_dir)


def test_sources_read_at_different_rates_stay_aligned_by_arrival_minute(
    spark, tmp_path
):
    for stage, until in enumerate(
        [RunUntil.CAUGHT_UP, RunUntil.CAUGHT_UP, RunUntil.END_OF_INPUT]
    ):
        for dataset, offsets in (
            (ORDER_AMOUNTS, [0, 20, 150, None]),
            (ORDER_ITEMS, [0, 220, 260, None]),
        ):
            rows_by_arrival = sorted(
                EDGE_CASE_DATA.rows[dataset], key=lambda row: row[-1]
            )
            write_rows(
                tmp_path, dataset, rows_by_arrival[offsets[stage] : offsets[stage + 1]]
            )
        result = JOBS["order_settlement_job"](
            spark, str(tmp_path), RunOptions(str(tmp_path / "output"), until=until)
        )
    assert_matches_reference("order_settlement_job", result, tmp_path)
