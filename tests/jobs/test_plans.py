"""Tests for the physical plans of job results, writes and streaming queries."""

from inspect import signature

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from tidetable.jobs.catalog import all_jobs

QUERY_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "options" not in signature(job).parameters
}
CALLBACK_JOBS = {
    "event_custom_row_function",
    "order_cogroup_function",
    "sensor_custom_aggregate",
    "sensor_custom_evictor",
    "sensor_custom_window_function",
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")

# Streaming and write jobs: job name -> (required plan fragments, whether Python runs via MapInArrow).
WRITE_JOB_EXPECTATIONS = {
    "activity_tree_updates_job": (["partial_sum"], False),
    "emp_delete_where": (["REBALANCE_PARTITIONS_BY_COL"], False),
    "emp_summing_table_job": (["partial_sum", "REBALANCE_PARTITIONS_BY_COL"], False),
    "order_interval_left_join": (
        ["StreamingSymmetricHashJoin", "_bucket", "left value predicate"],
        False,
    ),
    "order_join_backfill_job": (
        ["StreamingSymmetricHashJoin", "left key predicate"],
        False,
    ),
    "sensor_coldest_reading": (["TransformWithStateInPySpark", "EventTime"], True),
    "sensor_live_median_mode": (
        ["StateStoreSave", "partial_percentile", "partial_mode"],
        False,
    ),
    "user_count_continuous_job": (["partial_sum"], False),
    "user_count_window_job": (
        ["EventTimeWatermark", "StateStoreSave", "partial_sum"],
        False,
    ),
    "user_sessions": (["SessionWindowStateStoreSave", "MergingSessions"], False),
}


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_query_plans_avoid_cross_joins_and_run_python_only_for_callbacks(
    spark, odd_dir, capsys, name
):
    QUERY_JOBS[name](spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in FORBIDDEN_OPERATORS)
    assert ("MapInArrow" in plan) == (name in CALLBACK_JOBS)


@pytest.mark.parametrize("name", WRITE_JOB_EXPECTATIONS)
def test_streaming_and_write_plans_use_expected_operators(
    spark, odd_dir, capsys, monkeypatch, name
):
    write = DataFrameWriter.parquet
    stop = StreamingQuery.stop
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, *a, **k: self._df.explain() or write(self, *a, **k),
    )
    monkeypatch.setattr(
        StreamingQuery, "stop", lambda self: self.explain() or stop(self)
    )
    all_jobs()[name](spark, odd_dir)
    plans, (expected, runs_python) = (
        capsys.readouterr().out,
        WRITE_JOB_EXPECTATIONS[name],
    )
    assert [node for node in expected if node not in plans] == []
    assert [node for node in FORBIDDEN_OPERATORS if node in plans] == []
    assert ("MapInArrow" in plans) == runs_python
