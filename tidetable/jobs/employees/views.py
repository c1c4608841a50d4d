"""On-demand, cached and incrementally maintained salary totals from inserts and change logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidetable.functions.columns import is_allowed
from tidetable.functions.measures import Measures, count, total
from tidetable.functions.time import timestamp_literal
from tidetable.jobs.datasets import EMPLOYEE_CHANGES, EMPLOYEE_INSERTS
from tidetable.jobs.employees.schema import (
    EMPLOYEE_KEY,
    MONEY_SUM_TYPE,
    N_LOADS,
    SIGN,
    employee_schema,
)
from tidetable.operators.reconcile import (
    keep_latest,
    signed_measures,
    aggregate_change_log,
    to_change_log,
)
from tidetable.options import RunOptions
from tidetable.plans.materialize import checkpoint
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.streaming.views import AggregateView
from tidetable.tables.attached import IS_BACKFILLED, AttachedView
from tidetable.tables.loading import load_in_order, split_into_ordered_loads
from tidetable.tables.table import Layout, Table
from tidetable.tables.views import named_view


def emp_salary_view_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Stream inserts into the ``details`` table and incrementally update salary totals per employee."""
    job = StreamJob(spark, options)
    details = job.table(
        "details", Layout(employee_schema(), "work_place", EMPLOYEE_KEY)
    )
    totals = AggregateView(
        job, "totals", EMPLOYEE_KEY, Measures(salary_total=total("salary"))
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(details, batch.rows)
        totals.add(batch, batch.rows)

    inserts = job.stream(EMPLOYEE_INSERTS, data_dir).select(*employee_schema().names)
    job.for_each_batch(inserts, process_batch, ends=False).run()
    return _cast_to_money(totals.read(), "salary_total")


def emp_view_backfill(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    attach_at: str = "2023-10-01",
) -> DataFrame:
    """Attach a materialized view of salary totals to a populated table and backfill it as inserts continue.

    When the view is attached, the ``details`` table contains the rows inserted before ``attach_at``.
    """
    output_dir = options.output_folder(spark)
    inserts = EMPLOYEE_INSERTS.read(spark, data_dir)
    details = Table(
        spark,
        f"{output_dir}/details",
        Layout(employee_schema(), "work_place", EMPLOYEE_KEY),
    )
    is_historical = col("inserted_ts") < timestamp_literal(attach_at)
    is_backfilled = col(IS_BACKFILLED)
    load_in_order(details, inserts.filter(is_historical), "seq")

    measures = Measures(
        n_backfilled=count(is_backfilled),
        n_live=count(~is_backfilled),
        salary_total=total("salary"),
    )
    totals = AttachedView(details, f"{output_dir}/totals", EMPLOYEE_KEY, measures)
    for batch_df in split_into_ordered_loads(
        inserts.filter(~is_historical), "seq", N_LOADS
    ):
        load_in_order(details, batch_df, "seq")
        totals.catch_up()
        totals.fill(max_steps=1)
    totals.fill()
    totals.catch_up()
    return _cast_to_money(totals.read(), "salary_total")


def depart_payroll_view(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Incrementally update headcount and payroll per workplace and department from the change log."""
    job = StreamJob(spark, options)
    measures = signed_measures("head_count", {"payroll": "salary"})
    payroll = AggregateView(job, "payroll", ["work_place", "depart"], measures)
    changes = job.stream(EMPLOYEE_CHANGES, data_dir).select(
        "work_place", "depart", "salary", "sign"
    )
    valid_changes = changes.filter(is_allowed(SIGN))
    job.for_each_batch(
        valid_changes, lambda batch: payroll.add(batch, batch.rows), ends=False
    ).run()
    return _cast_to_money(payroll.read().filter("head_count > 0"), "payroll")


def emp_signed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's salary total directly from the change log, without collapsing it."""
    changes = EMPLOYEE_CHANGES.read(spark, data_dir).filter(is_allowed(SIGN))
    totals = aggregate_change_log(
        changes, EMPLOYEE_KEY, "net_rows", {"salary_total": "salary"}
    )
    return _cast_to_money(totals, "salary_total")


def emp_inserts_to_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert upserts into a signed, versioned change log that a collapsing table can apply."""
    return to_change_log(
        _read_inserts_with_id(spark, data_dir), ["emp_id"], "seq", version="change_ver"
    )


def emp_cached_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache each employee's latest row in memory, then aggregate by workplace and by department."""
    latest = keep_latest(_read_inserts_with_id(spark, data_dir), ["emp_id"], "seq")
    measures = Measures(n_employees=count(), salary_total=total("salary"))
    with named_view("current_employees", latest, in_memory=True) as view:
        reports = [
            measures.aggregate(
                view, [lit(group_col).alias("report"), col(group_col).alias("label")]
            )
            for group_col in ("work_place", "depart")
        ]
        return checkpoint(
            _cast_to_money(reduce(DataFrame.unionByName, reports), "salary_total")
        )


def _read_inserts_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    inserts = EMPLOYEE_INSERTS.read(spark, data_dir)
    return inserts.filter("emp_id IS NOT NULL").select(*employee_schema().names)


def _cast_to_money(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumn(col_name, col(col_name).cast(MONEY_SUM_TYPE))
