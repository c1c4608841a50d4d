"""Jobs that load employee records into tables using each merge strategy.

Every job writes its table to ``employees`` under its output directory. Loads are incremental and
idempotent, so a job can be retried after an interruption or rerun as new input arrives in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tidetable.functions.columns import column, enforce_schema
from tidetable.functions.measures import (
    Measures,
    count,
    maximum,
    minimum,
    mean,
    sum_or_null,
)
from tidetable.jobs.datasets import EMPLOYEE_CHANGES, EMPLOYEE_INSERTS
from tidetable.jobs.employees.schema import (
    VALIDATED_EMPLOYEE_SCHEMA,
    EMPLOYEE_KEY,
    MONEY_SUM_TYPE,
    N_LOADS,
    SIGN,
    VER,
    employee_schema,
)
from tidetable.operators.reconcile import (
    collapse,
    collapse_versions,
    keep_latest,
    sum_by_key,
)
from tidetable.options import RunOptions
from tidetable.tables.loading import load_in_order, was_loaded_in_order
from tidetable.tables.table import Layout, Table

LATEST_PER_PLACE_LAYOUT = Layout(
    employee_schema(),
    "work_place",
    sort_by=["emp_id"],
    merge=partial(keep_latest, order="seq"),
)


def load_inserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    layout: Layout,
    n_loads: int = N_LOADS,
) -> Table:
    """Incrementally load inserts into the ``employees`` table in ``output_dir`` and return the table."""
    table = Table(spark, f"{output_dir}/employees", layout)
    load_in_order(
        table, EMPLOYEE_INSERTS.read(spark, data_dir), "seq", n_loads, whole_files=True
    )
    return table


def emp_append_table_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Load an append-only table that never merges rows and rejects updates and deletes."""
    layout = Layout(employee_schema(), append_only=True)
    return load_inserts(spark, data_dir, options.output_folder(spark), layout).read()


def emp_sorted_table_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    partition_by: str = "work_place",
    sort_by: Sequence[str] = ("emp_id",),
    primary_key: Sequence[str] = (),
) -> DataFrame:
    """Load a partitioned table of sorted files, retaining rows with duplicate keys."""
    layout = Layout(employee_schema(), partition_by, sort_by, primary_key)
    return load_inserts(spark, data_dir, options.output_folder(spark), layout).read()


def emp_checked_load(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Load rows that satisfy the column constraints, and count rejected rows by failing column.

    Invalid rows are quarantined in the ``rejected`` table. Valid rows have the ``outcome`` 'loaded'.
    """
    output_dir = options.output_folder(spark)
    valid_df, rejected_df = enforce_schema(
        EMPLOYEE_INSERTS.read(spark, data_dir), VALIDATED_EMPLOYEE_SCHEMA
    )
    employees = Table(
        spark,
        f"{output_dir}/employees",
        Layout(VALIDATED_EMPLOYEE_SCHEMA, sort_by=["emp_id"]),
    )
    rejected_table = Table(spark, f"{output_dir}/rejected")
    load_in_order(employees, valid_df, "seq", whole_files=True)
    load_in_order(rejected_table, rejected_df, "seq", whole_files=True)
    combined = employees.read().unionByName(
        rejected_table.read(), allowMissingColumns=True
    )
    outcome = coalesce("rejected_column", lit("loaded")).alias("outcome")
    return Measures(n_rows=count()).aggregate(combined, [outcome])


def emp_replacing_table_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Upsert rows, keeping only the latest insert per employee and workplace."""
    return _compact_and_read(
        load_inserts(
            spark, data_dir, options.output_folder(spark), LATEST_PER_PLACE_LAYOUT
        )
    )


def emp_max_version_table_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Upsert by version, so that a late-arriving older version never overwrites a newer one."""
    merge = partial(keep_latest, order="seq", version="ver")
    layout = Layout(employee_schema(VER), "work_place", EMPLOYEE_KEY, merge=merge)
    return _compact_and_read(
        load_inserts(spark, data_dir, options.output_folder(spark), layout)
    )


def emp_summing_table_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Sum salaries per employee and workplace, taking the other columns from the first row."""
    other_fields = [field for field in employee_schema() if field.name != "salary"]
    schema = StructType(
        [*other_fields, column("salary", MONEY_SUM_TYPE, "Sum of monthly salaries")]
    )
    merge = partial(sum_by_key, order="seq", columns=["salary"])
    layout = Layout(schema, "work_place", EMPLOYEE_KEY, merge=merge)
    totals = _compact_and_read(
        load_inserts(spark, data_dir, options.output_folder(spark), layout)
    )
    return totals.withColumnRenamed("seq", "first_seq")


def emp_aggregating_table_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Store partial salary aggregates per load, then compact and combine them into final results."""
    measures = Measures(
        n_rows=count(),
        salary_sum=sum_or_null("salary"),
        salary_min=minimum("salary"),
        salary_max=maximum("salary"),
        salary_avg=mean("salary"),
    )
    layout = Layout(
        partition_by="work_place", sort_by=EMPLOYEE_KEY, merge=measures.merge
    )
    table = Table(spark, f"{options.output_folder(spark)}/employees", layout)
    inserts = EMPLOYEE_INSERTS.read(spark, data_dir)
    load_in_order(
        table,
        inserts,
        "seq",
        N_LOADS,
        partial(measures.start, keys=layout.keys),
        whole_files=True,
    )
    results = measures.combine(_compact_and_read(table), EMPLOYEE_KEY)
    return results.withColumn("salary_sum", col("salary_sum").cast(MONEY_SUM_TYPE))


def emp_collapsing_table_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Apply an ordered change log in which each retraction cancels an earlier state row for its key."""
    output_dir = options.output_folder(spark)
    layout = Layout(
        employee_schema(SIGN),
        "work_place",
        EMPLOYEE_KEY,
        merge=partial(collapse, order="seq"),
    )
    employees = Table(spark, f"{output_dir}/employees", layout)
    _load_changes(spark, data_dir, output_dir, employees)
    return _compact_and_read(employees)


def emp_versioned_collapsing_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Apply a change log from concurrent writers, whose state rows and retractions arrive in any order.

    A late-arriving row can restore a later row that was already retracted. The ``changes`` table
    therefore keeps the full history, and ``employees`` is rebuilt from it after out-of-order loads.
    """
    output_dir = options.output_folder(spark)
    merge = partial(collapse_versions, order="seq", version="ver")
    layout = Layout(employee_schema(SIGN, VER), "work_place", EMPLOYEE_KEY, merge=merge)
    changes, employees = (
        Table(spark, f"{output_dir}/{name}", layout)
        for name in ("changes", "employees")
    )
    _load_changes(spark, data_dir, output_dir, changes, employees)
    if not was_loaded_in_order(employees):
        employees.overwrite(changes.read_merged())
    return _compact_and_read(employees)


def _load_changes(
    spark: SparkSession, data_dir: str, output_dir: str, *tables: Table
) -> None:
    """Load the change log into ``tables``, quarantining rows with an invalid sign in ``rejected``."""
    valid_df, rejected_df = enforce_schema(
        EMPLOYEE_CHANGES.read(spark, data_dir), StructType([SIGN])
    )
    load_in_order(
        Table(spark, f"{output_dir}/rejected"), rejected_df, "seq", whole_files=True
    )
    for table in tables:
        load_in_order(table, valid_df, "seq", N_LOADS, whole_files=True)


def _compact_and_read(table: Table) -> DataFrame:
    table.compact()
    table.purge()
    return table.read()
