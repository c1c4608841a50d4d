"""Compaction, update, delete, retention and query jobs for employee tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DecimalType, StringType, StructType

from tidetable.functions.columns import column
from tidetable.jobs.employees.loading import LATEST_PER_PLACE_LAYOUT, load_inserts
from tidetable.jobs.employees.schema import (
    EMP_ID,
    INSERTED_TS,
    INSERT_MONTH,
    SALARY,
    SEQ,
    employee_schema,
)
from tidetable.options import RunOptions
from tidetable.tables.maintenance import (
    reset_expired_values,
    delete_where,
    is_expired,
    move_where,
    profile_partitions,
    read_time_range,
    update_where,
)
from tidetable.tables.table import Layout, Table

PLACE_LAYOUT = Layout(employee_schema(), "work_place", sort_by=["emp_id"])
TIMESTAMPED_PLACE_LAYOUT = Layout(
    employee_schema(INSERTED_TS), "work_place", sort_by=["emp_id"]
)
MONTHLY_LAYOUT = Layout(
    employee_schema(INSERTED_TS, INSERT_MONTH),
    "insert_month",
    sort_by=["depart", "emp_id"],
)

RAISE_AND_TRANSFER = {"salary": "10000.00", "depart": "'Service'"}


def emp_compact_table(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    partitions: tuple[str | None, ...] | None = ("Velmora",),
) -> DataFrame:
    """Compact the given ``partitions`` (all if None), keeping the latest row per employee in each."""
    table = load_inserts(
        spark, data_dir, options.output_folder(spark), LATEST_PER_PLACE_LAYOUT
    )
    table.compact(partitions)
    table.purge()
    return table.read()


def emp_row_expiry(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    as_of: str = "2024-03-02",
    archive_after: str = "180 days",
    delete_after: str = "365 days",
) -> DataFrame:
    """Move old rows to the ``archive`` table, delete expired rows and label the rest by storage ``tier``."""
    output_dir = options.output_folder(spark)
    live = load_inserts(
        spark, data_dir, output_dir, TIMESTAMPED_PLACE_LAYOUT, n_loads=1
    )
    archive = Table(spark, f"{output_dir}/archive", TIMESTAMPED_PLACE_LAYOUT)
    should_delete = is_expired("inserted_ts", delete_after, as_of)
    delete_where(archive, should_delete)
    move_where(
        live,
        archive,
        is_expired("inserted_ts", archive_after, as_of),
        "seq",
        drop=should_delete,
    )
    return (
        live.read()
        .withColumn("tier", lit("live"))
        .unionByName(archive.read().withColumn("tier", lit("archive")))
    )


def emp_column_expiry(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    as_of: str = "2024-03-02",
    lifetime: str = "90 days",
) -> DataFrame:
    """Apply a column TTL that purges expired salaries from storage while keeping their rows."""
    table = _stored(spark, data_dir, options, TIMESTAMPED_PLACE_LAYOUT)
    reset_expired_values(table, "salary", is_expired("inserted_ts", lifetime, as_of))
    return table.read()


def emp_delete_where(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    where: str = "age >= 60 OR work_place = 'Velmora'",
) -> DataFrame:
    """Delete rows matching a SQL predicate."""
    table = _stored(spark, data_dir, options, PLACE_LAYOUT)
    delete_where(table, expr(where))
    return table.read()


def emp_update_where(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    where: str = "depart = 'Support' AND salary < 10000.00",
    values: Mapping[str, str] = RAISE_AND_TRANSFER,
) -> DataFrame:
    """Update rows matching a SQL predicate, setting columns to the given SQL expressions."""
    table = _stored(spark, data_dir, options, PLACE_LAYOUT)
    update_where(
        table, expr(where), {name: expr(value) for name, value in values.items()}
    )
    return table.read()


def emp_partition_profile(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Report row counts, value ranges and file statistics for each monthly partition."""
    return profile_partitions(
        _stored(spark, data_dir, options, MONTHLY_LAYOUT), "inserted_ts", "emp_id"
    )


def emp_pruned_read(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    start: str = "2023-06-15",
    end: str = "2023-09-01",
    depart: str = "Logistics",
) -> DataFrame:
    """Read one department's rows in a time range, using partition pruning and data skipping."""
    table = _stored(spark, data_dir, options, MONTHLY_LAYOUT)
    return read_time_range(table, "inserted_ts", start, end).filter(
        col("depart") == depart
    )


def emp_computed_columns(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Load a table with a column default, a column generated on write and one computed on read."""
    schema = StructType(
        [
            SEQ,
            EMP_ID,
            column("depart", StringType(), "Department", default="'unassigned'"),
            SALARY,
            INSERT_MONTH,
            column(
                "yearly_salary",
                DecimalType(12, 2),
                "Twelve salaries",
                on_read="salary * 12",
            ),
        ]
    )
    return _stored(spark, data_dir, options, Layout(schema)).read()


def _stored(
    spark: SparkSession, data_dir: str, options: RunOptions, layout: Layout
) -> Table:
    return load_inserts(
        spark, data_dir, options.output_folder(spark), layout, n_loads=1
    )
