"""Schemas and column definitions for the employee tables.

Strings are compared exactly. Key comparisons are null-safe, and null is distinct from an empty string.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidetable.functions.columns import column
from tidetable.functions.time import utc_month_sql

MONEY_TYPE = DecimalType(9, 2)
MONEY_SUM_TYPE = DecimalType(19, 2)

SEQ = column("seq", LongType(), "Order of insertion")
EMP_ID = column("emp_id", LongType(), "Employee number")
EMP_NAME = column("emp_name", StringType(), "Employee's name")
WORK_PLACE = column("work_place", StringType(), "Where the employee works")
AGE = column("age", ShortType(), "Age in years")
DEPART = column("depart", StringType(), "Department")
SALARY = column("salary", MONEY_TYPE, "Monthly salary")
VER = column("ver", IntegerType(), "The sender's version of the row")
SIGN = column(
    "sign",
    ByteType(),
    "1 states a row, -1 cancels it",
    required=True,
    check="sign IN (1, -1)",
)
INSERTED_TS = column("inserted_ts", TimestampType(), "When the row was inserted")
INSERT_MONTH = column(
    "insert_month",
    IntegerType(),
    "UTC month of insertion",
    on_write=utc_month_sql("inserted_ts"),
)

VALIDATED_EMPLOYEE_SCHEMA = StructType(
    [
        SEQ,
        column("emp_id", LongType(), required=True, unsigned_bits=63),
        column("emp_name", StringType(), required=True, check="trim(emp_name) != ''"),
        WORK_PLACE,
        column("age", ByteType(), unsigned_bits=7),
        DEPART,
        column("salary", DecimalType(8, 2), check="salary >= 0"),
    ]
)
"""Employee schema with narrower types and stricter constraints than the source schema."""

EMPLOYEE_KEY = ("emp_id", "emp_name")
"""Sort key for tables that identify employees by ID and name."""

N_LOADS = 3
"""Number of resumable batches used to load a backlog."""


def employee_schema(*extra_fields: StructField) -> StructType:
    """Build a schema with ``seq``, the six employee columns and any extra fields."""
    return StructType(
        [SEQ, EMP_ID, EMP_NAME, WORK_PLACE, AGE, DEPART, SALARY, *extra_fields]
    )
