"""Merge rules for rows that share a key.

Each rule takes the DataFrame and key columns first, so it can be applied on read or, with its other
arguments bound, used as a table's merge rule. Null keys are treated as equal. ``order`` names a
unique, non-null column that defines insertion order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tidetable.functions.measures import Measures, total
from tidetable.plans.pieces import WindowFrame, RangePartitioner, RunningAggregate


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: str, version: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the latest row by ``version`` (if given) and then ``order``.

    The version may be of any orderable type; nulls rank lowest. Spark drops superseded rows in each
    input partition before the shuffle, so a hot key shuffles only one row per task.
    """
    sort_cols = [desc(name) for name in (version, order) if name]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def sum_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Sum ``columns`` per key, treating nulls as 0, and take the other columns from the first row.

    By default, all numeric columns except the keys and ``order`` are summed.
    """
    value_fields = [field for field in rows.schema if field.name not in (*keys, order)]
    if columns is None:
        columns = [
            field.name
            for field in value_fields
            if isinstance(field.dataType, NumericType)
        ]
    passthrough_cols = [
        order,
        *[field.name for field in value_fields if field.name not in columns],
    ]
    merged_df = rows.groupBy(*keys).agg(
        min_by(struct(*passthrough_cols), order).alias("_first"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in columns],
    )
    return merged_df.select(*keys, "_first.*", *columns).select(*rows.columns)


def collapse(
    rows: DataFrame, keys: Sequence[str], order: str, sign: str = "sign"
) -> DataFrame:
    """Match each -1 row to the nearest preceding unmatched +1 row for its key, and drop both.

    Signs are matched like parentheses. A -1 row is kept if it takes the running balance to a new
    minimum below zero. A +1 row is kept if no later balance is lower than the balance at that row.
    """
    partitioner = RangePartitioner.find(rows, keys, order)
    balances_df = partitioner.scan(
        partitioner.scan(
            partitioner.label(rows), _balance=RunningAggregate(F.sum, sign)
        ),
        _low_before=RunningAggregate(F.min, "_balance", WindowFrame.BEFORE),
        _low_onward=RunningAggregate(F.min, "_balance", WindowFrame.ONWARD),
    )
    balance = col("_balance")
    is_unmatched = when(col(sign) > 0, balance <= col("_low_onward")).otherwise(
        balance < least("_low_before", lit(0))
    )
    return balances_df.filter(is_unmatched).select(*rows.columns)


def collapse_versions(
    rows: DataFrame, keys: Sequence[str], order: str, version: str, sign: str = "sign"
) -> DataFrame:
    """Cancel +1/-1 pairs per key and version in any order, keeping the latest surplus rows."""
    row_sign = col(sign)
    counts_df = RangePartitioner.find(rows, [*keys, version], order).scan(
        rows,
        _states_onward=RunningAggregate(
            F.sum, when(row_sign > 0, 1), WindowFrame.ONWARD
        ),
        _cancels_onward=RunningAggregate(
            F.sum, when(row_sign < 0, 1), WindowFrame.ONWARD
        ),
        _net=RunningAggregate(F.sum, sign, WindowFrame.WHOLE),
    )
    reverse_rank = when(row_sign > 0, col("_states_onward")).otherwise(
        col("_cancels_onward")
    )
    return counts_df.filter(reverse_rank <= col("_net") * row_sign).select(
        *rows.columns
    )


def signed_measures(
    net_col: str, totals: Mapping[str, str], sign: str = "sign"
) -> Measures:
    """Build measures for the sum of signs (``net_col``) and a signed sum per entry in ``totals``."""
    signed_sums = {
        name: total(col(value_col) * col(sign)) for name, value_col in totals.items()
    }
    return Measures(**{net_col: total(sign)}, **signed_sums)


def aggregate_change_log(
    rows: DataFrame,
    keys: Sequence[str],
    net_col: str,
    totals: Mapping[str, str],
    sign: str = "sign",
) -> DataFrame:
    """Compute net totals from an uncollapsed change log, excluding deleted keys."""
    return (
        signed_measures(net_col, totals, sign)
        .aggregate(rows, keys)
        .filter(col(net_col) > 0)
    )


def to_change_log(
    upserts_df: DataFrame,
    keys: Sequence[str],
    order: str,
    version: str,
    sign: str = "sign",
) -> DataFrame:
    """Convert each upsert to a state row (+1) and a cancel row (-1) for any previous state.

    ``version`` numbers each key's states from 1. Both rows of a change keep the upsert's ``order``.
    """
    value_cols = [name for name in upserts_df.columns if name not in (*keys, order)]
    with_previous_df = RangePartitioner.find(upserts_df, keys, order).scan(
        upserts_df,
        _n_before=RunningAggregate(F.sum, lit(1), WindowFrame.BEFORE),
        _previous=RunningAggregate(
            F.max, struct(order, *value_cols), WindowFrame.BEFORE
        ),
    )
    previous_version = coalesce("_n_before", lit(0))
    state_row = struct(
        *value_cols,
        lit(1).cast("tinyint").alias(sign),
        (previous_version + 1).alias(version),
    )
    cancel_row = struct(
        *[col("_previous")[name].alias(name) for name in value_cols],
        lit(-1).cast("tinyint").alias(sign),
        previous_version.alias(version),
    )
    changes = when(previous_version > 0, array(cancel_row, state_row)).otherwise(
        array(state_row)
    )
    return with_previous_df.select(order, *keys, inline(changes))
