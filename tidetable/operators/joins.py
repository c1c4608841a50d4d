"""Time-based joins between two inputs, and lookup joins against a keyed table.

All joins except :func:`session_join` support both batch and streaming DataFrames. Null keys never
match. Apart from the join keys and ``EVENT_MS``, the two inputs must not share column names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tidetable.functions.time import START_OF_TIME_MS, duration_ms, floor_div
from tidetable.operators.sessions import END_US, START_US
from tidetable.operators.windows import (
    EVENT_MS,
    EVENT_TIME,
    WINDOW_MS,
    Windows,
    window_columns,
)
from tidetable.plans.pieces import WindowFrame, RangePartitioner, RunningAggregate
from tidetable.plans.salting import HotKeys
from tidetable.plans.splits import SALT_COLUMNS, SkewSplits

Defaults = Mapping[str, object]
"""Default column values for the missing side of an outer join. Nulls in matched rows are kept."""

LEFT_MS, RIGHT_MS = "left_ms", "right_ms"
"""Event time columns for the left and right sides of a joined row."""

HAS_LEFT = "has_left"
HAS_RIGHT = "has_right"
IS_LEFT = "_is_left"

# Wider buckets replicate fewer rows into a second bucket, but compare more non-matching rows.
INTERVALS_PER_BUCKET = 4

# Any event time in milliseconds can be multiplied by this without overflow.
TIE_SLOTS = 1_000


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    how: str = "inner",
    defaults: Defaults | None = None,
    splits: SkewSplits | None = None,
) -> DataFrame:
    """Join on keys and window, emitting each matching pair once per shared window.

    On watermarked streams, state is evicted and unmatched rows are emitted when the window
    closes.
    """
    left, right = (windows.assign(df) for df in (left, right))
    if how == "full":
        # Stream-stream joins treat null keys as equal, so add a join key that differs by side.
        left = left.withColumn("_keyless", when(_keys_not_null(keys), 0).otherwise(1))
        right = right.withColumn("_keyless", when(_keys_not_null(keys), 0).otherwise(2))
        keys = [*keys, "_keyless"]
    elif how == "right":
        left = left.filter(_keys_not_null(keys))
    elif how in ("inner", "left"):
        right = right.filter(_keys_not_null(keys))
    else:
        raise ValueError("A window join is inner, left, right or full")
    splits = splits or SkewSplits(keys[0])
    group_cols = list(map(col, [*keys, WINDOW_MS]))
    left, right = splits.salted(
        [left, right], how, col(WINDOW_MS), group_cols, EVENT_MS
    )
    left, right = left.withColumnRenamed(EVENT_MS, LEFT_MS), right.withColumnRenamed(
        EVENT_MS, RIGHT_MS
    )
    joined_df = _join(
        left, right, [*keys, *SALT_COLUMNS, *window_columns(left)], how, defaults
    )
    return splits.unsalted(joined_df, how).drop("_keyless")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    lower: str,
    upper: str,
    how: str = "inner",
    defaults: Defaults | None = None,
    splits: SkewSplits | None = None,
) -> DataFrame:
    """Join on keys where right minus left event time is between ``lower`` and ``upper``.

    Both bounds are inclusive, and output rows keep the left event time. Rows are bucketed by time,
    so a continuously hot key neither overloads one task nor is compared across its full time range.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            "An interval join is inner or left; swap the sides for a right join"
        )
    lower_ms = duration_ms(lower)
    upper_ms = duration_ms(upper)
    if lower_ms > upper_ms:
        raise ValueError("The lower bound lies above the upper bound")
    width_ms = INTERVALS_PER_BUCKET * (upper_ms - lower_ms + 1)
    time_ms = col(EVENT_MS)
    candidate_buckets = sequence(
        floor_div(time_ms - upper_ms, width_ms), floor_div(time_ms - lower_ms, width_ms)
    )
    left = left.withColumn("_bucket", floor_div(time_ms, width_ms))
    right = right.filter(_keys_not_null(keys)).withColumn(
        "_bucket", explode(candidate_buckets)
    )
    splits = splits or SkewSplits(keys[0])
    earliest_row_ms = col("_bucket") * width_ms + min(lower_ms, 0)
    group_cols = [
        *map(col, [*keys, "_bucket"]),
        floor_div(time_ms, upper_ms - lower_ms + 1),
    ]
    left, right = splits.salted(
        [left, right], how, earliest_row_ms, group_cols, EVENT_MS
    )
    join_keys = [*keys, "_bucket", *SALT_COLUMNS]
    right_aliases = {name: f"_their_{name}" for name in [*join_keys, EVENT_TIME]}
    right = right.withColumnsRenamed(right_aliases | {EVENT_MS: RIGHT_MS})

    conditions = [col(name) == col(right_aliases[name]) for name in join_keys]
    conditions.append((col(RIGHT_MS) - time_ms).between(lower_ms, upper_ms))
    if EVENT_TIME in left.columns:
        # Spark uses this time range condition to decide when to evict rows from the join state.
        earliest, latest = (
            expr(f"{EVENT_TIME} + INTERVAL {bound} MILLISECONDS")
            for bound in (min(lower_ms, 0), max(upper_ms, 0))
        )
        conditions.append(col(right_aliases[EVENT_TIME]).between(earliest, latest))
    joined_df = splits.unsalted(_join(left, right, conditions, how, defaults), how)
    return joined_df.withColumn(LEFT_MS, time_ms).drop(
        "_bucket", *right_aliases.values()
    )


def unwindowed_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    splits: SkewSplits | None = None,
) -> DataFrame:
    """Inner join on keys with no time constraint. Streaming state is never evicted."""
    splits = splits or SkewSplits(keys[0])
    inputs = [df.filter(_keys_not_null(keys)) for df in (left, right)]
    left, right = splits.salted(
        inputs, "inner", lit(START_OF_TIME_MS + 1), [], EVENT_MS
    )
    return splits.unsalted(left.join(right, [*keys, *SALT_COLUMNS]), "inner")


def union_tagged_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both inputs, tagging the source of each row with ``IS_LEFT``."""
    return left.withColumn(IS_LEFT, lit(True)).unionByName(
        right.withColumn(IS_LEFT, lit(False)), allowMissingColumns=True
    )


def window_cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Cogroup by key and window into the unordered arrays ``left_rows`` and ``right_rows``.

    Each group must fit in a single row. For larger groups, see ``apply_to_cogroups``.
    """
    is_left = col(IS_LEFT)
    tagged_df = union_tagged_sides(windows.assign(left), windows.assign(right))
    return tagged_df.groupBy(*keys, *window_columns(tagged_df)).agg(
        collect_list(when(is_left, struct(*_get_value_columns(left, keys)))).alias(
            "left_rows"
        ),
        collect_list(when(~is_left, struct(*_get_value_columns(right, keys)))).alias(
            "right_rows"
        ),
    )


def session_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    gap: str,
    defaults: Defaults | None = None,
) -> DataFrame:
    """Full outer join within session windows computed over the union of both inputs.

    Filter on ``HAS_LEFT`` and ``HAS_RIGHT`` for an inner, left or right join.
    """
    sessionized_df = label_joint_sessions(union_tagged_sides(left, right), keys, gap)
    return join_within_sessions(
        sessionized_df, keys, _get_value_columns(right, keys), defaults
    )


def label_joint_sessions(
    tagged_df: DataFrame, keys: Sequence[str], gap: str
) -> DataFrame:
    """Add the session bounds and session-level ``HAS_LEFT`` and ``HAS_RIGHT`` flags to each row."""
    time_ms = col(EVENT_MS)
    gap_ms = duration_ms(gap)
    left_ms = when(col(IS_LEFT), time_ms)
    right_ms = when(~col(IS_LEFT), time_ms)
    # Order within a millisecond is irrelevant, but a tiebreaker lets a hot timestamp span ranges.
    sortable_df = tagged_df.withColumn(
        "_order", time_ms * TIE_SLOTS + pmod(F.hash(*tagged_df.columns), TIE_SLOTS)
    )
    partitioner = RangePartitioner.find(sortable_df, keys, "_order")
    neighbors_df = partitioner.scan(
        partitioner.label(sortable_df),
        _previous=RunningAggregate(F.max, time_ms, WindowFrame.BEFORE),
        _last_left=RunningAggregate(F.max, left_ms),
        _last_right=RunningAggregate(F.max, right_ms),
        _next=RunningAggregate(F.min, time_ms, WindowFrame.AFTER),
        _next_left=RunningAggregate(F.min, left_ms, WindowFrame.ONWARD),
        _next_right=RunningAggregate(F.min, right_ms, WindowFrame.ONWARD),
    )
    session_start = when(time_ms - col("_previous") <= gap_ms, None).otherwise(time_ms)
    last_event = when(col("_next") - time_ms <= gap_ms, None).otherwise(time_ms)
    bounds_df = partitioner.scan(
        neighbors_df,
        _closing=RunningAggregate(F.min, last_event, WindowFrame.ONWARD),
        _opening=RunningAggregate(F.max, session_start),
    )
    return bounds_df.selectExpr(
        *[f"`{name}`" for name in tagged_df.columns],
        f"_opening * 1000 AS {START_US}",
        f"(_closing + {gap_ms}) * 1000 AS {END_US}",
        f"(_last_left >= _opening OR _next_left <= _closing) IS TRUE AS {HAS_LEFT}",
        f"(_last_right >= _opening OR _next_right <= _closing) IS TRUE AS {HAS_RIGHT}",
    )


def join_within_sessions(
    sessionized_df: DataFrame,
    keys: Sequence[str],
    right_value_cols: Sequence[str],
    defaults: Defaults | None = None,
) -> DataFrame:
    """Join the left and right rows of each session. One-sided sessions of any size bypass the join."""
    session_keys = [*keys, START_US, END_US]
    has_both_sides = col(HAS_LEFT) & col(HAS_RIGHT)
    is_left = col(IS_LEFT)
    left = sessionized_df.filter(has_both_sides & is_left).drop(*right_value_cols)
    right = sessionized_df.filter(has_both_sides & ~is_left).select(
        *session_keys, *right_value_cols
    )
    matched_df = unwindowed_join(
        left, right, session_keys, SkewSplits.find(keys[0], left, right, [START_US])
    )
    joined_df = matched_df.unionByName(sessionized_df.filter(~has_both_sides))
    return _with_defaults(joined_df, right_value_cols, defaults).drop(IS_LEFT, EVENT_MS)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, match_col: str
) -> DataFrame:
    """Left join a static table that is unique on ``hot_keys.key``, flagging matches in ``match_col``.

    Spark broadcasts the table if it is below the session's broadcast threshold. Otherwise it uses
    a shuffle join, with hot and null keys salted.
    """
    lookup_df = hot_keys.replicate(lookup_df.withColumn(match_col, lit(True)), "_salt")
    joined_df = hot_keys.scatter(df, "_salt").join(
        lookup_df, [hot_keys.key, "_salt"], "left"
    )
    return joined_df.withColumn(match_col, col(match_col).isNotNull()).drop("_salt")


@dataclass(frozen=True)
class MembershipSplit:
    """A DataFrame with an ``in_set`` flag, exposing its matched and unmatched rows."""

    flagged: DataFrame

    @property
    def kept(self) -> DataFrame:
        """Rows whose key is in the set."""
        return self.flagged.filter("in_set").drop("in_set")

    @property
    def dropped(self) -> DataFrame:
        """Rows whose key is null or not in the set."""
        return self.flagged.filter("NOT in_set").drop("in_set")


def split_by_membership(
    df: DataFrame, members_df: DataFrame, hot_keys: HotKeys
) -> MembershipSplit:
    """Split rows by whether their ``hot_keys.key`` exists in the static table ``members_df``."""
    return MembershipSplit(
        lookup_join(df, members_df.select(hot_keys.key).distinct(), hot_keys, "in_set")
    )


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, [col(key).isNotNull() for key in keys])


def _get_value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in (*keys, EVENT_MS, EVENT_TIME)]


def _join(
    left: DataFrame,
    right: DataFrame,
    on: list[str] | list[Column],
    how: str,
    defaults: Defaults | None,
) -> DataFrame:
    if how == "inner" or not defaults:
        return left.join(right, on, how)
    flagged_left = left.withColumn(HAS_LEFT, lit(True))
    joined_df = flagged_left.join(right.withColumn(HAS_RIGHT, lit(True)), on, how)
    return _with_defaults(joined_df, right.columns, defaults).drop(HAS_LEFT, HAS_RIGHT)


def _with_defaults(
    joined_df: DataFrame, right_cols: Sequence[str], defaults: Defaults | None
) -> DataFrame:
    def fill_unmatched(name: str, default: object) -> Column:
        is_present = col(HAS_RIGHT if name in right_cols else HAS_LEFT)
        return when(is_present, col(name)).otherwise(lit(default))

    return joined_df.withColumns(
        {name: fill_unmatched(name, value) for name, value in (defaults or {}).items()}
    )
