"""Trigger rules that fire a pane once its rows cross a threshold.

Each firing depends on the previous one, so these rules appear sequential. However, they share a
common form that ``emit_threshold_panes`` can evaluate in parallel. Every row has a ``MARK`` (the
baseline it sets if it fires) and a ``REACH`` (the value compared with the baseline). A pane stores
the mark of the last row that fired as ``SINCE``, and a row fires if its reach exceeds that baseline.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tidetable.plans.pieces import WindowFrame, RangePartitioner, RunningAggregate

MARK, REACH, SINCE = "_mark", "_reach", "_since"

ORIGIN = "_origin"
"""The initial value of ``SINCE`` if this is the key's first row."""

CARRY = "_carry"
"""The saved mark of a key's last row from an earlier micro-batch, which is prepended to the new rows."""

UNBOUNDED_ROWS = 2**63 - 1


class PaneRule(ABC):
    """Base class for rules that determine which rows fire a pane."""

    @abstractmethod
    def annotate(self, rows: DataFrame, partitioner: RangePartitioner) -> DataFrame:
        """Add the ``MARK``, ``REACH`` and ``ORIGIN`` columns."""

    @abstractmethod
    def comparison(self) -> Callable[[Any, Any], bool]:
        """Return a function that tests whether a reach exceeds a mark. No row's reach may exceed its own mark."""

    @abstractmethod
    def reason(self) -> Column:
        """Return the name of the condition that caused a row to fire."""


@dataclass(frozen=True)
class IncreaseRule(PaneRule):
    """Fires when the non-null ``value`` has increased by more than ``threshold`` since the last firing.

    A key's first row sets the initial baseline and does not fire.

    Attributes:
        inclusive: also fire when the increase equals the threshold.
    """

    value: str
    threshold: float
    inclusive: bool = False

    def __post_init__(self) -> None:
        if self.comparison()(0, 0):
            raise ValueError("The threshold must ask for a rise")

    def annotate(self, rows: DataFrame, partitioner: RangePartitioner) -> DataFrame:
        return rows.withColumns(dict.fromkeys((MARK, REACH, ORIGIN), col(self.value)))

    def comparison(self) -> Callable[[Any, Any], bool]:
        threshold = self.threshold
        exceeds = operator.ge if self.inclusive else operator.gt
        return lambda value, baseline: exceeds(value - baseline, threshold)

    def reason(self) -> Column:
        return lit("rise")


class Condition(PaneRule):
    """A trigger condition on a pane's rows. Combine conditions with ``|`` (any) or ``&`` (all).

    A mark is the key's cumulative volume and row count. A condition's reach is the mark of the
    latest row at which the pane could have started and still satisfy the condition.
    """

    @abstractmethod
    def reach(self) -> Column:
        """Return the condition's ``REACH`` expression, evaluated on annotated rows."""

    def volumes(self) -> set[str]:
        """Return the columns whose running totals the condition uses."""
        return set()

    def lookbacks(self) -> dict[str, Column]:
        """Return the named predicates for which the condition needs the last preceding match."""
        return {}

    def __or__(self, other: Condition) -> Condition:
        return _CompositeCondition(self, other, needs_both=False)

    def __and__(self, other: Condition) -> Condition:
        return _CompositeCondition(self, other, needs_both=True)

    def annotate(self, rows: DataFrame, partitioner: RangePartitioner) -> DataFrame:
        if len(self.volumes()) > 1:
            raise ValueError(
                "All volume conditions of a rule must measure the same column"
            )
        order = col(partitioner.order)
        increment = _mark(coalesce(*self.volumes(), lit(0)), 1)
        if CARRY in rows.columns:
            increment = coalesce(CARRY, increment)
        lookbacks = {
            name: RunningAggregate(F.max, when(predicate, order), WindowFrame.BEFORE)
            for name, predicate in self.lookbacks().items()
        }
        scanned_df = partitioner.scan(
            rows.withColumn("_own_volume", increment["volume"]),
            _volume=RunningAggregate(F.sum, "_own_volume"),
            _n_rows=RunningAggregate(F.sum, increment["n_rows"]),
            _previous=RunningAggregate(F.max, order, WindowFrame.BEFORE),
            **lookbacks,
        )
        mark_cols = {MARK: _mark(col("_volume"), col("_n_rows")), ORIGIN: _mark(0, 0)}
        return scanned_df.withColumns(mark_cols).withColumn(REACH, self.reach())

    def comparison(self) -> Callable[[Any, Any], bool]:
        return operator.gt


@dataclass(frozen=True)
class _NamedCondition(Condition, ABC):
    name: str

    def reason(self) -> Column:
        return when(self.reach() > col(SINCE), self.name)


@dataclass(frozen=True)
class PredicateCondition(_NamedCondition):
    """Satisfied when a row matches ``predicate``."""

    predicate: Column

    def reach(self) -> Column:
        return when(self.predicate, col(MARK)).otherwise(_mark(0, 0))


@dataclass(frozen=True)
class PatternCondition(_NamedCondition):
    """Satisfied when a row matches ``then`` and the previous row in the pane matched ``first``."""

    first: Column
    then: Column

    def lookbacks(self) -> dict[str, Column]:
        return {f"_last_{self.name}": self.first}

    def reach(self) -> Column:
        matches = self.then & (col(f"_last_{self.name}") == col("_previous"))
        previous_mark = _mark(col("_volume") - col("_own_volume"), col("_n_rows") - 1)
        return when(matches, previous_mark).otherwise(_mark(0, 0))


@dataclass(frozen=True)
class VolumeCondition(_NamedCondition):
    """Satisfied once the pane's sum of ``column`` is at least ``limit``. Values must be non-negative integers."""

    column: str
    limit: int

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError("The limit must be positive")

    def volumes(self) -> set[str]:
        return {self.column}

    def reach(self) -> Column:
        return _mark(col("_volume") - self.limit, UNBOUNDED_ROWS)


@dataclass(frozen=True)
class _CompositeCondition(Condition):
    first: Condition
    second: Condition
    needs_both: bool

    def volumes(self) -> set[str]:
        return self.first.volumes() | self.second.volumes()

    def lookbacks(self) -> dict[str, Column]:
        return self.first.lookbacks() | self.second.lookbacks()

    def reach(self) -> Column:
        return (least if self.needs_both else greatest)(
            self.first.reach(), self.second.reach()
        )

    def reason(self) -> Column:
        if self.needs_both:
            return concat(self.first.reason(), lit("+"), self.second.reason())
        return coalesce(self.first.reason(), self.second.reason())


def _mark(volume: Column | int, n_rows: Column | int) -> Column:
    return struct(
        lit(volume).cast("long").alias("volume"),
        lit(n_rows).cast("long").alias("n_rows"),
    )
