"""Row routing: data quality checks that assign every row an outcome, and tagged outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

OUTCOME = "outcome"
PASSED = "passed"


@dataclass(frozen=True)
class Check:
    """A data quality check that rejects rows for which ``fails`` is true.

    Attributes:
        title: the display name in reports, defaulting to ``subject``. Safe to change.
    """

    subject: str
    fails: Column
    title: str | None = None

    @property
    def id(self) -> str:
        """The stable ID used for the check's stored rows and metrics."""
        return f"check_{self.subject}"

    @property
    def name(self) -> str:
        """The check's display name in reports."""
        return f"check_{self.title or self.subject}"


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add an ``OUTCOME`` column with the ID of the first check each row fails, or ``PASSED``.

    When streaming, each check also reports an ``n_failed`` metric in every micro-batch's progress.
    """
    if len({check.id for check in checks}) < len(checks):
        raise ValueError("Check stages need distinct ids")
    outcome = coalesce(*[when(check.fails, check.id) for check in checks], lit(PASSED))
    checked_df = df.withColumn(OUTCOME, outcome)
    if df.isStreaming:
        for check in checks:
            n_failed = count_if(col(OUTCOME) == check.id).alias("n_failed")
            checked_df = checked_df.observe(check.id, n_failed)
    return checked_df


def build_check_report(checked_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Report ``n_in``, ``n_passed`` and ``n_failed`` per ``stage``, including stages with no input."""
    outcomes = [*[check.id for check in checks], PASSED]

    def count_outcomes(names: Sequence[str]) -> Column:
        return count_if(col(OUTCOME).isin(*names))

    stages = [
        struct(
            lit(check.name).alias("stage"),
            count_outcomes(outcomes[index:]).alias("n_in"),
            count_outcomes(outcomes[index + 1 :]).alias("n_passed"),
            count_outcomes([check.id]).alias("n_failed"),
        )
        for index, check in enumerate(checks)
    ]
    return checked_df.agg(array(*stages).alias("stages")).select(inline("stages"))


def tag_outputs(
    df: DataFrame, tag_col: str, outputs: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching output condition, with the output name in ``tag_col``."""
    tags = array(*[when(condition, name) for name, condition in outputs.items()])
    return df.select(explode(tags).alias(tag_col), *df.columns).filter(
        col(tag_col).isNotNull()
    )
