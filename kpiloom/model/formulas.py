"""Metric formulas: a total, or a ratio of totals.

Totals are mergeable partial aggregates. This allows subtotals, date windows and rankings to be
computed from a single scan, and a stored summary to be updated incrementally.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

AGGREGATIONS = ("COUNT", "SUM", "AVG", "MIN", "MAX")


@dataclass(frozen=True)
class Total:
    """The count, sum, min or max of a column's non-null values, or a row count if it has none."""

    function: str
    column: str | None = None

    @property
    def name(self) -> str:
        """The column name of this total in an aggregated DataFrame."""
        return f"{self.function}_of_{self.column}" if self.column else "row_total"

    @property
    def totals(self) -> tuple[Total, ...]:
        return (self,)


@dataclass(frozen=True)
class Ratio:
    """One formula divided by another; null when the denominator is zero or null."""

    numerator: Formula
    denominator: Formula

    @property
    def totals(self) -> tuple[Total, ...]:
        return self.numerator.totals + self.denominator.totals


Formula = Total | Ratio

ROWS = Total("count")


def aggregate(aggregation: str, column: str) -> Formula:
    """Build the formula for one of ``AGGREGATIONS`` over a column; ``COUNT`` also accepts ``*``."""
    if aggregation not in AGGREGATIONS or (column == "*" and aggregation != "COUNT"):
        raise ValueError(f"Unsupported aggregate: {aggregation}({column})")
    if column == "*":
        return ROWS
    if aggregation == "AVG":
        return Ratio(Total("sum", column), Total("count", column))
    return Total(aggregation.lower(), column)


def totals_of(formulas: Iterable[Formula]) -> list[Total]:
    """Return the distinct totals that the formulas depend on, in order of first use."""
    return list(
        dict.fromkeys(total for formula in formulas for total in formula.totals)
    )
