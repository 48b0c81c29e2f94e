"""Status and trend labels for KPI values and their changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.functions.numbers import ratio
from kpiloom.model import Kpi

# KPI statuses. A KPI without a threshold is always Descriptive.
GOOD = "Good"
WARNING = "Warning"
CRITICAL = "Critical"
DESCRIPTIVE = "Descriptive"

# An absolute percent change below this threshold is classified as Stable.
STABLE_THRESHOLD_PERCENT = 1


def classify_status(
    value: Column, good_limit: Column | float, warning_limit: Column | float
) -> Column:
    """Classify a value as Good, Warning or Critical by inclusive upper limits. Null stays null."""
    within_limits = F.when(value <= good_limit, GOOD).when(
        value <= warning_limit, WARNING
    )
    return within_limits.when(value > warning_limit, CRITICAL)


def kpi_status(kpi: Kpi, value: Column | None = None) -> Column:
    """Classify by a KPI's own threshold; ``value`` defaults to the column named after the KPI."""
    value = F.col(kpi.name) if value is None else value
    return classify_status(value, kpi.threshold.good, kpi.threshold.warning)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percent change, or null if either value is null or ``previous`` is 0.

    The denominator keeps its sign, so a loss that shrinks from -100 to -50 is a change of -50.
    """
    return ratio(current - previous, previous) * 100


def direction(change: Column) -> Column:
    """Classify an unrounded percent change as Stable, Increase or Decrease."""
    return (
        F.when(F.abs(change) < STABLE_THRESHOLD_PERCENT, "Stable")
        .when(change > 0, "Increase")
        .when(change < 0, "Decrease")
    )
