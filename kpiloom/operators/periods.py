"""Date ranges and period-over-period comparison, anchored by default on the data's latest date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant
from kpiloom.functions.numbers import round_to_hundredths
from kpiloom.functions.status import direction, percent_change
from kpiloom.model import Total
from kpiloom.operators.kpis import (
    Formulas,
    View,
    with_derived_column,
    explode_metrics,
    formula_value_by_name,
    aggregate_totals,
    totalling,
)

DAYS_PER_WEEK = 7
# Fallback date for an empty view, where any date gives the same empty result.
PLACEHOLDER_DATE = date(2000, 1, 1)
COMPARISON_COLUMNS = ("current_value", "previous_value", "change_pct", "direction")
PERIOD_FORMULAS = {"start_date": Total("min", "_day"), "end_date": Total("max", "_day")}


def get_reporting_period(
    view: View, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``start_date`` and ``end_date``."""
    dated_view = with_derived_column(view, "_day", F.to_date(date_col), date_col)
    return aggregate_totals(dated_view, PERIOD_FORMULAS.values(), by).toDF(
        *by, *PERIOD_FORMULAS
    )


def latest_date(df: DataFrame, date_col: str) -> date | None:
    """Collect the latest date to the driver, so that filters on it can be pushed down."""
    return df.agg(F.max(F.to_date(date_col))).first()[0]


def window_bounds(anchor: Column | str, days: Column | int) -> dict[str, Column]:
    """Return inclusive bounds for the ``days`` ending on ``anchor`` and the preceding window."""
    return {
        "current_start": F.date_sub(anchor, days - 1),
        "current_end": F.to_date(anchor),
        "previous_start": F.date_sub(anchor, 2 * days - 1),
        "previous_end": F.date_sub(anchor, days),
    }


def filter_date_range(
    df: DataFrame, date_col: str, start: Column | date, end: Column | date
) -> DataFrame:
    """Filter to rows dated from ``start`` to ``end``, inclusive."""
    return df.filter(F.to_date(date_col).between(start, end))


def filter_last_n_days(
    df: DataFrame, date_col: str, days: int, as_of: date | None = None
) -> DataFrame:
    """Filter to the ``days`` ending on ``as_of`` and add a 0-based ``days_ago`` column.

    Without ``as_of``, an extra scan of the date and key columns finds the latest date.
    """
    anchor = F.lit(as_of or latest_date(df, date_col)).cast("date")
    recent_df = filter_date_range(df, date_col, F.date_sub(anchor, days - 1), anchor)
    return recent_df.withColumn("days_ago", F.datediff(anchor, date_col))


def compute_window_values(
    df: DataFrame,
    formulas: Formulas,
    date_col: str,
    window_days: Sequence[int] = (DAYS_PER_WEEK,),
    by: Sequence[str] = (),
    as_of: date | None = None,
) -> DataFrame:
    """Evaluate each formula over the current and previous window, for each window size.

    Returns ``by``, ``window_days``, ``metric`` and ``COMPARISON_COLUMNS``. All window sizes and
    formulas share one aggregation, limited to the dates covered by the largest pair of windows.
    """
    totals_df = (
        filter_last_n_days(df, date_col, 2 * max(window_days), as_of)
        .withColumn("window_days", F.explode(constant(list(window_days), "array<int>")))
        .filter("days_ago < 2 * window_days")
        .groupBy(*by, "window_days")
        .agg(
            *totalling(formulas.values(), "current_", "days_ago < window_days"),
            *totalling(formulas.values(), "previous_", "days_ago >= window_days"),
        )
    )
    values_df = totals_df.select("*", explode_metrics(formulas)).select(
        *by,
        "window_days",
        "metric",
        formula_value_by_name(formulas, "metric", "current_").alias("current_value"),
        formula_value_by_name(formulas, "metric", "previous_").alias("previous_value"),
    )
    return with_change_columns(values_df)


def compare_periods(
    df: DataFrame,
    formulas: Formulas,
    date_col: str,
    window_days: Sequence[int] = (DAYS_PER_WEEK,),
    by: Sequence[str] = (),
    as_of: date | None = None,
) -> DataFrame:
    """Run ``compute_window_values`` and drop rows with a null value or a zero previous value."""
    values_df = compute_window_values(df, formulas, date_col, window_days, by, as_of)
    return values_df.filter("current_value IS NOT NULL AND previous_value != 0")


def with_change_columns(df: DataFrame) -> DataFrame:
    """Add ``change_pct`` and ``direction``, derived from ``current_value`` and ``previous_value``.

    The direction is computed before rounding, so a change shown as 1.0 may still be Stable.
    """
    change_pct = percent_change(F.col("current_value"), F.col("previous_value"))
    return df.withColumns(
        {
            "change_pct": round_to_hundredths(change_pct),
            "direction": direction(change_pct),
        }
    )


def window_label(days: Column | str) -> Column:
    """Format a window's display label, such as 'Last 7 Days'."""
    return F.format_string("Last %d Days", days)
