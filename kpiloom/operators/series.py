"""Transformations on time series with at most one row per group and day, week or month.

Each window partition is bounded by the number of calendar periods, regardless of source row count.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kpiloom.functions.dates import period_index
from kpiloom.model import Formula, Total
from kpiloom.operators.kpis import Formulas, kpi_columns, aggregate_totals
from kpiloom.storage.folders import checkpoint


def with_period_start(df: DataFrame, date_column: str, grain: str) -> DataFrame:
    """Add ``<grain>_start``, the date truncated to ``grain``. Weeks start on Monday."""
    period_start = (
        F.to_date(date_column) if grain == "day" else F.trunc(date_column, grain)
    )
    return df.withColumn(f"{grain}_start", period_start)


def aggregate_by_period(
    df: DataFrame,
    formulas: Iterable[Formula],
    date_column: str,
    grain: str,
    group_by: Sequence[str],
) -> DataFrame:
    """Aggregate totals per group and ``<grain>_start``, excluding rows with a null date.

    Null dates are filtered after aggregation, because filtering first would parse every date twice.
    """
    period_column = f"{grain}_start"
    date_count = Total("count", period_column)
    periods_df = with_period_start(df, date_column, grain)
    return aggregate_totals(
        periods_df, [*formulas, date_count], [*group_by, period_column]
    ).filter(f"{date_count.name} > 0")


def compute_kpi_series(
    df: DataFrame,
    formulas: Formulas,
    date_column: str,
    grain: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and non-empty ``<grain>_start`` period, with one column per KPI."""
    totals_df = aggregate_by_period(df, formulas.values(), date_column, grain, group_by)
    return totals_df.select(
        *group_by, f"{grain}_start", *kpi_columns(totals_df, formulas)
    )


def trailing_days_window(
    group_by: Sequence[str], date_column: str, max_lag: int, min_lag: int = 0
) -> WindowSpec:
    """Return a range window from ``max_lag`` to ``min_lag`` calendar days before each row."""
    return (
        Window.partitionBy(*group_by)
        .orderBy(F.unix_date(date_column))
        .rangeBetween(-max_lag, -min_lag)
    )


def trailing_periods_window(
    group_by: Sequence[str], grain: str, max_lag: int, min_lag: int = 0
) -> WindowSpec:
    """Like ``trailing_days_window``, but measured in periods added by ``with_period_start``."""
    period_number = period_index(f"{grain}_start", grain)
    return (
        Window.partitionBy(*group_by)
        .orderBy(period_number)
        .rangeBetween(-max_lag, -min_lag)
    )


def lag_by_periods(
    column: str, group_by: Sequence[str], grain: str, periods: int = 1
) -> Column:
    """Return the group's value exactly ``periods`` calendar periods earlier, or null if missing."""
    return F.first(column).over(
        trailing_periods_window(group_by, grain, periods, periods)
    )


def fill_missing_days(
    daily_df: DataFrame,
    group_by: Sequence[str],
    date_column: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return a row per group for every day in the overall date range, zero-filling counts in gaps.

    Adds ``day_number``, the zero-based offset from the first day of the range.
    """
    daily_df = checkpoint(daily_df)
    first_day = daily_df.agg(F.min(date_column)).scalar()
    last_day = daily_df.agg(F.max(date_column)).scalar()
    date_window = Window.partitionBy(*group_by).orderBy(date_column)
    # Each row covers the days until the next; a group's first and last rows extend to the range bounds.
    intervals_df = daily_df.withColumns(
        {
            "_first_day": first_day,
            "_last_day": last_day,
            "_opens": F.row_number().over(date_window) == 1,
            "_until": F.date_sub(F.lead(date_column).over(date_window), 1),
        }
    )
    row_date = F.col(date_column)
    interval_start = F.when(F.col("_opens"), F.col("_first_day")).otherwise(row_date)
    days = F.explode(F.sequence(interval_start, F.coalesce("_until", "_last_day")))
    is_source_row = F.col("_day") == row_date
    return intervals_df.withColumn("_day", days).select(
        *group_by,
        F.col("_day").alias(date_column),
        F.datediff("_day", "_first_day").alias("day_number"),
        *(
            F.when(is_source_row, F.col(column)).otherwise(0).alias(column)
            for column in count_columns
        ),
    )
