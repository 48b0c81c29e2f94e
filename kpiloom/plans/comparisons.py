"""Period-over-period comparisons of the latest window with the preceding one.

A group is omitted if either window has no value or the previous value is 0. Passing ``as_of``
avoids the extra scan that finds the latest date in the data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model import BREACH_RATE, RETAIL, TELECOM, KpiModel
from kpiloom.operators.kpis import (
    formula_value,
    merge_totals_over_window,
    aggregate_totals,
)
from kpiloom.operators.periods import (
    COMPARISON_COLUMNS,
    DAYS_PER_WEEK,
    compare_periods,
    window_label,
    with_change_columns,
)
from kpiloom.operators.reports import comparison_text
from kpiloom.operators.series import trailing_days_window, fill_missing_days
from kpiloom.sources.recent import read_recent_incidents, read_recent_sales
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import read_incident_view

BREACH_RATE_MODEL = TELECOM.only(BREACH_RATE.name)


def network_weekly_comparison(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each network-wide telecom KPI over the last seven days with the previous seven."""
    return _compare_incident_periods(spark, data_dir, TELECOM, [], as_of)


def network_breach_comparison(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the network-wide week-over-week breach rate change, with the text for its brief."""
    return _with_comparison_text(
        _compare_incident_periods(spark, data_dir, BREACH_RATE_MODEL, [], as_of)
    )


def breach_comparison_by_state(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each state's week-over-week breach rate change, with the text for its brief."""
    return _with_comparison_text(
        _compare_incident_periods(
            spark, data_dir, BREACH_RATE_MODEL, ["state_ut"], as_of
        )
    )


def kpi_window_comparisons(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each zone's telecom KPIs over the last 7, 30 and 90 days with the previous period."""
    return _compare_incident_periods(
        spark, data_dir, TELECOM, ["zone"], as_of, (7, 30, 90)
    )


def retail_profit_comparison(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Profit over the last 7 and 30 days and the period before, by market and sub-category."""
    group_by = ["market", "sub_category"]
    window_days = (7, 30)
    sales_df, as_of = read_recent_sales(spark, data_dir, 2 * max(window_days), as_of)
    profit_formulas = RETAIL.only("profit").formulas
    comparison_df = compare_periods(
        sales_df, profit_formulas, "order_date", window_days, group_by, as_of
    )
    label = window_label("window_days").alias("window_label")
    return comparison_df.select(*group_by, "window_days", label, *COMPARISON_COLUMNS)


def site_workload_comparison(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each site's incident count over the last seven days with the previous seven."""
    workload_model = TELECOM.only("incident_count")
    return _compare_incident_periods(
        spark, data_dir, workload_model, ["site_id"], as_of
    ).selectExpr(
        "site_id",
        "bigint(current_value) AS current_value",
        "bigint(previous_value) AS previous_value",
        "change_pct",
        "direction",
    )


def comparison_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each vendor's week-over-week breach rate comparison for every historical date."""
    rate_formula = BREACH_RATE.formula
    group_by = ["vendor"]
    daily_df = aggregate_totals(
        read_incident_view(spark, data_dir, group_by),
        [rate_formula],
        [*group_by, "date"],
    )
    window_totals = {
        **merge_totals_over_window(
            [rate_formula],
            trailing_days_window(group_by, "date", DAYS_PER_WEEK - 1),
            "current_",
        ),
        **merge_totals_over_window(
            [rate_formula],
            trailing_days_window(
                group_by, "date", 2 * DAYS_PER_WEEK - 1, DAYS_PER_WEEK
            ),
            "previous_",
        ),
    }
    rates_df = (
        fill_missing_days(
            daily_df, group_by, "date", [total.name for total in rate_formula.totals]
        )
        .withColumns(window_totals)
        .join(read_table(spark, data_dir, "dim_date"), "date", "left_semi")
        .select(
            *group_by,
            F.col("date").alias("as_of"),
            formula_value(rate_formula, "current_").alias("current_value"),
            formula_value(rate_formula, "previous_").alias("previous_value"),
        )
    )
    return with_change_columns(rates_df).filter("direction IS NOT NULL")


def _compare_incident_periods(
    spark: SparkSession,
    data_dir: str,
    model: KpiModel,
    group_by: Sequence[str],
    as_of: date | None,
    window_days: Sequence[int] = (DAYS_PER_WEEK,),
) -> DataFrame:
    recent_df, as_of = read_recent_incidents(
        spark, data_dir, 2 * max(window_days), as_of, group_by
    )
    return compare_periods(
        recent_df, model.formulas, "date", window_days, group_by, as_of
    )


def _with_comparison_text(comparison_df: DataFrame) -> DataFrame:
    pattern = F.lit(BREACH_RATE.pattern).alias("pattern")
    text = comparison_text(F.struct("window_days", pattern, *COMPARISON_COLUMNS))
    return comparison_df.withColumn("comparison_text", text).drop(
        "window_days", "metric"
    )
