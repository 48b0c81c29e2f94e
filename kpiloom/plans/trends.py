"""KPI time series. Rows are aggregated by period before any window function is applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions.dates import period_index
from kpiloom.functions.moments import Moments
from kpiloom.functions.numbers import exact_product, ratio
from kpiloom.functions.status import CRITICAL, kpi_status, percent_change
from kpiloom.model import BREACH_RATE, RETAIL, TELECOM
from kpiloom.operators.kpis import kpi_columns
from kpiloom.operators.periods import with_change_columns
from kpiloom.operators.rates import count_cases_and_hits
from kpiloom.operators.series import (
    trailing_days_window,
    lag_by_periods,
    fill_missing_days,
    compute_kpi_series,
    aggregate_by_period,
    trailing_periods_window,
    with_period_start,
)
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import read_incident_view, read_sales_view
from kpiloom.storage.folders import checkpoint

SALES = RETAIL.kpi("sales").formula
PROFIT = RETAIL.kpi("profit").formula
BASELINE_DAYS = 28
ANOMALY_STDDEV_THRESHOLD = 3


def telecom_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per state at the model's time grain, with current and previous breach status."""
    grain = TELECOM.time_grain
    group_cols = ["state_ut"]
    return (
        compute_kpi_series(
            read_incident_view(spark, data_dir, group_cols),
            TELECOM.formulas,
            "date",
            grain,
            group_cols,
        )
        .withColumn("status", kpi_status(BREACH_RATE))
        .withColumn("previous_status", lag_by_periods("status", group_cols, grain))
    )


def retail_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly KPIs per country, with a rolling sales total over four calendar weeks."""
    group_cols = ["country"]
    formulas = RETAIL.formulas
    weekly_df = aggregate_by_period(
        read_sales_view(spark, data_dir),
        formulas.values(),
        "order_date",
        "week",
        group_cols,
    )
    rolling_sales = (
        F.sum(SALES.name)
        .over(trailing_periods_window(group_cols, "week", 3))
        .cast("double")
    )
    kpi_cols = kpi_columns(weekly_df, formulas)
    return weekly_df.select(
        *group_cols, "week_start", *kpi_cols, rolling_sales.alias("sales_4_weeks")
    )


def retail_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales and profit year over year, per market and category."""
    group_cols = ["market", "category"]
    formulas = RETAIL.only("sales", "profit").formulas
    monthly_df = compute_kpi_series(
        read_sales_view(spark, data_dir), formulas, "order_date", "month", group_cols
    )
    prior_year_cols = {
        f"prior_{name}": lag_by_periods(name, group_cols, "month", 12)
        for name in formulas
    }
    change_cols = {
        f"{name}_change_pct": percent_change(F.col(name), F.col(f"prior_{name}"))
        for name in formulas
    }
    return monthly_df.withColumns(prior_year_cols).withColumns(change_cols)


def retail_period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MTD, QTD and YTD sales, and YTD margin, by market and day."""
    order_lines_df = read_sales_view(spark, data_dir)
    group_cols = ["market"]
    daily_df = aggregate_by_period(
        order_lines_df, [SALES, PROFIT], "order_date", "day", group_cols
    )
    for grain in ("year", "quarter", "month"):
        daily_df = with_period_start(daily_df, "day_start", grain)
    # Quarters and months nest within years, so all three windows reuse the year window's shuffle.
    year_window, quarter_window, month_window = (
        Window.partitionBy(*group_cols, "year_start", *subperiod_cols).orderBy(
            "day_start"
        )
        for subperiod_cols in ([], ["quarter_start"], ["month_start"])
    )
    ytd_df = daily_df.withColumns(
        {
            "ytd_sales": F.sum(SALES.name).over(year_window),
            "ytd_profit": F.sum(PROFIT.name).over(year_window),
        }
    )
    return ytd_df.select(
        *group_cols,
        F.col("day_start").alias("order_day"),
        F.col(SALES.name).cast("double").alias("day_sales"),
        F.sum(SALES.name).over(month_window).cast("double").alias("mtd_sales"),
        F.sum(SALES.name).over(quarter_window).cast("double").alias("qtd_sales"),
        F.col("ytd_sales").cast("double"),
        ratio("ytd_profit", "ytd_sales").alias("ytd_margin"),
    )


def cost_per_incident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in cost per incident for each vendor and technology."""
    group_cols = ["vendor", "technology"]
    formulas = {"current_value": TELECOM.kpi("cost_per_incident").formula}
    monthly_df = compute_kpi_series(
        read_incident_view(spark, data_dir, group_cols),
        formulas,
        "date",
        "month",
        group_cols,
    )
    return with_change_columns(
        monthly_df.withColumn(
            "previous_value", lag_by_periods("current_value", group_cols, "month")
        )
    )


def workload_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a state's incident count is a high outlier against the previous 28 days."""
    group_cols = ["state_ut"]
    incidents_df = read_incident_view(spark, data_dir, group_cols)
    daily_df = incidents_df.groupBy(*group_cols, "date").agg(
        F.expr("count(*) AS incidents")
    )
    baseline_window = trailing_days_window(group_cols, "date", BASELINE_DAYS, 1)
    rolling_sums = {
        "total": F.sum("incidents").over(baseline_window),
        "squares": F.sum(exact_product("incidents", "incidents")).over(baseline_window),
    }
    baseline = Moments(
        F.lit(BASELINE_DAYS), F.col("total"), F.col("squares"), sample=True
    )
    is_above_mean = F.expr(f"incidents * {BASELINE_DAYS} > total")
    is_anomaly = is_above_mean & baseline.is_outlier(
        F.col("incidents"), ANOMALY_STDDEV_THRESHOLD
    )
    return (
        fill_missing_days(daily_df, group_cols, "date", ["incidents"])
        .withColumns(rolling_sums)
        .filter(f"day_number >= {BASELINE_DAYS}")
        .join(read_table(spark, data_dir, "dim_date"), "date", "left_semi")
        .select(
            *group_cols,
            "date",
            "incidents",
            baseline.mean.alias("baseline_mean"),
            baseline.deviation.alias("baseline_sd"),
            (is_anomaly & (baseline.deviation > 0)).alias("abnormal"),
        )
    )


def critical_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of consecutive weeks in which a city's breach rate was Critical."""
    group_cols = ["state_ut", "city"]
    incidents_df = with_period_start(
        read_incident_view(spark, data_dir, group_cols), "date", "week"
    )
    weekly_df = checkpoint(
        count_cases_and_hits(
            incidents_df, "sla_breach_flag", [*group_cols, "week_start"]
        )
    )
    latest_week = weekly_df.agg(F.max("week_start")).scalar()
    # Gaps and islands: week index minus row number among Critical weeks is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("week_start")
    )
    return (
        weekly_df.filter(kpi_status(BREACH_RATE, ratio("hits", "cases")) == CRITICAL)
        .withColumn("run", period_index("week_start", "week") - row_number)
        .groupBy(*group_cols, "run")
        .agg(
            F.expr("min(week_start) AS first_week"),
            F.expr("max(week_start) AS last_week"),
            F.expr("int(count(*)) AS weeks"),
            F.expr("sum(cases) AS incidents"),
            F.expr("sum(hits) AS breaches"),
        )
        .withColumn("ongoing", F.col("last_week") == latest_week)
        .drop("run")
    )
