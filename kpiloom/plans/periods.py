"""Jobs that compute reporting periods and aggregate measures over date ranges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.model import TELECOM, KpiModel, aggregate
from kpiloom.model.formulas import AGGREGATIONS
from kpiloom.operators.kpis import compute_kpis_long
from kpiloom.operators.periods import DAYS_PER_WEEK, get_reporting_period, window_bounds
from kpiloom.operators.ranges import aggregate_ranges
from kpiloom.plans.domains import AREA_COLUMNS, union_across_domains
from kpiloom.sources.recent import read_incidents_in_range
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import read_incident_view, resolve_model_source


def domain_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest date for each domain."""
    return union_across_domains(
        lambda model: get_reporting_period(
            resolve_model_source(spark, data_dir, model, ()), model.date_column
        )
    )


def latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's latest date, used as the reference date for period comparisons."""
    return domain_periods(spark, data_dir).selectExpr(
        "domain", "end_date AS latest_date"
    )


def comparison_windows(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return the bounds of the current and previous comparison windows for each domain."""
    return latest_dates(spark, data_dir).withColumns(window_bounds("latest_date", days))


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, days behind its domain and weekly windows per state or country."""

    def get_area_periods(model: KpiModel) -> DataFrame:
        area_column = AREA_COLUMNS[model.domain]
        view = resolve_model_source(spark, data_dir, model, [area_column])
        periods = get_reporting_period(view, model.date_column, [area_column])
        return periods.withColumnRenamed(area_column, "area").filter(
            "end_date IS NOT NULL"
        )

    domain_end_date = F.max("end_date").over(Window.partitionBy("domain"))
    return (
        union_across_domains(get_area_periods)
        .withColumn("latest", domain_end_date)
        .withColumn("days_behind", F.datediff("latest", "end_date"))
        .withColumns(window_bounds("latest", DAYS_PER_WEEK))
        .drop("latest", "current_end")
    )


def measure_between(
    spark: SparkSession,
    data_dir: str,
    measure: str = "resolution_minutes",
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute all five aggregations of an incident measure over an inclusive date range."""
    incidents = read_incidents_in_range(spark, data_dir, start, end)
    aggregates = compute_kpis_long(
        incidents, {name: aggregate(name, measure) for name in AGGREGATIONS}
    )
    return aggregates.selectExpr("metric AS aggregation", "value")


def period_request_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the aggregate for each request in ``period_requests`` over its own date range."""
    return aggregate_ranges(
        read_table(spark, data_dir, "period_requests"),
        read_incident_view(spark, data_dir, needed=()),
        TELECOM.date_column,
        [*TELECOM.measures, "sla_breach_flag"],
    )
