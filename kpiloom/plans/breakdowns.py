"""KPIs broken down by dimensions, with and without subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.flags import any_invalid_yes_no
from kpiloom.functions.status import kpi_status
from kpiloom.model import BREACH_RATE, RETAIL, TELECOM, aggregate
from kpiloom.model.formulas import AGGREGATIONS
from kpiloom.operators.cubes import cube_with_distinct
from kpiloom.operators.kpis import (
    kpi_columns,
    compute_kpis_wide,
    compute_kpis_by_dimension,
    merging,
    aggregate_totals,
)
from kpiloom.sources.views import YES_NO_COLUMNS, read_incident_view, read_sales_view

GEOGRAPHY = ("zone", "state_ut", "city")
CUBE_DIMENSIONS = ("market", "segment", "category", "ship_mode")


def telecom_kpis_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven telecom KPIs for every value of each model dimension in a single scan."""
    incidents_df = read_incident_view(spark, data_dir, TELECOM.dimensions)
    kpis_df = compute_kpis_by_dimension(
        incidents_df, TELECOM.formulas, TELECOM.dimensions
    )
    return kpis_df.withColumnRenamed("member", "category")


def retail_kpis_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight retail KPIs for every value of each model dimension in a single scan."""
    return compute_kpis_by_dimension(
        read_sales_view(spark, data_dir), RETAIL.formulas, RETAIL.dimensions
    )


def measure_by_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: str = "fault_category",
    measure: str = "resolution_minutes",
) -> DataFrame:
    """Compute the count, sum, mean, min and max of an incident measure, grouped by a dimension."""
    formulas = {
        f"{name.lower()}_value": aggregate(name, measure) for name in AGGREGATIONS
    }
    return compute_kpis_wide(
        read_incident_view(spark, data_dir, [dimension]), formulas, [dimension]
    )


def site_kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven telecom KPIs and the breach status for each site with incidents."""
    site_kpis_df = compute_kpis_wide(
        read_incident_view(spark, data_dir, needed=()), TELECOM.formulas, ["site_id"]
    )
    return site_kpis_df.withColumn("status", kpi_status(BREACH_RATE))


def incident_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four Yes/No rates per vendor and technology, and count rows with invalid flags."""
    return (
        read_incident_view(spark, data_dir, needed=())
        .groupBy("vendor", "technology")
        .agg(
            F.expr("count(*) AS incidents"),
            F.expr("avg(sla_breach_flag) AS sla_breach_rate"),
            F.expr("avg(repeat_fault_flag) AS repeat_fault_rate"),
            F.expr("avg(escalation_flag) AS escalation_rate"),
            F.expr("avg(dispatch_required_flag) AS dispatch_rate"),
            F.count_if(any_invalid_yes_no(YES_NO_COLUMNS)).alias("unclear_rows"),
        )
    )


def geography_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up telecom KPIs and distinct sites by network (``depth`` 0), zone, state and city.

    Incidents are pre-aggregated to one row per site before the rollup expands them to four levels.
    """
    incidents_df = read_incident_view(spark, data_dir, GEOGRAPHY)
    formulas = TELECOM.formulas
    site_totals_df = aggregate_totals(
        incidents_df, formulas.values(), [*GEOGRAPHY, "site_id"]
    )
    rollup_df = site_totals_df.rollup(*GEOGRAPHY).agg(
        (len(GEOGRAPHY) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("site_id").alias("sites"),
        *merging(formulas.values()),
    )
    return rollup_df.select(
        "depth", *GEOGRAPHY, "sites", *kpi_columns(rollup_df, formulas)
    )


def retail_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail KPIs and exact distinct order counts over a cube of four dimensions."""
    sales_df = read_sales_view(spark, data_dir)
    return cube_with_distinct(
        sales_df,
        RETAIL.formulas,
        CUBE_DIMENSIONS,
        id_column="order_id",
        output="distinct_orders",
    )
