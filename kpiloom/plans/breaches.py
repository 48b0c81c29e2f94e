"""Jobs that analyze where SLA breaches are concentrated and which factors correlate with them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.numbers import exact_product, ratio
from kpiloom.model import BREACH_RATE, TELECOM
from kpiloom.operators.periods import DAYS_PER_WEEK
from kpiloom.operators.rates import (
    attribute_rate_change,
    drill_down,
    find_hotspots,
    fit_rate_factors,
)
from kpiloom.sources.recent import read_recent_incidents
from kpiloom.sources.views import read_incident_view

BREACH_FLAG_COLUMN = "sla_breach_flag"
# Minimum sample size: rates based on fewer incidents are too noisy to act on.
MIN_INCIDENTS = 30
IPF_ITERATIONS = 10
OUTPUT_COLUMN_NAMES = {
    "member": "category",
    "cases": "incidents",
    "hits": "breaches",
    "rate": "sla_breach_rate",
}


def breach_change_attribution(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Attribute the week-over-week breach rate change to states, vendors and fault categories."""
    dimensions = [ranking.dimension for ranking in TELECOM.rankings]
    recent_df, as_of = read_recent_incidents(
        spark, data_dir, 2 * DAYS_PER_WEEK, as_of, TELECOM.ranked_dimensions
    )
    effects_df = attribute_rate_change(
        recent_df, BREACH_FLAG_COLUMN, dimensions, "date", DAYS_PER_WEEK, as_of
    )
    return effects_df.withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def breach_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension value pairs whose breach rate is Critical and exceeds both marginal rates."""
    incidents_df = read_incident_view(spark, data_dir, TELECOM.dimensions)
    critical_threshold = BREACH_RATE.threshold.warning
    hotspots_df = find_hotspots(
        incidents_df,
        BREACH_FLAG_COLUMN,
        TELECOM.dimensions,
        MIN_INCIDENTS,
        critical_threshold,
    )
    return hotspots_df.withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def breach_drilldown_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down path from each zone to the segment with the most excess breaches."""
    dimensions = [dimension for dimension in TELECOM.dimensions if dimension != "zone"]
    incidents_df = read_incident_view(spark, data_dir, TELECOM.dimensions)
    steps_df = drill_down(
        incidents_df, BREACH_FLAG_COLUMN, "zone", dimensions, MIN_INCIDENTS
    )
    return steps_df.withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def mix_adjusted_breach_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A breach factor for each city, vendor and fault category that allows for the other two."""
    dimensions = ["city", "vendor", "fault_category"]
    incidents_df = read_incident_view(spark, data_dir, dimensions)
    factors_df = fit_rate_factors(
        incidents_df, BREACH_FLAG_COLUMN, dimensions, IPF_ITERATIONS
    )
    return factors_df.withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def escalation_breach_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the escalation/breach 2x2 contingency table and odds ratio per vendor and severity."""
    escalated = "escalation_flag = 1"
    breached = f"{BREACH_FLAG_COLUMN} = 1"
    contingency_df = (
        read_incident_view(spark, data_dir, needed=())
        .groupBy("vendor", "severity")
        .agg(
            F.expr(f"count_if({escalated} AND {breached}) AS both_count"),
            F.expr(f"count_if({escalated} AND NOT {breached}) AS escalated_only"),
            F.expr(f"count_if(NOT {escalated} AND {breached}) AS breached_only"),
            F.expr(f"count_if(NOT {escalated} AND NOT {breached}) AS neither_count"),
            F.expr("avg(escalation_flag) AS escalation_rate"),
            F.expr(f"avg({BREACH_FLAG_COLUMN}) AS sla_breach_rate"),
        )
    )
    concordant = exact_product("both_count", "neither_count")
    discordant = exact_product("escalated_only", "breached_only")
    return contingency_df.withColumn("odds_ratio", ratio(concordant, discordant))
