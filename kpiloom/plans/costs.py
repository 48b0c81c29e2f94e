"""What cost-to-serve is made of, and where it is concentrated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.numbers import ratio
from kpiloom.model import TELECOM, Ratio, Total
from kpiloom.operators.kpis import kpi_columns, aggregate_totals
from kpiloom.operators.running import with_running_sums
from kpiloom.sources.views import read_incident_view
from kpiloom.storage.folders import checkpoint

TOTAL_COST = TELECOM.kpi("total_cost").formula
COST_SHARES = {
    "total_cost": TOTAL_COST,
    "dispatch_share": Ratio(Total("sum", "dispatch_cost"), TOTAL_COST),
    "operational_share": Ratio(Total("sum", "estimated_operational_cost"), TOTAL_COST),
    "service_impact_share": Ratio(
        Total("sum", "estimated_service_impact_cost"), TOTAL_COST
    ),
}


def cost_composition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three parts of cost-to-serve per fault category and severity, and its share of all."""
    group_cols = ["fault_category", "severity"]
    totals_df = checkpoint(
        aggregate_totals(
            read_incident_view(spark, data_dir, group_cols),
            COST_SHARES.values(),
            group_cols,
        )
    )
    overall_cost = totals_df.agg(F.sum(TOTAL_COST.name)).scalar()
    cost_share = ratio(TOTAL_COST.name, overall_cost).alias("share_of_all_cost")
    return totals_df.select(
        *group_cols, *kpi_columns(totals_df, COST_SHARES), cost_share
    )


def site_cost_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sites ranked by cost-to-serve, marking those that make up the first 80% of it."""
    site_costs_df = (
        read_incident_view(spark, data_dir, needed=())
        .groupBy("site_id")
        .agg(F.sum(TOTAL_COST.column).alias("cost"), F.lit(1).alias("sites"))
        .filter("cost > 0")
    )
    return with_running_sums(
        site_costs_df, [], [F.desc("cost"), "site_id"], ["cost", "sites"]
    ).select(
        "site_id",
        F.expr("running_sites AS rank"),
        F.expr("double(cost) AS total_cost"),
        ratio("running_cost", "group_cost").alias("cumulative_share"),
        F.expr("(running_cost - cost) * 100 < group_cost * 80 AS in_top_80"),
    )
