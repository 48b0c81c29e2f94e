"""Data quality checks to run on the source data before relying on its KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.flags import any_invalid_yes_no, is_yes
from kpiloom.functions.status import kpi_status
from kpiloom.functions.text import normalize_text
from kpiloom.model import BREACH_RATE, TELECOM
from kpiloom.operators.kpis import group_by_each_dimension
from kpiloom.operators.recurrence import with_recurrence_columns
from kpiloom.operators.screening import (
    count_dimension_matches,
    with_failed_checks,
    profile_columns,
)
from kpiloom.operators.versions import get_latest_versions, get_month_end_versions
from kpiloom.plans.domains import union_across_domains
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import (
    YES_NO_COLUMNS,
    flatten_incidents,
    build_incident_star,
    read_incident_view,
    read_model_view,
)

RECURRENCE_DAYS = 30
COST_COMPONENT_COLUMNS = (
    "dispatch_cost",
    "estimated_operational_cost",
    "estimated_service_impact_cost",
)
TOTAL_COST_COLUMN = "estimated_total_incident_cost"


def incident_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed consistency check on the latest version of each incident."""
    numeric_columns = [
        "resolution_minutes",
        "customers_impacted",
        *COST_COMPONENT_COLUMNS,
        TOTAL_COST_COLUMN,
    ]
    exceeds_sla_target = F.expr("resolution_minutes > sla_target_minutes")
    checks = {
        "breach_mismatch": exceeds_sla_target != is_yes("sla_breach"),
        "total_mismatch": F.expr(
            f"{' + '.join(COST_COMPONENT_COLUMNS)} != {TOTAL_COST_COLUMN}"
        ),
        "cost_without_dispatch": F.expr(
            "dispatch_cost > 0 AND dispatch_required = 'No'"
        ),
        "negative_value": F.least(*numeric_columns) < 0,
        "unclear_flag": any_invalid_yes_no(YES_NO_COLUMNS),
    }
    # Run the checks before deduplicating so that only the results are shuffled, not the wide rows.
    check_results = with_failed_checks(
        read_table(spark, data_dir, "fact_incident"), checks
    )
    return get_latest_versions(check_results).selectExpr(
        "incident_id", "explode(problems) AS problem", "site_id"
    )


def repeat_fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported repeat-fault flag with each site's actual history of that fault."""
    latest_incidents = get_latest_versions(read_table(spark, data_dir, "fact_incident"))
    date_star = build_incident_star(spark, data_dir, ["date_id"])
    incidents_with_keys = latest_incidents.filter(
        "site_id IS NOT NULL AND fault_id IS NOT NULL"
    )
    events = date_star.join(incidents_with_keys).select(
        "incident_id",
        "site_id",
        "fault_id",
        "date",
        is_yes("repeat_fault").alias("flagged"),
    )
    history = with_recurrence_columns(
        events, ["site_id", "fault_id"], "date", "incident_id", RECURRENCE_DAYS
    )
    return history.selectExpr(
        "incident_id",
        "previous_id AS previous_incident_id",
        "days_since",
        f"(days_since <= {RECURRENCE_DAYS}) IS TRUE AS recurred",
        "flagged",
        "recent_count",
    )


def reconcile_fact_with_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and cost between the fact table and the flattened view.

    Also counts the rows that the joins drop or duplicate. The view is never materialized: each
    fact row is weighted by its join fan-out, the number of view rows it would produce.
    """
    star = build_incident_star(spark, data_dir)
    facts = count_dimension_matches(read_table(spark, data_dir, "fact_incident"), star)
    fan_out_expr = " * ".join(f"zeroifnull({key}_matches)" for key in star.dimensions)
    daily_totals = (
        facts.selectExpr(
            "date_id", f"{fan_out_expr} AS copies", f"{TOTAL_COST_COLUMN} AS cost"
        )
        .groupBy("date_id")
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr("sum(copies) AS view_rows"),
            F.expr("count_if(copies = 0) AS lost_rows"),
            F.expr("sum(greatest(copies - 1, 0)) AS extra_rows"),
            F.expr("zeroifnull(sum(cost)) AS fact_cost"),
            F.expr("zeroifnull(sum(cost * copies)) AS view_cost"),
        )
    )
    cost_within_tolerance = "abs(fact_cost - view_cost) * 1000000 <= greatest(abs(fact_cost), abs(view_cost))"
    return daily_totals.withColumns(
        {
            "passed": F.expr(f"fact_rows = view_rows AND {cost_within_tolerance}"),
            "fact_cost": F.expr("double(fact_cost)"),
            "view_cost": F.expr("double(view_cost)"),
        }
    )


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly KPIs as of month end and after all corrections."""
    facts = read_table(spark, data_dir, "fact_incident")
    star = build_incident_star(spark, data_dir, needed=["zone"])
    versions = flatten_incidents(get_month_end_versions(facts), star, facts).selectExpr(
        "trunc(date, 'month') AS month_start",
        "zone",
        "sla_breach_flag",
        "replaced_month IS NULL AS in_final",
        "loaded_month <= month_start AND (in_final OR replaced_month > month_start) AS in_first",
    )
    monthly_kpis = (
        versions.filter("in_first OR in_final")
        .groupBy("month_start", "zone")
        .agg(
            F.expr("count_if(in_first) AS first_count"),
            F.expr("count_if(in_final) AS final_count"),
            F.expr("avg(sla_breach_flag) FILTER (WHERE in_first) AS first_rate"),
            F.expr("avg(sla_breach_flag) FILTER (WHERE in_final) AS final_rate"),
        )
    )
    return monthly_kpis.withColumns(
        {
            f"{snapshot}_status": kpi_status(BREACH_RATE, F.col(f"{snapshot}_rate"))
            for snapshot in ("first", "final")
        }
    )


def profile_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, skew and value ranges for the dimensions and measures of both models."""
    return union_across_domains(
        lambda model: profile_columns(
            read_model_view(spark, data_dir, model), model.dimensions, model.measures
        )
    )


def case_insensitive_breach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute breach rates with labels and flags compared ignoring case and surrounding spaces."""
    view = read_incident_view(spark, data_dir, TELECOM.dimensions)
    view = view.withColumn("folded_yes", normalize_text("sla_breach") == "yes")
    counts_by_spelling = group_by_each_dimension(view, TELECOM.dimensions).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(folded_yes) AS folded_breaches"),
        F.expr("sum(sla_breach_flag) AS strict_breaches"),
    )
    return counts_by_spelling.groupBy(
        "dimension", normalize_text("member").alias("folded")
    ).agg(
        F.expr("count(member) AS spellings"),
        F.expr("min_by(member, struct(-n, member)) AS usual_spelling"),
        F.expr("sum(n) AS incidents"),
        F.expr("sum(folded_breaches) / sum(n) AS folded_rate"),
        F.expr("sum(strict_breaches) / sum(n) AS strict_rate"),
    )
