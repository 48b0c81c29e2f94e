"""Jobs that classify KPIs by status, generate findings and prioritise them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kpiloom.model import BREACH_RATE, RETAIL, TELECOM, KpiModel
from kpiloom.operators.findings import build_findings, get_ranking_contributors
from kpiloom.operators.kpis import compute_kpis_long
from kpiloom.operators.periods import COMPARISON_COLUMNS
from kpiloom.operators.rankings import format_contributors, format_members
from kpiloom.operators.reports import prioritise_findings
from kpiloom.operators.thresholds import classify_by_rules
from kpiloom.plans.domains import AREA_COLUMNS, union_across_domains, overall_findings
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import (
    read_incident_view,
    resolve_model_source,
    read_sales_view,
)

FINDING_OUTPUT_COLUMNS = (
    "metric",
    "value",
    "display",
    "status",
    "business_meaning",
    "interpretation",
)


def network_breach_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the network-wide breach rate using its rule in the ``kpi_thresholds`` table."""
    return _classify_kpis(spark, data_dir, TELECOM.only(BREACH_RATE.name), [])


def network_kpi_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all network-wide KPIs against the threshold table, flagging any without a rule."""
    return _classify_kpis(spark, data_dir, TELECOM, [])


def classify_kpis_by_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each city's KPIs against the threshold table, flagging any without a rule."""
    return _classify_kpis(spark, data_dir, TELECOM, ["state_ut", "city"])


def network_breach_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide breach rate with its status, weekly change and top contributors."""
    incidents_df = read_incident_view(spark, data_dir, TELECOM.ranked_dimensions)
    return _build_breach_findings(incidents_df, [], BREACH_RATE.rankings)


def circle_breach_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breach rate, status, weekly change and worst vendors and faults per operating circle."""
    group_cols = ["circle"]
    return _build_breach_findings(
        read_incident_view(spark, data_dir, group_cols),
        group_cols,
        ("top_vendor", "top_fault"),
    )


def telecom_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide KPIs with interpretation text from the ``kpi_model`` table."""
    return _build_interpreted_findings(spark, data_dir, TELECOM, [])


def telecom_findings_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's KPIs with interpretation text from the ``kpi_model`` table."""
    return _build_interpreted_findings(spark, data_dir, TELECOM, ["vendor"])


def retail_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retail KPIs with interpretation text from the ``kpi_model`` table."""
    return _build_interpreted_findings(spark, data_dir, RETAIL, [])


def retail_findings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's KPIs with interpretation text from the ``kpi_model`` table."""
    return _build_interpreted_findings(spark, data_dir, RETAIL, ["region"])


def ranked_retail_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and shipping cost with the rankings they carry; sales also has a headline."""
    findings_df = build_findings(read_sales_view(spark, data_dir), RETAIL).filter(
        "size(diagnostics) > 0"
    )
    ranking_cols = (
        format_contributors(get_ranking_contributors(r.name)).alias(r.name)
        for r in RETAIL.rankings
    )
    return findings_df.select("metric", "value", "status", "headline", *ranking_cols)


def kpi_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard KPI's value, display text and status, or an error if it has no value."""
    findings_df = overall_findings(spark, data_dir)
    return findings_df.select(
        "domain", "position", "metric", "success", "error", "value", "display", "status"
    )


def kpi_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard KPI's label and formatted value for display on a dashboard."""
    return overall_findings(spark, data_dir).select(
        "domain", "metric", "label", "value", "display"
    )


def prioritised_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the findings for each state (telecom) and country (retail) by reporting priority."""

    def build_area_findings(model: KpiModel) -> DataFrame:
        area_col = AREA_COLUMNS[model.domain]
        source_df = resolve_model_source(spark, data_dir, model, [area_col])
        findings_df = build_findings(source_df, model, [area_col], evidence=False)
        return findings_df.withColumnRenamed(area_col, "area")

    prioritised_df = prioritise_findings(
        union_across_domains(build_area_findings), ["domain", "area"]
    )
    return prioritised_df.select(
        "domain", "area", "metric", "value", "tier", "priority"
    )


def domain_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each domain's overall findings by reporting priority."""
    findings_df = overall_findings(spark, data_dir)
    return prioritise_findings(findings_df, ["domain"]).select(
        "domain", "metric", "value", "tier", "priority"
    )


def _classify_kpis(
    spark: SparkSession, data_dir: str, model: KpiModel, group_cols: list[str]
) -> DataFrame:
    source_df = resolve_model_source(spark, data_dir, model, group_cols)
    kpis_df = compute_kpis_long(source_df, model.formulas, group_cols).drop("position")
    rules_df = read_table(spark, data_dir, "kpi_thresholds")
    return classify_by_rules(kpis_df, rules_df, list(model.formulas))


def _build_interpreted_findings(
    spark: SparkSession, data_dir: str, model: KpiModel, group_cols: list[str]
) -> DataFrame:
    interpretations_df = read_table(spark, data_dir, "kpi_model")
    source_df = resolve_model_source(spark, data_dir, model, group_cols)
    findings_df = build_findings(
        source_df, model, group_cols, interpretations_df, evidence=False
    )
    return findings_df.filter("success").select(*group_cols, *FINDING_OUTPUT_COLUMNS)


def _build_breach_findings(
    incidents_df: DataFrame, group_cols: list[str], rankings: tuple[str, ...]
) -> DataFrame:
    model = replace(TELECOM, kpis=(replace(BREACH_RATE, rankings=rankings),))
    return build_findings(incidents_df, model, group_cols).select(
        *group_cols,
        "value",
        "status",
        *(f"comparison.{column}" for column in COMPARISON_COLUMNS),
        *(
            format_members(get_ranking_contributors(name)).alias(name)
            for name in rankings
        ),
    )
