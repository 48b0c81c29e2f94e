"""Jobs that compute ungrouped KPIs in long format: ``position``, ``metric`` and ``value``."""

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kpiloom.model import BUILT_IN_MODELS, RETAIL, TELECOM, KpiModel, load_model
from kpiloom.operators.definitions import validate_definitions, evaluate_definitions
from kpiloom.operators.kpis import compute_kpis_long
from kpiloom.operators.validation import assert_matches_approved
from kpiloom.plans.domains import union_across_domains, build_base_findings
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import resolve_model_source
from kpiloom.storage.folders import get_job_dir
from kpiloom.storage.tables import SnapshotTable


def calculate_kpis(
    spark: SparkSession,
    data_dir: str,
    model: str | Path | KpiModel,
    metrics: Sequence[str] = (),
    approved: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the requested KPIs of a model (all by default) in a single scan.

    KPIs that cannot be computed are null. Raises if a metric name is unknown or an ``approved``
    figure fails validation.
    """
    model = load_model(model)
    formulas = (model.only(*metrics) if metrics else model).formulas
    if approved:
        assert_matches_approved(build_base_findings(spark, data_dir, model), approved)
    return compute_kpis_long(
        resolve_model_source(spark, data_dir, model, needed=()), formulas
    )


def standard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all fifteen KPIs of the two built-in models."""
    return union_across_domains(lambda model: calculate_kpis(spark, data_dir, model))


def incident_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incident rows. An empty view yields 0 rather than null."""
    return calculate_kpis(spark, data_dir, TELECOM, ["incident_count"])


def incident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum total cost, dispatch cost and customers impacted across all incidents."""
    metrics = ["total_cost", "dispatch_cost", "customers_impacted"]
    return calculate_kpis(spark, data_dir, TELECOM, metrics)


def mean_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean resolution time in minutes, excluding open incidents."""
    return calculate_kpis(spark, data_dir, TELECOM, ["avg_resolution_time"])


def overall_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraction of incidents that breached their SLA."""
    return calculate_kpis(spark, data_dir, TELECOM, ["sla_breach_rate"])


def unit_incident_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per incident as the ratio of two KPIs: total cost and incident count."""
    return calculate_kpis(spark, data_dir, TELECOM, ["cost_per_incident"])


def overall_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total profit divided by total sales, not the mean of the per-line margins."""
    return calculate_kpis(spark, data_dir, RETAIL, ["profit_margin"])


def mean_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales divided by the number of order lines with a non-null order ID."""
    return calculate_kpis(spark, data_dir, RETAIL, ["average_order_value"])


def model_driven_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the KPIs defined in the ``kpi_model`` table, isolating failures per definition.

    Invalid definitions are written to ``rejected_definitions`` with the reason in ``problem``.
    """
    output_dir = output_dir or get_job_dir(spark, "model_driven_kpis", data_dir)
    validated_df = validate_definitions(
        read_table(spark, data_dir, "kpi_model"), BUILT_IN_MODELS
    )
    rejected_df = validated_df.filter("problem IS NOT NULL").drop("terms")
    SnapshotTable(spark, f"{output_dir}/rejected_definitions").replace(rejected_df)
    views_by_model = {
        model: resolve_model_source(spark, data_dir, model, needed=())
        for model in BUILT_IN_MODELS
    }
    return evaluate_definitions(validated_df, views_by_model).select(
        "metric", "domain", "value", "outcome"
    )
