"""Release gates that validate KPIs against the ``approved_figures`` table before publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model import BREACH_RATE, RETAIL, TELECOM, KpiModel
from kpiloom.operators.validation import (
    CALCULATION_FAILED_PREFIX,
    MISMATCH_MESSAGE,
    NO_VALUE_MESSAGE,
    ReleaseGate,
    validate_figures,
)
from kpiloom.plans.domains import union_across_domains
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import read_incident_view, resolve_model_source
from kpiloom.storage.folders import get_job_dir

CHECK_COLUMNS = ("figure_id", "figure_set", "metric", "actual", "passed", "reason")


def validate_domain_figures(
    spark: SparkSession, data_dir: str, model: KpiModel
) -> DataFrame:
    """Validate all approved figures for a model's domain in a single scan of its view."""
    source_df = resolve_model_source(spark, data_dir, model, needed=())
    return validate_figures(source_df, model, _figures(spark, data_dir, model))


def kpi_checks(
    spark: SparkSession, data_dir: str, metric: str = BREACH_RATE.name
) -> DataFrame:
    """Recompute only the given telecom KPI and validate it against each of its approved figures."""
    figures_df = _figures(spark, data_dir, TELECOM).filter(F.col("metric") == metric)
    incidents_df = read_incident_view(spark, data_dir, needed=())
    return validate_figures(incidents_df, TELECOM.only(metric), figures_df).select(
        *CHECK_COLUMNS
    )


def figure_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both domains' approved figures, returning actual values and any failure reasons."""
    checks_df = union_across_domains(
        lambda model: validate_domain_figures(spark, data_dir, model).drop("domain")
    )
    return checks_df.select("domain", *CHECK_COLUMNS)


def release_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which figure sets in each domain would be released, without publishing anything."""
    return (
        figure_checks(spark, data_dir)
        .groupBy("domain", "figure_set")
        .agg(
            F.expr("count_if(NOT passed) AS failures"),
            F.expr("bool_and(passed) AS released"),
        )
    )


def startup_validation_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all telecom figures and release the KPIs of each figure set that passes every check.

    ``ReleaseGate(spark, output_dir)`` then serves the released sets and rejects all others.
    """
    return _run_gate(spark, data_dir, TELECOM, output_dir).select(
        *CHECK_COLUMNS, "released"
    )


def retail_release_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the retail gate and return each figure set's release status and failure counts by type."""
    reason = F.col("reason")
    return (
        _run_gate(spark, data_dir, RETAIL, output_dir)
        .groupBy("figure_set")
        .agg(
            F.expr("count(*) AS checks"),
            F.count_if(reason.startswith(CALCULATION_FAILED_PREFIX)).alias(
                "unknown_metric"
            ),
            F.count_if(reason == NO_VALUE_MESSAGE).alias("no_data"),
            F.count_if(reason == MISMATCH_MESSAGE).alias("mismatched"),
            F.expr("bool_and(released) AS released"),
        )
    )


def _figures(spark: SparkSession, data_dir: str, model: KpiModel) -> DataFrame:
    return read_table(spark, data_dir, "approved_figures").filter(
        F.col("domain") == model.domain
    )


def _run_gate(
    spark: SparkSession, data_dir: str, model: KpiModel, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or get_job_dir(spark, f"{model.domain}_gate", data_dir)
    return ReleaseGate(spark, output_dir).decide(
        validate_domain_figures(spark, data_dir, model)
    )
