"""Jobs that render findings as executive briefs, scorecards and fact sheets."""

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.literals import create_literal_df
from kpiloom.model import BREACH_RATE, RETAIL, TELECOM, KpiModel, load_model
from kpiloom.operators.findings import build_findings, get_ranking_contributors
from kpiloom.operators.narration import narrate_reports
from kpiloom.operators.rankings import format_members
from kpiloom.operators.reports import (
    build_brief_documents,
    format_fact_block,
    format_fact_sheet,
    build_scorecards,
)
from kpiloom.operators.requests import resolve_requests
from kpiloom.operators.validation import assert_matches_approved
from kpiloom.plans.domains import union_across_domains, overall_findings
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import resolve_model_source
from kpiloom.storage.documents import build_document_name, publish_documents
from kpiloom.storage.folders import checkpoint, get_job_dir


def build_verified_findings(
    spark: SparkSession,
    data_dir: str,
    model: KpiModel,
    approved: Mapping[str, float] | None = None,
    sentences: DataFrame | None = None,
) -> DataFrame:
    """Compute and checkpoint a model's findings. Raise if any differs from its ``approved`` value."""
    view = resolve_model_source(spark, data_dir, model, model.ranked_dimensions)
    findings_df = checkpoint(build_findings(view, model, sentences=sentences))
    assert_matches_approved(findings_df, approved)
    return findings_df


def run_brief(
    spark: SparkSession,
    data_dir: str,
    model: str | Path | KpiModel,
    approved: Mapping[str, float] | None = None,
    output_dir: str | None = None,
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Build and publish a model's brief, and return its findings.

    An invalid model or a mismatch with ``approved`` raises before anything is published. The
    scorecard and fact sheet are written to ``output_dir``; if fewer than half of the KPIs are
    available, a notice is written instead. ``metrics`` selects and orders the KPIs to report on.
    """
    model = load_model(model)
    findings_df = build_verified_findings(spark, data_dir, model, approved)
    if metrics:
        request_row = {"metric_names": list(metrics)}
        request_df = create_literal_df(
            spark, [request_row], "struct<metric_names array<string>>"
        )
        findings_df = resolve_requests(request_df, findings_df)
    output_dir = output_dir or get_job_dir(spark, f"{model.domain}_brief", data_dir)
    publish_documents(
        build_brief_documents(findings_df, model), F.col("document"), "text", output_dir
    )
    return findings_df


def telecom_executive_brief(
    spark: SparkSession,
    data_dir: str,
    approved: Mapping[str, float] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the telecom brief; return its seven KPIs, with the breach rate's supporting facts."""
    return run_brief(spark, data_dir, "telecom", approved, output_dir).select(
        "position",
        "metric",
        "value",
        "status",
        "start_date",
        "end_date",
        "comparison.change_pct",
        "comparison.direction",
        *(
            format_members(get_ranking_contributors(name)).alias(name)
            for name in BREACH_RATE.rankings
        ),
    )


def retail_executive_brief(
    spark: SparkSession,
    data_dir: str,
    approved: Mapping[str, float] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the retail brief; return its eight KPIs, with the loss headline on the sales KPI."""
    return run_brief(spark, data_dir, "retail", approved, output_dir).select(
        "position",
        "metric",
        "value",
        "display",
        "status",
        "start_date",
        "end_date",
        "headline",
    )


def narrate_executive_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Markdown ``report`` per domain: its scorecard, then a narrative of verified facts."""
    descriptions_df = read_table(spark, data_dir, "kpi_model")
    return union_across_domains(
        lambda model: narrate_reports(
            build_verified_findings(spark, data_dir, model, sentences=descriptions_df),
            model,
        )
    )


def domain_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overall Markdown scorecard for each domain."""
    return build_scorecards(overall_findings(spark, data_dir), ["domain"])


def telecom_fact_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verified fact block and reporting period for each telecom KPI."""
    descriptions_df = read_table(spark, data_dir, "kpi_model")
    view = resolve_model_source(spark, data_dir, TELECOM, TELECOM.ranked_dimensions)
    findings_df = build_findings(view, TELECOM, sentences=descriptions_df)
    facts = format_fact_block().alias("facts")
    return findings_df.select("position", "metric", "start_date", "end_date", facts)


def state_scorecards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one Markdown scorecard file per state and return the scorecards."""
    group_by = ["state_ut"]
    view = resolve_model_source(spark, data_dir, TELECOM, group_by)
    findings_df = build_findings(view, TELECOM, group_by, evidence=False)
    scorecards_df = checkpoint(build_scorecards(findings_df, group_by))
    output_dir = output_dir or get_job_dir(spark, "state_scorecards", data_dir)
    publish_documents(
        scorecards_df, build_document_name("state_ut"), "scorecard", output_dir
    )
    return scorecards_df


def retail_fact_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fact sheet per customer segment for KPIs with rankings; return the fact blocks."""
    model = RETAIL.only(*(kpi.name for kpi in RETAIL.kpis if kpi.rankings))
    descriptions_df = read_table(spark, data_dir, "kpi_model")
    view = resolve_model_source(spark, data_dir, model)
    findings_df = checkpoint(build_findings(view, model, ["segment"], descriptions_df))
    fact_sheets_df = findings_df.groupBy("segment").agg(
        format_fact_sheet(model).alias("sheet")
    )
    output_dir = output_dir or get_job_dir(spark, "retail_fact_sheets", data_dir)
    publish_documents(
        fact_sheets_df, build_document_name("segment"), "sheet", output_dir
    )
    return findings_df.select("segment", "metric", format_fact_block().alias("facts"))
