"""Render findings as scorecards and fact sheets. A report contains one finding per KPI."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.numbers import display
from kpiloom.functions.status import CRITICAL, WARNING
from kpiloom.functions.text import collect_in_order, format_template, fill_null_text
from kpiloom.model import KpiModel
from kpiloom.operators.periods import window_label
from kpiloom.operators.rankings import format_contributors

# Templates for the published documents.
SCORECARD_HEADER = (
    "## Executive KPI Scorecard\n\n| KPI | Value | Status |\n|---|---:|---|"
)
SCORECARD_ROW_TEMPLATE = "| %s | %s | %s |"
FACT_BLOCK_TEMPLATE = (
    "Metric: %s\nValue: %s\nStatus: %s\nBusiness Meaning: %s\nInterpretation: %s\n"
    "Headline: %s\nDiagnostics: %s"
)
COMPARISON_BLOCK_TEMPLATE = (
    "Window: %s\nPrevious: %s\nCurrent: %s\nDirection: %s\nChange: %s%%"
)
WITHHELD_NOTICE_TEMPLATE = (
    "Report withheld: only %s of %s KPIs are available, too few to rely on."
)


def format_scorecard_row() -> Column:
    """Format a finding as a Markdown scorecard row, or null if the finding failed."""
    return F.when(
        F.col("success"),
        format_template(SCORECARD_ROW_TEMPLATE, "label", "display", "status"),
    )


def format_scorecard(lines: Column | None = None) -> Column:
    """Format an array of lines as a scorecard, aggregating a group's findings by default."""
    lines = (
        collect_in_order(format_scorecard_row(), "position") if lines is None else lines
    )
    return F.concat_ws("\n", F.lit(SCORECARD_HEADER), lines)


def build_scorecards(findings: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Build a Markdown ``scorecard`` for each group."""
    return findings.groupBy(*group_by).agg(format_scorecard().alias("scorecard"))


def comparison_text(comparison: Column) -> Column:
    """Format a period-over-period comparison as five lines, or 'None' if ``change_pct`` is null.

    ``comparison`` is a struct of ``window_days``, a display ``pattern`` and ``COMPARISON_COLUMNS``.
    """
    block = format_template(
        COMPARISON_BLOCK_TEMPLATE,
        window_label(comparison.window_days),
        display(comparison.previous_value, comparison.pattern),
        display(comparison.current_value, comparison.pattern),
        comparison.direction,
        display(comparison.change_pct, "0.0#"),
    )
    return fill_null_text(F.when(comparison.change_pct.isNotNull(), block))


def format_fact_block(with_comparison: bool = True) -> Column:
    """Format a finding's verified facts as labelled lines, or its error if it failed."""
    contributor_lists = F.transform(
        "diagnostics", lambda d: fill_null_text(format_contributors(d.contributors))
    )
    diagnostics_text = F.nullif(F.array_join(contributor_lists, "; "), F.lit(""))
    fields = [
        "metric",
        "display",
        "status",
        "business_meaning",
        "interpretation",
        "headline",
    ]
    block = format_template(FACT_BLOCK_TEMPLATE, *fields, diagnostics_text)
    if with_comparison:
        block = format_template(
            "%s\nComparison:\n%s", block, comparison_text(F.col("comparison"))
        )
    return F.when(F.col("success"), block).otherwise(
        format_template("Unavailable: %s", "error")
    )


def format_period() -> Column:
    """Aggregate a group's findings into a reporting period formatted as 'start to end'."""
    return format_template(
        "%s to %s", F.expr("string(min(start_date))"), F.expr("string(max(end_date))")
    )


def format_report_header(model: KpiModel) -> Column:
    """Aggregate a group's findings into a header with the model name, version and period."""
    title = F.lit(f"Project: {model.name}\nVersion: {model.version}")
    return format_template("%s\nReporting Period: %s", title, format_period())


def format_fact_sheet(model: KpiModel, with_comparison: bool = True) -> Column:
    """Aggregate a group's findings into a fact sheet: the header followed by each fact block."""
    blocks = collect_in_order(format_fact_block(with_comparison), "position")
    return F.concat_ws("\n\n", format_report_header(model), blocks)


def has_sufficient_coverage(requested_count: Column, available_count: Column) -> Column:
    """Check that at least one KPI was requested and at least half of them are available."""
    return (requested_count > 0) & (available_count * 2 >= requested_count)


def report_or_notice(report: Column, notice: Column) -> Column:
    """Aggregate a group's findings to ``report`` if enough succeeded, otherwise to ``notice``."""
    return F.when(
        has_sufficient_coverage(F.count("*"), F.count_if("success")), report
    ).otherwise(notice)


def format_withheld_notice() -> Column:
    """Aggregate a group's findings into a notice explaining why the report was withheld."""
    return F.format_string(
        WITHHELD_NOTICE_TEMPLATE, F.count_if("success"), F.count("*")
    )


def build_brief_documents(findings: DataFrame, model: KpiModel) -> DataFrame:
    """Return ``document`` and ``text`` rows: the scorecard and fact sheet, or a withheld notice."""
    report = F.create_map(
        F.lit("scorecard"),
        format_scorecard(),
        F.lit("fact_sheet"),
        format_fact_sheet(model),
    )
    notice = F.create_map(F.lit("withheld"), format_withheld_notice())
    documents_df = findings.agg(report_or_notice(report, notice).alias("documents"))
    return documents_df.selectExpr("explode(documents) AS (document, text)")


def tier() -> Column:
    """Return a finding's priority tier, where 1 is the most urgent.

    The order is critical, warning, negative value, has diagnostics, then by theme.
    """
    status, theme = F.col("status"), F.col("theme")
    return (
        F.when(status == CRITICAL, 1)
        .when(status == WARNING, 2)
        .when(F.expr("value < 0"), 3)
        .when(F.expr("size(diagnostics) > 0"), 4)
        .when(theme == "financial", 5)
        .when(theme == "operational", 6)
        .otherwise(7)
    )


def prioritise_findings(findings: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the successful findings with their ``tier`` and 1-based ``priority`` in each group."""
    priority_window = Window.partitionBy(*group_by).orderBy("tier", "position")
    tiered_df = findings.filter("success").withColumn("tier", tier())
    return tiered_df.withColumn("priority", F.row_number().over(priority_window))
