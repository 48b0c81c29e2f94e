"""Jobs that serve batches of KPI requests. KPIs are computed once and requests are never shuffled.

When ``approved`` figures are provided, no requests are served unless all of them pass validation.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model import RETAIL, TELECOM, KpiModel, load_model
from kpiloom.operators.requests import resolve_requests, with_coverage, with_scorecard
from kpiloom.operators.validation import ReleaseGate, released
from kpiloom.plans.domains import overall_findings, build_base_findings
from kpiloom.plans.gates import validate_domain_figures
from kpiloom.sources.tables import read_table
from kpiloom.storage.folders import checkpoint, create_unique_job_dir

logger = logging.getLogger(__name__)

ApprovedFigures = Mapping[str, float] | None


def metric_request_results(
    spark: SparkSession, data_dir: str, approved: ApprovedFigures = None
) -> DataFrame:
    """Resolve each requested telecom metric to its value, display text and status, or an error."""
    findings = released(build_base_findings(spark, data_dir, TELECOM), approved)
    return resolve_requests(
        _read_metric_requests(spark, data_dir, TELECOM), findings
    ).select(
        "request_id",
        "position",
        "metric",
        "success",
        "error",
        "value",
        "display",
        "status",
    )


def report_coverage(
    spark: SparkSession, data_dir: str, approved: ApprovedFigures = None
) -> DataFrame:
    """Count the available metrics in each request and flag whether coverage is sufficient."""
    findings = released(overall_findings(spark, data_dir), approved)
    requests = read_table(spark, data_dir, "metric_requests")
    return with_coverage(requests, findings).drop("domain", "metric_names")


def request_scorecards(
    spark: SparkSession, data_dir: str, approved: ApprovedFigures = None
) -> DataFrame:
    """Build a Markdown scorecard for each retail request, with KPIs in the requested order."""
    findings = released(build_base_findings(spark, data_dir, RETAIL), approved)
    requests = _read_metric_requests(spark, data_dir, RETAIL)
    return with_scorecard(requests, findings).select("request_id", "scorecard")


def gated_kpi_requests(
    spark: SparkSession,
    data_dir: str,
    figure_sets: Sequence[str] = ("planning bands", "board pack"),
    model: str | Path | KpiModel = "telecom",
    output_dir: str | None = None,
) -> DataFrame:
    """Serve all requests through a release gate, then again after validating each figure set.

    Returns the results of every numbered ``attempt``; see ``ReleaseGate.serve``. Failed checks are
    logged and persisted with the gate state in ``output_dir``. The first attempt uses the gate's
    existing state; if ``output_dir`` is omitted, the gate starts unvalidated.
    """
    model = load_model(model)
    gate = ReleaseGate(
        spark, output_dir or create_unique_job_dir(spark, "request_gate")
    )
    requests = _read_metric_requests(spark, data_dir, model)
    findings = checkpoint(build_base_findings(spark, data_dir, model))
    check_results = checkpoint(validate_domain_figures(spark, data_dir, model))
    attempts = [gate.serve(requests, findings)]
    for figure_set in figure_sets:
        gate.decide(check_results.filter(F.col("figure_set") == figure_set))
        for row in gate.failed_checks().toLocalIterator():
            logger.warning(
                "Figure %s of '%s' failed: %s", row.figure_id, figure_set, row.reason
            )
        attempts.append(gate.serve(requests, findings))
    numbered_attempts = (
        df.selectExpr(f"{n} AS attempt", "*") for n, df in enumerate(attempts, start=1)
    )
    return reduce(DataFrame.unionByName, numbered_attempts)


def _read_metric_requests(
    spark: SparkSession, data_dir: str, model: KpiModel
) -> DataFrame:
    return read_table(spark, data_dir, "metric_requests").filter(
        F.col("domain") == model.domain
    )
