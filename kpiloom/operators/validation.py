"""Reconcile KPIs against approved values and block their release on a mismatch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.literals import (
    create_literal_df,
    lookup_literal,
    quote_sql_string,
)
from kpiloom.functions.numbers import is_close, is_finite
from kpiloom.functions.text import format_template
from kpiloom.model import ROWS, KpiModel
from kpiloom.operators.findings import NO_DATA_MESSAGE
from kpiloom.operators.kpis import (
    View,
    with_derived_column,
    merging,
    formula_value_by_name,
    split_computable_formulas,
    aggregate_totals,
)
from kpiloom.operators.requests import resolve_requests, unknown_kpi_error
from kpiloom.storage.folders import checkpoint
from kpiloom.storage.tables import SnapshotTable

# Relative and absolute tolerances, used unless an expected value specifies its own.
DEFAULT_REL_TOL = 1e-6
DEFAULT_ABS_TOL = 1e-9

# Check failure reasons, in order of precedence.
CALCULATION_FAILED_PREFIX = "Calculation failed: "
NO_VALUE_MESSAGE = "No data returned"
MISMATCH_MESSAGE = "Value does not match ground truth"

# Reasons for the release gate to reject a request.
UNCHECKED, WITHHELD = "unchecked", "withheld"


class NotReleasedError(RuntimeError):
    """Raised when the requested KPIs have not passed validation."""


def assert_matches_approved(
    findings_df: DataFrame, approved: Mapping[str, float] | None
) -> None:
    """Raise unless every approved value matches its ungrouped finding. No-op if none are given."""
    if not approved:
        return
    expected_df = create_literal_df(
        findings_df.sparkSession,
        (
            {"metric_names": [name], "expected": float(value)}
            for name, value in approved.items()
        ),
        "struct<metric_names array<string>, expected double>",
    )
    actuals_df = resolve_requests(expected_df, findings_df).select(
        "metric",
        "expected",
        F.col("value").alias("actual"),
        F.nullif("error", F.lit(NO_DATA_MESSAGE)).alias("error"),
    )
    # Safe to collect: there is at most one row per approved value.
    failures = _with_check_results(actuals_df).filter("NOT passed").collect()
    if failures:
        details = "; ".join(
            f"{row.metric}: {row.reason} (expected {row.expected}, got {row.actual})"
            for row in failures
        )
        raise NotReleasedError(f"The check of approved figures failed. {details}")


def released(findings_df: DataFrame, approved: Mapping[str, float] | None) -> DataFrame:
    """Return the findings after they pass ``assert_matches_approved``, without recomputing them."""
    findings_df = checkpoint(findings_df) if approved else findings_df
    assert_matches_approved(findings_df, approved)
    return findings_df


def validate_figures(view: View, model: KpiModel, expected_df: DataFrame) -> DataFrame:
    """Add ``actual``, ``passed`` and ``reason`` to each expected value, scanning the view once.

    ``expected_df`` has ``metric``, ``expected`` and ``figure_year`` (null for all time), and
    optionally ``rel_tol`` and ``abs_tol``. A failed check does not abort the others.
    """
    formulas, formula_errors = split_computable_formulas(view, model.formulas)
    required_formulas = [ROWS, *formulas.values()]
    view_with_year = with_derived_column(
        view, "figure_year", F.year(model.date_column), model.date_column
    )
    # Each year also rolls up into the all-time total (null year); undated rows count only there.
    period_totals_df = (
        aggregate_totals(view_with_year, required_formulas, ["figure_year"])
        .withColumn(
            "_year", F.expr("explode(array_distinct(array(figure_year, NULL)))")
        )
        .groupBy("_year")
        .agg(*merging(required_formulas))
    )
    formula_error = lookup_literal(formula_errors, "string", "metric")
    is_known_metric = F.col("metric").isin(*model.formulas)
    # Safe to broadcast: the period totals have one row per calendar year.
    actuals_df = expected_df.join(
        F.broadcast(period_totals_df), F.expr("figure_year <=> _year"), "left"
    ).select(
        *expected_df.columns,
        formula_value_by_name(formulas, "metric").alias("actual"),
        F.when(is_known_metric, formula_error)
        .otherwise(unknown_kpi_error("metric"))
        .alias("error"),
    )
    return _with_check_results(actuals_df)


class ReleaseGate:
    """Persists validation results per figure set and controls all access to their KPI values.

    Each snapshot has a ``report=released_kpis`` partition with the values of sets that passed
    every check, and a ``report=failed_checks`` partition with the failures of the remaining sets.
    Only the latest validation run applies and every call rereads it, so a failed revalidation
    also blocks access through existing instances.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self._spark, self._path)

    def decide(self, checks_df: DataFrame) -> DataFrame:
        """Publish the results of ``validate_figures``; return all checks with ``released`` added."""
        checks_df = checkpoint(checks_df)
        release_status_df = checks_df.groupBy("figure_set").agg(
            F.expr("bool_and(passed) AS released")
        )
        results_df = checks_df.join(release_status_df, "figure_set")
        published_df = results_df.filter("released OR NOT passed").withColumn(
            "report", F.expr("if(released, 'released_kpis', 'failed_checks')")
        )
        self._table.replace(published_df, partition_by="report")
        return results_df

    def failed_checks(self) -> DataFrame:
        return self._table.read().filter("report = 'failed_checks'").drop("report")

    def refusal(self) -> str | None:
        """Return the current rejection reason, or None if every check in the latest run passed."""
        if not self._table.exists():
            return UNCHECKED
        return None if self.failed_checks().isEmpty() else WITHHELD

    def serve(self, requests_df: DataFrame, findings_df: DataFrame) -> DataFrame:
        """Return ``outcome`` and ``value`` per requested metric, or one rejection per request."""
        if rejection_reason := self.refusal():
            null_columns = "int(NULL) AS position", "string(NULL) AS metric"
            outcome = f"{quote_sql_string(rejection_reason)} AS outcome"
            return requests_df.selectExpr(
                "request_id", *null_columns, outcome, "double(NULL) AS value"
            )
        outcome = (
            F.when(F.col("success"), "served")
            .when(F.col("error") == unknown_kpi_error("metric"), "unknown")
            .otherwise("no data")
        )
        resolved_df = resolve_requests(requests_df, findings_df)
        return resolved_df.select(
            "request_id", "position", "metric", outcome.alias("outcome"), "value"
        )

    def kpis(self, figure_set: str) -> DataFrame:
        """Return the KPI values of a released set. Raise if the set is unchecked or withheld."""
        if self._table.exists():
            checks_df = self._table.read().filter(F.col("figure_set") == figure_set)
            status_row = checks_df.select("released").first()
            if status_row and status_row.released:
                return checks_df.selectExpr(
                    "metric", "figure_year", "actual AS value"
                ).distinct()
            if status_row:
                raise NotReleasedError(
                    f"Set '{figure_set}' is withheld: it has failed checks"
                )
        raise NotReleasedError(f"Set '{figure_set}' has not been checked")


def _with_check_results(actuals_df: DataFrame) -> DataFrame:
    passed = is_close(
        F.col("actual"),
        F.col("expected"),
        _resolve_tolerance(actuals_df, "rel_tol", DEFAULT_REL_TOL),
        _resolve_tolerance(actuals_df, "abs_tol", DEFAULT_ABS_TOL),
    )
    reason = (
        F.when(
            F.isnotnull("error"),
            format_template(CALCULATION_FAILED_PREFIX + "%s", "error"),
        )
        .when(F.isnull("actual"), NO_VALUE_MESSAGE)
        .when(~passed, MISMATCH_MESSAGE)
    )
    return actuals_df.withColumns({"passed": passed, "reason": reason}).drop("error")


def _resolve_tolerance(df: DataFrame, column: str, default: float) -> Column:
    if column not in df.columns:
        return F.lit(default)
    tolerance = F.col(column)
    return F.when((tolerance >= 0) & is_finite(tolerance), tolerance).otherwise(default)
