"""Tests for KPIs, comparisons, rankings, findings and validation on small, hand-checked data."""

import math
from dataclasses import replace
from datetime import date, datetime

import pytest

from kpiloom.model import RETAIL, ROWS, TELECOM, Ranking, aggregate
from kpiloom.operators.findings import build_findings
from kpiloom.operators.kpis import compute_kpis_wide, compute_kpis_long
from kpiloom.operators.periods import compare_periods
from kpiloom.operators.questions import match_routing_rule
from kpiloom.operators.rankings import diagnostics, top_contributors
from kpiloom.operators.reports import comparison_text
from kpiloom.operators.validation import (
    NotReleasedError,
    validate_figures,
    assert_matches_approved,
)
from tests.support import assert_rows, create_df


@pytest.fixture(scope="module")
def three_incidents(spark):
    """Return an incident view missing most of the columns declared by the telecom model."""
    schema = """Incident_ID bigint, Resolution_Minutes double, Estimated_Total_Incident_Cost double,
        SLA_Breach_Flag int"""
    return create_df(
        spark, schema, [(1, 120, 1000, 0), (2, 240, 2000, 1), (3, 360, 3000, 1)]
    )


def test_missing_or_non_numeric_column_fails_only_dependent_kpi(three_incidents):
    view = three_incidents.selectExpr("*", "'many' AS customers_impacted")
    assert_rows(
        build_findings(view, TELECOM).select(
            "metric", "value", "display", "status", "error"
        ),
        [
            ("incident_count", 3.0, "3", "Descriptive", None),
            ("sla_breach_rate", 2 / 3, "66.67%", "Critical", None),
            ("avg_resolution_time", 240.0, "240.00 minutes", "Descriptive", None),
            ("total_cost", 6000.0, "₹6,000.00", "Descriptive", None),
            ("dispatch_cost", None, None, None, "Column 'dispatch_cost' is missing."),
            (
                "customers_impacted",
                None,
                None,
                None,
                "Column 'customers_impacted' is not numeric.",
            ),
            ("cost_per_incident", 2000.0, "₹2,000.00", "Descriptive", None),
        ],
    )


def test_returns_one_finding_per_kpi_when_none_can_be_computed(three_incidents):
    findings = build_findings(three_incidents, RETAIL.only("sales", "profit"))
    assert_rows(
        findings.select("metric", "success"), [("sales", False), ("profit", False)]
    )


def test_approved_figures_must_match_within_tolerance(three_incidents):
    findings = build_findings(three_incidents, TELECOM)
    assert_matches_approved(findings, None)
    assert_matches_approved(
        findings, {"incident_count": 3, "sla_breach_rate": 0.6666667}
    )
    for expected in (3.00001, math.nan, math.inf):
        with pytest.raises(NotReleasedError, match="does not match"):
            assert_matches_approved(findings, {"incident_count": expected})


def test_validation_error_reports_each_failure_reason(three_incidents):
    view = three_incidents.selectExpr("*", "double(NULL) AS dispatch_cost")
    approved = {
        "total_cost": 6000.01,
        "dispatch_cost": 0,
        "customers_impacted": 0,
        "uptime": 1,
    }
    with pytest.raises(NotReleasedError) as exc_info:
        assert_matches_approved(build_findings(view, TELECOM), approved)
    for reason in [
        "total_cost: Value does not match ground truth",
        "dispatch_cost: No data returned",
        "customers_impacted: Calculation failed: Column 'customers_impacted' is missing.",
        "uptime: Calculation failed: Unknown KPI: 'uptime'",
    ]:
        assert reason in str(exc_info.value)


def test_null_dates_count_toward_all_time_but_not_yearly_figures(spark):
    order_lines_df = create_df(spark, "order_date date", [(date(2024, 1, 1),), (None,)])
    figures_df = create_df(
        spark,
        "metric string, figure_year int, expected double",
        [("orders", None, 2.0), ("orders", 2024, 2.0), ("orders", 2030, 0.0)],
    )
    assert_rows(
        validate_figures(order_lines_df, RETAIL, figures_df).select(
            "figure_year", "actual", "passed"
        ),
        [(None, 2.0, True), (2024, 1.0, False), (2030, 0.0, True)],
    )


def test_grain_count_is_not_distinct_and_division_by_zero_returns_null(spark):
    order_lines_df = create_df(
        spark,
        "shop string, order_id string, sales decimal(12,2), profit decimal(12,2)",
        [
            ("a", "1", 10, 3),
            ("a", "1", 20, None),
            ("a", None, 30, 3),
            (None, None, 0, 1),
        ],
    )
    formulas = RETAIL.only("orders", "average_order_value", "profit_margin").formulas
    assert_rows(
        compute_kpis_wide(order_lines_df, formulas, ["shop"]),
        [("a", 3, 30.0, 0.1), (None, 1, None, None)],
    )


def test_column_and_kpi_names_are_safe_from_sql_injection(spark):
    column = "a`) FROM x; --"
    kpi_name = "it's 100% \\"
    df = spark.range(4).toDF(column)
    assert_rows(
        compute_kpis_long(df, {kpi_name: aggregate("AVG", column)}),
        [(1, kpi_name, 1.5)],
    )


def test_comparison_windows_are_inclusive_and_cover_whole_days(spark):
    timestamps = [datetime(2024, 1, day, 23, 59) for day in (1, 2, 8, 9, 9, 15)]
    view = create_df(
        spark, "at timestamp_ntz", [(timestamp,) for timestamp in [*timestamps, None]]
    )
    assert_rows(
        compare_periods(view, {"n": ROWS}, "at"), [(7, "n", 3.0, 2.0, 50.0, "Increase")]
    )
    assert_rows(
        compare_periods(view, {"n": ROWS}, "at", [1, 30], as_of=date(2024, 1, 2)),
        [(1, "n", 1.0, 1.0, 0.0, "Stable")],
    )


def test_comparison_uses_per_kpi_window_and_format(spark):
    order_lines = [(date(2024, 1, day), 10.0 * day) for day in (1, 2, 3, 4, 4)]
    view = create_df(
        spark, "order_date date, sales double", [*order_lines, (None, 1000.0)]
    )
    kpis = (
        replace(RETAIL.kpi("sales"), comparison_days=2),
        replace(RETAIL.kpi("orders"), comparison_days=1),
        RETAIL.kpi("profit"),
    )
    findings = build_findings(view, replace(RETAIL, kpis=kpis))
    template = "Window: Last {} Days\nPrevious: {}\nCurrent: {}\nDirection: Increase\nChange: {}"
    assert_rows(
        findings.select("value", comparison_text(findings.comparison)),
        [
            (1140.0, template.format(2, "₹30.00", "₹110.00", "266.67%")),
            (6.0, template.format(1, "1", "2", "100.0%")),
            (None, "None"),
        ],
    )


@pytest.mark.parametrize(
    ("descending", "order"),
    [
        (True, ["Z", "a", None, "low", "empty"]),
        (False, ["low", "Z", "a", None, "empty"]),
    ],
)
def test_ranking_breaks_ties_by_code_point_and_sorts_nulls_last(
    spark, descending, order
):
    values = {"a": 5, None: 5, "Z": 5, "low": -1, "empty": None}
    df = create_df(spark, "name string, x int", values.items())
    ranking = Ranking("all", "name", aggregate("SUM", "x"), "0", descending, limit=9)
    expected = list(enumerate(order, start=1))
    assert_rows(top_contributors(df, ranking).select("rank", "name"), expected)
    diagnostics_df = diagnostics(df, [ranking, replace(ranking, name="first", limit=1)])
    assert_rows(diagnostics_df.select("rank", "member"), [*expected, expected[0]])


@pytest.mark.parametrize(
    ("model", "rules"),
    [
        (
            RETAIL,
            {
                "How is business performance?": 1,
                "Profit margin on sales?": 2,
                "Show the shipping cost": 3,
                "Compare profit and sales": 4,
                "Where do we lose money?": 5,
                "Total PROFIT please": 6,
                "How many orders?": None,
            },
        ),
        (
            TELECOM,
            {
                "Give me a summary": 1,
                "How many incidents breached SLA?": 2,
                "What is our goal?": 3,
                "Mean resolution time?": 4,
                "Total cost of dispatch?": 5,
                "What was the impact on customers?": 6,
                "Show cost per incident": 7,
                "Show cost to serve": 8,
                "Summarize the customers": None,
            },
        ),
    ],
)
def test_routing_returns_first_matching_rule(spark, model, rules):
    # The questions above are synthetic test data.
    questions_df = create_df(
        spark, "question string", [(question,) for question in rules]
    )
    assert_rows(
        questions_df.select("question", match_routing_rule(model)), rules.items()
    )
