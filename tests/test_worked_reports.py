"""Test reports and audits on small datasets against hand-calculated results for boundary cases."""

import math
from datetime import date, datetime, timedelta

import pytest

from kpiloom.plans import (
    breakdowns,
    comparisons,
    findings,
    gates,
    periods,
    quality,
    questions,
    trends,
)
from tests.support import assert_rows, incident, write_tables

DAY = date(2024, 3, 1)
ALL_FLAGS_NO = dict.fromkeys(
    ["sla_breach", "dispatch_required", "repeat_fault", "escalation"], "No"
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def lines(*rows: tuple, **columns) -> list[dict]:
    return [
        dict(zip(["order_date", "sales", "profit"], row), **columns) for row in rows
    ]


def test_answers_use_first_matching_rule_and_are_null_when_kpi_has_no_value(run):
    # Synthetic analyst questions.
    inputs = [
        "Profit margin on sales?",
        "GLOSSY",
        "shipping cost",
        "profit  margin",
        None,
    ]
    question_log = [
        {"question_id": n, "domain": "retail", "question": text}
        for n, text in enumerate(inputs)
    ]
    question_log += [
        question_log[1],
        {"question_id": 9, "domain": "Retail", "question": "sales"},
    ]
    sales_rows = lines((None, 40, -5))
    assert_rows(
        run(
            questions.retail_analyst_answers,
            analyst_questions=question_log,
            sales_flat=sales_rows,
        ),
        [
            (0, 2, "profit_margin", -0.125, "-12.50%"),
            (1, 5, "profit", -5.0, "₹-5.00"),
            (2, 3, None, None, None),
            (3, 6, "profit", -5.0, "₹-5.00"),
            (4, None, None, None, None),
        ],
    )


def test_release_gate_passes_only_figure_sets_with_no_failures(run):
    figures = [
        ("ok", "sales", 2024, 101.0, 0.01),
        ("ok", "sales", None, 107.0, -1.0),
        ("ok", "orders", 1999, 0.0, None),
        ("OK", "Sales", None, 107.0, None),
        ("OK", "sales", 1999, 0.0, None),
        ("OK", "sales", 2024, 101.0, math.inf),
        ("OK", "sales", None, math.nan, None),
    ]
    columns = ["figure_set", "metric", "figure_year", "expected", "rel_tol"]
    approved = [
        dict(zip(columns, f), figure_id=n, domain="retail")
        for n, f in enumerate(figures)
    ]
    sales_rows = lines(("01-03-2024", 100, 0), ("1-03-2024", 7, 0))
    assert_rows(
        run(
            gates.retail_release_gate, approved_figures=approved, sales_flat=sales_rows
        ),
        [("ok", 3, 0, 0, 0, True), ("OK", 4, 1, 1, 2, False)],
    )


def test_findings_rank_warnings_then_negative_costs_then_other_kpis(run):
    facts = [incident(1, sla_breach="Yes", dispatch_cost=-4, customers_impacted=3)]
    facts += [incident(2, estimated_total_incident_cost=10)] * 9
    result = run(
        findings.prioritised_findings,
        fact_incident=facts,
        sales_flat=lines((None, 8, -2)),
    )
    assert_rows(
        result.drop("domain"),
        [
            ("Alder", "sla_breach_rate", 0.1, 2, 1),
            ("Alder", "dispatch_cost", -4.0, 3, 2),
            ("Alder", "total_cost", 90.0, 5, 3),
            ("Alder", "cost_per_incident", 9.0, 5, 4),
            ("Alder", "incident_count", 10.0, 6, 5),
            ("Alder", "customers_impacted", 3.0, 7, 6),
            (None, "profit", -2.0, 3, 1),
            (None, "profit_margin", -0.25, 3, 2),
            (None, "sales", 8.0, 4, 3),
            (None, "orders", 1.0, 6, 4),
        ],
    )


def test_backfill_requires_rows_in_both_windows_but_not_on_as_of_date(run):
    flags = [(0, "Yes"), (0, "No"), (0, "No"), (6, "Yes"), (8, "No")]
    facts = [
        incident(1, DAY + timedelta(days), sla_breach=flag) for days, flag in flags
    ]
    assert_rows(
        run(comparisons.comparison_backfill, fact_incident=facts),
        [
            ("Acme", DAY + timedelta(7), 1.0, 1 / 3, 200.0, "Increase"),
            ("Acme", DAY + timedelta(8), 0.5, 1 / 3, 50.0, "Increase"),
        ],
    )


def test_reporting_periods_compare_parsed_dates_and_compute_lag_per_domain(run):
    facts = [incident(1, DAY), incident(2, date(2024, 9, 9), site_id=404)]
    sales_rows = lines(
        ("31-12-2023", 1, 1), ("02-01-2024", 1, 1), ("30-02-2024", 1, 1), country="A"
    )
    sales_rows += lines(("20-01-2024", 1, 1))
    window_bounds = date(2024, 1, 14), date(2024, 1, 7), date(2024, 1, 13)
    assert_rows(
        run(periods.reporting_periods, fact_incident=facts, sales_flat=sales_rows),
        [
            (
                "telecom",
                "Alder",
                DAY,
                DAY,
                0,
                *(date(2024, 2, day) for day in (24, 17, 23)),
            ),
            ("retail", "A", date(2023, 12, 31), date(2024, 1, 2), 18, *window_bounds),
            ("retail", None, date(2024, 1, 20), date(2024, 1, 20), 0, *window_bounds),
        ],
    )


def test_year_over_year_uses_exact_twelve_month_offset_and_signed_denominator(run):
    sales_rows = lines(
        ("31-03-2021", 5, 5), ("01-03-2023", 0, -100), ("31-03-2024", 30, -50)
    )
    assert_rows(
        run(trends.retail_year_over_year, sales_flat=sales_rows).drop(
            "market", "category"
        ),
        [
            (date(2021, 3, 1), 5.0, 5.0, None, None, None, None),
            (date(2023, 3, 1), 0.0, -100.0, None, None, None, None),
            (DAY, 30.0, -50.0, 0.0, -100.0, None, -50.0),
        ],
    )


def test_period_to_date_totals_reset_each_month_quarter_and_year(run):
    sales_rows = lines(
        ("31-12-2023", 0, 1), ("29-02-2024", 10, 1), ("01-03-2024", None, 1)
    )
    sales_rows += lines(("01-04-2024", 15, None)) * 2
    assert_rows(
        run(trends.retail_period_to_date, sales_flat=sales_rows).drop("market"),
        [
            (date(2023, 12, 31), 0.0, 0.0, 0.0, 0.0, None),
            (date(2024, 2, 29), 10.0, 10.0, 10.0, 10.0, 0.1),
            (DAY, None, None, 10.0, 10.0, 0.2),
            (date(2024, 4, 1), 30.0, 30.0, 30.0, 40.0, 0.05),
        ],
    )


def test_rollup_distinguishes_null_locations_from_subtotals_and_counts_distinct_sites(
    run,
):
    sites = [{"site_id": 1, "zone": "N", "city": city} for city in ("Ash", None)]
    result = run(
        breakdowns.geography_kpi_rollup, fact_incident=[incident(1)], dim_site=sites
    )
    assert_rows(
        result.select(
            "depth", "zone", "state_ut", "city", "sites", "incident_count", "total_cost"
        ),
        [
            (0, None, None, None, 1, 2, None),
            (1, "N", None, None, 1, 2, None),
            (2, "N", None, None, 1, 2, None),
            (3, "N", None, None, 1, 1, None),
            (3, "N", None, "Ash", 1, 1, None),
        ],
    )


def test_consistency_checks_use_latest_version_and_exact_sla_target_is_not_a_breach(
    run,
):
    costs = {"estimated_operational_cost": 0.1, "estimated_service_impact_cost": -0.2}
    versions = [
        (1, {"sla_breach": None, "loaded_at": datetime(2020, 1, 1)}),
        (1, {"resolution_minutes": 60, "sla_target_minutes": 60, "dispatch_cost": 0}),
        (
            2,
            {"resolution_minutes": 60.1, "sla_target_minutes": 60, "sla_breach": "yes"},
        ),
        (
            3,
            {
                "dispatch_cost": 0.2,
                **costs,
                "estimated_total_incident_cost": 0.11,
                "site_id": 404,
            },
        ),
    ]
    facts = [
        incident(incident_id, **ALL_FLAGS_NO | columns)
        for incident_id, columns in versions
    ]
    assert_rows(
        run(quality.incident_consistency_checks, fact_incident=facts + facts),
        [
            (2, "breach_mismatch", 1),
            (2, "unclear_flag", 1),
            (3, "total_mismatch", 404),
            (3, "cost_without_dispatch", 404),
            (3, "negative_value", 404),
        ],
    )


def test_normalisation_ignores_case_and_surrounding_spaces_but_preserves_tabs_and_accents(
    run,
):
    entries = [
        ("Él", "Yes"),
        (" él ", " YES"),
        ("el", "Y"),
        ("él\t", "yes\t"),
        (None, "yes"),
    ]
    facts = [incident(1, severity=label, sla_breach=flag) for label, flag in entries]
    result = run(quality.case_insensitive_breach_rates, fact_incident=facts)
    assert_rows(
        result.filter("dimension = 'severity'").drop("dimension"),
        [
            ("él", 2, " él ", 2, 1.0, 0.5),
            ("el", 1, "el", 1, 0.0, 0.0),
            ("él\t", 1, "él\t", 1, 0.0, 0.0),
            (None, 0, None, 1, 1.0, 0.0),
        ],
    )
