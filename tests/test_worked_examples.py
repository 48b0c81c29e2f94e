"""Test jobs on small datasets against hand-calculated results for boundary cases."""

import math
from datetime import date, datetime, timedelta

import pytest

from kpiloom.plans import breakdowns, questions, resolution, trading, trends
from kpiloom.plans.breaches import breach_change_attribution, breach_hotspots
from kpiloom.plans.costs import site_cost_pareto
from kpiloom.plans.quality import kpi_restatements, repeat_fault_audit
from kpiloom.plans.rankings import vendor_rank_movement
from tests.support import assert_rows, incident, write_tables

MONDAY = date(2024, 1, 1)
VENDORS = [
    {"vendortech_id": n, "vendor": name}
    for n, name in enumerate(["a", "B", None], start=1)
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def cases(total: int, breaches: int, day: date = MONDAY, **columns) -> list[dict]:
    flags = ["Yes"] * breaches + ["No"] * (total - breaches)
    return [incident(1, day, sla_breach=flag, **columns) for flag in flags]


def test_version_loaded_at_midnight_cutoff_restates_month(run):
    january = date(2024, 1, 20)
    february = date(2024, 2, 1)
    midnight = datetime(2024, 2, 1)
    facts = [
        incident(
            1, january, sla_breach="Yes", loaded_at=midnight - timedelta(microseconds=1)
        ),
        incident(1, february, sla_breach="Yes", loaded_at=datetime(2024, 3, 1)),
        incident(2, january, loaded_at=midnight),
        incident(3, january, loaded_at=midnight),
    ]
    assert_rows(
        run(kpi_restatements, fact_incident=facts),
        [
            (MONDAY, "North", 1, 2, 1.0, 0.0, "Critical", "Good"),
            (february, "North", 0, 1, None, 1.0, None, "Critical"),
        ],
    )


def test_critical_streak_ends_at_ten_percent_breach_rate_or_missing_week(run):
    weeks = [MONDAY + timedelta(weeks=offset) for offset in range(6)]
    facts = (
        cases(9, 1, weeks[1] - timedelta(1))
        + cases(2, 2, weeks[1])
        + cases(10, 1, weeks[2])
    )
    facts += cases(1, 1, weeks[3]) + cases(3, 1, weeks[5])
    assert_rows(
        run(trends.critical_streaks, fact_incident=facts).drop("state_ut", "city"),
        [
            (weeks[0], weeks[1], 2, 11, 3, False),
            (weeks[3], weeks[3], 1, 1, 1, False),
            (weeks[5], weeks[5], 1, 3, 1, True),
        ],
    )


def test_mix_and_rate_attribution_includes_vendors_in_only_one_window(run):
    def days_ago(days):
        return MONDAY - timedelta(days)

    facts = (
        cases(9, 9, days_ago(14))
        + cases(2, 0, days_ago(13))
        + cases(2, 1, days_ago(7), vendortech_id=2)
    )
    facts += cases(3, 3, days_ago(6)) + cases(1, 0, days_ago(0), vendortech_id=3)
    result = run(
        breach_change_attribution, fact_incident=facts, dim_vendortechnology=VENDORS
    )
    assert_rows(
        result.filter("dimension = 'vendor'").drop("dimension"),
        [
            ("a", 0.5, 0.75, 0.0, 1.0, 0.125, 0.625),
            ("B", 0.5, 0.0, 0.5, None, -0.25, 0.0),
            (None, 0.0, 0.25, None, 0.0, 0.0, 0.0),
        ],
    )


def test_hotspot_requires_thirty_rows_and_breach_rate_above_both_marginal_rates(run):
    facts = cases(30, 6, severity="S1") + cases(
        30, 0, severity="S1", fault_category="x"
    )
    facts += cases(31, 0, severity="S2") + cases(
        29, 18, severity="S2", fault_category="x"
    )
    expected = [("severity", "S1", "fault_category", None, 30, 0.2, 0.1, 6 / 61, 1.0)]
    assert_rows(run(breach_hotspots, fact_incident=facts), expected)


def test_rank_ties_break_by_code_point_and_movement_is_null_after_missing_month(run):
    february = date(2024, 2, 1)
    april = date(2024, 4, 1)
    facts = [row for vendor in (1, 2, 3) for row in cases(1, 0, vendortech_id=vendor)]
    facts += cases(2, 1, date(2024, 2, 29), vendortech_id=3)
    facts += cases(1, 0, february, vendortech_id=2) + cases(
        1, 1, april, vendortech_id=2
    )
    result = run(
        vendor_rank_movement, fact_incident=facts, dim_vendortechnology=VENDORS
    )
    assert_rows(
        result.drop("state_ut"),
        [
            (MONDAY, "B", 0.0, 1, None, None),
            (MONDAY, "a", 0.0, 2, None, None),
            (MONDAY, None, 0.0, 3, None, None),
            (february, None, 0.5, 1, 3, 2),
            (february, "B", 0.0, 2, 1, -1),
            (april, "B", 1.0, 1, None, None),
        ],
    )


def test_no_workload_anomaly_at_exactly_three_stddevs_or_with_zero_variance_baseline(
    run,
):
    # These 28 daily counts have a mean of 5 and a standard deviation of exactly 2.
    baseline = [9] * 3 + [3] * 12 + [6] * 12 + [5]
    counts_by_site = {
        1: [*baseline, 11],
        2: [*baseline, 12],
        3: [1] * 28 + [50],
        4: [0] * 27 + [7, 0],
    }
    facts = [
        row
        for site, counts in counts_by_site.items()
        for offset, count in enumerate(counts)
        for row in cases(count, 0, MONDAY + timedelta(offset), site_id=site)
    ]
    sites = [{"site_id": site, "state_ut": f"S{site}"} for site in counts_by_site]
    assert_rows(
        run(trends.workload_baseline, fact_incident=facts, dim_site=sites),
        [
            ("S1", date(2024, 1, 29), 11, 5.0, 2.0, False),
            ("S2", date(2024, 1, 29), 12, 5.0, 2.0, True),
            ("S3", date(2024, 1, 29), 50, 1.0, 0.0, False),
            ("S4", date(2024, 1, 29), 0, 0.25, math.sqrt(1.75), False),
        ],
    )


def test_session_ends_only_on_unpadded_exit_command_and_ids_break_timestamp_ties(run):
    # Synthetic analyst input.
    inputs = ["Sales?", "exit ", "\u00a0", None, "QUIT", "exit", ""]
    rows = [
        {
            "question_id": n,
            "session_id": 1,
            "asked_at": datetime(2024, 1, 1),
            "question": text,
        }
        for n, text in enumerate(inputs)
    ]
    other_session_row = {**rows[0], "question_id": 9, "session_id": 2}
    result = run(
        questions.analyst_session_outcomes,
        analyst_questions=[other_session_row, *rows[::-1] * 2],
    )
    assert_rows(result, [(1, 2, 2, 2, True), (2, 1, 0, 0, False)])


def test_cube_counts_multi_market_order_once_and_distinguishes_null_market_from_total(
    run,
):
    sales_rows = [
        {"order_id": "o", "market": "N", "sales": 30, "profit": 6},
        {"order_id": "o", "sales": 10, "profit": -2},
        {"sales": -10},
    ]
    cube = run(breakdowns.retail_kpi_cube, sales_flat=sales_rows)
    assert cube.count() == 8 * 2 + 8
    columns = "grouped_by market sales profit_margin average_order_value orders distinct_orders"
    assert_rows(
        cube.filter("grouped_by IN ('total', 'market')").select(columns.split()),
        [
            ("total", None, 30.0, 4 / 30, 15.0, 3, 1),
            ("market", "N", 30.0, 0.2, 30.0, 1, 1),
            ("market", None, 0.0, None, 0.0, 2, 1),
        ],
    )


def test_pareto_top_group_ends_at_exactly_eighty_percent_cumulative_cost(run):
    costs = [(4, 50), (4, 10), (2, 20), (1, 20), (3, 5), (3, -5), (5, None)]
    facts = [
        incident(1, site_id=site, estimated_total_incident_cost=cost)
        for site, cost in costs
    ]
    result = run(
        site_cost_pareto,
        fact_incident=facts,
        dim_site=[{"site_id": n} for n in range(6)],
    )
    expected = [
        (4, 1, 60.0, 0.6, True),
        (1, 2, 20.0, 0.8, True),
        (2, 3, 20.0, 1.0, False),
    ]
    assert_rows(result, expected)


def test_margin_fit_requires_discount_variance_and_break_even_requires_negative_slope(
    run,
):
    points_by_sub_category = {
        "falling": [(0, 30), (0.1, 10), (0.2, 20)],
        "level": [(0.1, 30), (0.3, 30)],
        "one discount": [(0.1, 10), (0.1, 20), (None, 5)],
    }
    sales_rows = [
        {
            "sub_category": sub_category,
            "discount": discount,
            "profit": profit,
            "sales": sales,
        }
        for sub_category, points in points_by_sub_category.items()
        for discount, profit in points
        for sales in (100, 0)
    ]
    assert_rows(
        run(trading.discount_margin_fit, sales_flat=sales_rows),
        [
            ("falling", 3, 0.25, -0.5, 0.25, 0.5),
            ("level", 2, 0.3, 0.0, None, None),
            ("one discount", 2, None, None, None, None),
        ],
    )


def test_repeat_fault_window_includes_day_thirty_and_excludes_day_thirty_one(run):
    facts = [
        incident(incident_id, MONDAY + timedelta(days), fault_id=7, repeat_fault=flag)
        for incident_id, days, flag in [
            (2, 0, "No"),
            (1, 0, "yes"),
            (3, 30, None),
            (4, 61, "Yes"),
        ]
    ]
    assert_rows(
        run(repeat_fault_audit, fact_incident=facts * 2),
        [
            (1, None, None, False, False, 0),
            (2, 1, 0, True, False, 1),
            (3, 2, 30, True, False, 2),
            (4, 3, 31, False, True, 0),
        ],
    )


def test_resolution_percentiles_are_not_interpolated(run):
    facts = [
        incident(1, resolution_minutes=minutes) for minutes in [None, *range(-1, 9)]
    ]
    result = run(resolution.resolution_percentiles, fact_incident=facts)
    assert_rows(result, [("Acme", None, 10, 3, 7, 8, 8)])


def test_discount_band_upper_bounds_are_inclusive(run):
    discounts = [None, -0.001, 0, 0.001, 0.2, 0.201, 0.4, 0.401, 1, 1.001]
    bands = run(
        trading.discount_band_margins, sales_flat=[{"discount": d} for d in discounts]
    )
    expected = {"unknown": 3, "none": 1, "low": 2, "medium": 2, "high": 2}
    assert_rows(bands.select("band", "line_count"), expected.items())


def test_shipping_target_is_met_at_exactly_ninety_five_percent(run):
    sales_rows = [{"time_for_shipping": days} for days in [0] * 18 + [2, 9, -1, None]]
    assert_rows(
        run(trading.shipping_service_curve, sales_flat=sales_rows).drop(
            "ship_mode", "order_priority"
        ),
        [(0, 18, 0.9, False), (2, 1, 0.95, True), (9, 1, 1.0, False)],
    )
