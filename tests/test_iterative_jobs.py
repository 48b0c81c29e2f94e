"""Tests that compare the iterative jobs with row-by-row Python reference implementations."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from kpiloom.operators.outliers import clip_outliers
from kpiloom.plans.breaches import breach_drilldown_path, mix_adjusted_breach_factors
from kpiloom.plans.resolution import clipped_resolution_baseline
from tests.support import assert_rows, create_df, grouped, joined_incidents

DRILL_DOWN_ORDER = (
    "state_ut city vendor technology severity fault_category resolution_type".split()
)


def reference_drill_down(rows):
    remaining_dimensions = list(DRILL_DOWN_ORDER)
    while True:
        breach_rate = Fraction(sum(row["sla_breach_flag"] for row in rows), len(rows))
        candidates = []
        for index, dimension in enumerate(remaining_dimensions):
            for (member,), member_rows in grouped(rows, dimension).items():
                breaches = sum(row["sla_breach_flag"] for row in member_rows)
                excess = breaches - len(member_rows) * breach_rate
                if member is not None and len(member_rows) >= 30 and excess > 0:
                    candidates.append((-excess, index, member, breaches, member_rows))
        if not candidates:
            return
        negated_excess, index, member, breaches, rows = min(candidates)
        yield remaining_dimensions.pop(index), member, len(rows), breaches, float(
            -negated_excess
        )


def reference_sigma_clip(values, max_passes=10):
    retained, passes = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained) or passes == max_passes:
            return (
                passes,
                len(retained),
                len(values) - len(retained),
                float(mean),
                math.sqrt(variance),
            )
        retained, passes = inliers, passes + 1


def test_drilldown_selects_largest_excess_at_each_step(spark, any_dir):
    expected = [
        (zone, step, *selection)
        for (zone,), rows in grouped(joined_incidents(any_dir), "zone").items()
        for step, selection in enumerate(reference_drill_down(rows), start=1)
    ]
    assert_rows(breach_drilldown_path(spark, any_dir), expected)


def test_breach_factors_match_ten_iterations_of_proportional_fitting(spark, any_dir):
    rows = joined_incidents(any_dir)
    dimensions = ["city", "vendor", "fault_category"]
    incident_counts = Counter((dim, row[dim]) for row in rows for dim in dimensions)
    breached_rows = [row for row in rows if row["sla_breach_flag"]]
    breach_counts = Counter(
        (dim, row[dim]) for row in breached_rows for dim in dimensions
    )
    breach_rate = sum(row["sla_breach_flag"] for row in rows) / max(len(rows), 1)
    factors = dict.fromkeys(incident_counts, 1.0)
    for dim in dimensions * 10:
        expected_breaches = defaultdict(float)
        for row in rows:
            other_factors = (
                factors[other, row[other]] for other in dimensions if other != dim
            )
            expected_breaches[dim, row[dim]] += math.prod(
                other_factors, start=breach_rate
            )
        factors |= {
            key: breach_counts[key] / total if breach_counts[key] else 0.0
            for key, total in expected_breaches.items()
        }
    assert_rows(
        mix_adjusted_breach_factors(spark, any_dir),
        [
            (*key, incident_counts[key], breach_counts[key], factor)
            for key, factor in factors.items()
        ],
    )


def test_baselines_match_reference_sigma_clipping_per_group(spark, any_dir):
    resolved_rows = [
        row
        for row in joined_incidents(any_dir)
        if row["resolution_minutes"] is not None
    ]
    expected = [
        (*key, *reference_sigma_clip([row["resolution_minutes"] for row in rows]))
        for key, rows in grouped(resolved_rows, "fault_category", "severity").items()
    ]
    assert_rows(clipped_resolution_baseline(spark, any_dir), expected)


@pytest.mark.parametrize("max_passes", [0, 3])
def test_clip_outliers_edge_cases(spark, max_passes):
    groups = {
        "exactly three deviations out": ["0.1"] * 9 + ["7.3"],
        "just beyond": ["0.1"] * 10 + ["7.3"],
        "one outlier in each pass": ["0"] * 40 + [str(10**power) for power in range(6)],
        "constant": ["5"] * 3,
        None: ["-1"],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(
        spark, "name string, minutes decimal(9,1)", [*rows, ("no values", None)]
    )
    assert_rows(
        clip_outliers(df, ["name"], "minutes", max_passes=max_passes),
        [
            (name, *reference_sigma_clip(values, max_passes))
            for name, values in groups.items()
        ],
    )
