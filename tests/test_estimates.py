"""Test that sketch and sample estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from kpiloom.plans import estimates
from kpiloom.plans.shared_sql import INCIDENTS
from kpiloom.storage.tables import SnapshotTable
from tests.support import (
    grouped,
    incident,
    joined_incidents,
    run_sql,
    tuples,
    write_tables,
)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_percentile_rank_error_is_within_half_a_percent(spark, any_dir):
    rows = [
        row
        for row in joined_incidents(any_dir)
        if row["resolution_minutes"] is not None
    ]
    groups = grouped(rows, "zone", "year_month")
    groups |= {
        (zone, None): zone_rows for (zone,), zone_rows in grouped(rows, "zone").items()
    }
    result = estimates.approx_resolution_percentiles(spark, any_dir).collect()
    assert Counter((row.zone, row.year_month) for row in result) == Counter(
        groups.keys()
    )
    for row in result:
        minutes = sorted(
            float(r["resolution_minutes"]) for r in groups[row.zone, row.year_month]
        )
        assert row.resolved == len(minutes)
        assert minutes[0] <= row.p50 <= row.p90 <= row.p99 <= minutes[-1]
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert bisect_left(minutes, value) <= (quantile + 0.005) * len(minutes) + 1
            assert bisect_right(minutes, value) >= (quantile - 0.005) * len(minutes) - 1


def test_distinct_orders_are_within_tolerance_and_other_metrics_exact(spark, any_dir):
    sql = """SELECT market, category, grouping(category) = 1, count(*), sum(sales)::DOUBLE,
            count(DISTINCT order_id)
        FROM sales_flat WHERE order_id IS NOT NULL GROUP BY market, ROLLUP (category)"""
    exact = {row[:3]: row[3:] for row in tuples(run_sql(any_dir, sql))}
    result = estimates.approx_distinct_orders(spark, any_dir).collect()
    assert Counter(row[:3] for row in result) == Counter(exact.keys())
    for row in result:
        line_count, sales, order_count = exact[row[:3]]
        assert (row.line_count, row.sales) == (line_count, sales)
        assert is_within_tolerance(row.distinct_orders, order_count)
        assert row.value_per_order == (
            None if sales is None else sales / row.distinct_orders
        )


def test_sites_affected_are_within_tolerance_for_each_window(spark, any_dir):
    sql = f"""SELECT DISTINCT vendor, date, count(*) OVER days, count(DISTINCT site_id) OVER days
        FROM {INCIDENTS}
        WINDOW days AS (PARTITION BY vendor ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)"""
    exact = {row[:3]: row[3] for row in tuples(run_sql(any_dir, sql))}
    result = estimates.approx_sites_affected(spark, any_dir).collect()
    assert Counter(row[:3] for row in result) == Counter(exact.keys())
    assert all(
        is_within_tolerance(row.sites_affected, exact[row[:3]]) for row in result
    )


def check_frequent_pairs(spark, data_dir):
    sql = "SELECT site_id, fault_id FROM fact_incident WHERE site_id + fault_id IS NOT NULL"
    exact = Counter(tuples(run_sql(data_dir, sql)))
    total = exact.total()
    result = estimates.approx_frequent_site_faults(spark, data_dir).collect()
    reported_pairs = {row[:2] for row in result}
    assert len(reported_pairs) == len(result)
    assert reported_pairs >= {
        pair for pair, count in exact.items() if count >= 0.002 * total
    }
    for row in result:
        assert row.total_rows == total
        assert exact[row[:2]] >= 0.001 * total
        assert abs(row.estimated_rows - exact[row[:2]]) <= 0.001 * total


def test_frequent_pairs_are_within_error_bounds(spark, any_dir):
    check_frequent_pairs(spark, any_dir)


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rows = [
        incident(n, site_id=-(n % 1000) if n % 250 == 0 else n, fault_id=1)
        for n in range(60_000)
    ]
    rows += [incident(-n, site_id=0, fault_id=1) for n in range(1, 70)]
    check_frequent_pairs(spark, write_tables(tmp_path, fact_incident=rows))


def check_preview(spark, data_dir, output_dir):
    rows_by_zone = grouped(joined_incidents(data_dir), "zone")
    result = estimates.sampled_breach_preview(spark, data_dir, output_dir).collect()
    samples_by_zone = grouped(SnapshotTable(spark, output_dir).read().collect(), "zone")
    assert Counter((row.zone,) for row in result) == Counter(rows_by_zone.keys())
    for zone, incident_count, sample_size, rate, margin in result:
        exact_rate = (
            sum(row["sla_breach_flag"] for row in rows_by_zone[zone,]) / incident_count
        )
        assert incident_count == len(rows_by_zone[zone,])
        assert sample_size == min(incident_count, 2000) == len(samples_by_zone[zone,])
        assert sum(row.weight for row in samples_by_zone[zone,]) == pytest.approx(
            incident_count
        )
        tolerance = (
            5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
            if sample_size < incident_count
            else 0
        )
        assert abs(rate - exact_rate) <= tolerance
        variance = rate * (1 - rate) / sample_size * (1 - sample_size / incident_count)
        assert margin == pytest.approx(1.96 * math.sqrt(variance))
    return set(result)


def test_preview_uses_weighted_sample_stratified_by_zone(spark, any_dir, tmp_path):
    check_preview(spark, any_dir, str(tmp_path))


def test_duplicates_are_sampled_independently_and_deterministically_across_plans(
    spark, tmp_path, request
):
    rows = [incident(1, sla_breach="Yes")] * 3000 + [
        incident(2, sla_breach="No")
    ] * 6000
    sites = [{"site_id": 1, "zone": "North"}] * 2
    data_dir = write_tables(tmp_path / "in", fact_incident=rows, dim_site=sites)
    baseline = check_preview(spark, data_dir, str(tmp_path / "out"))
    request.getfixturevalue("as_if_large")
    assert check_preview(spark, data_dir, str(tmp_path / "out")) == baseline
