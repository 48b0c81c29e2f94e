"""DuckDB reference queries for the cost jobs."""

from kpiloom.plans.shared_sql import INCIDENTS

COST_COMPOSITION_SHARES = f"""
SELECT fault_category, severity, sum(estimated_total_incident_cost)::DOUBLE AS total_cost,
    sum(dispatch_cost) / nullif(total_cost, 0) AS dispatch_share,
    sum(estimated_operational_cost) / nullif(total_cost, 0) AS operational_share,
    sum(estimated_service_impact_cost) / nullif(total_cost, 0) AS service_impact_share,
    total_cost / nullif(sum(sum(estimated_total_incident_cost)) OVER (), 0) AS share_of_all_cost
FROM {INCIDENTS} GROUP BY fault_category, severity
"""

SITE_COST_PARETO = f"""
SELECT site_id, row_number() OVER dearest_first AS rank, cost::DOUBLE AS total_cost,
    (sum(cost) OVER dearest_first)::DOUBLE / (sum(cost) OVER ())::DOUBLE AS cumulative_share,
    5 * (sum(cost) OVER dearest_first - cost) < 4 * sum(cost) OVER () AS in_top_80
FROM (
    SELECT site_id, sum(estimated_total_incident_cost) AS cost
    FROM {INCIDENTS} GROUP BY site_id HAVING cost > 0
) WINDOW dearest_first AS (ORDER BY cost DESC, site_id)
"""
