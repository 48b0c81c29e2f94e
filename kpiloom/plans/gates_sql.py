"""DuckDB reference queries for the release gate jobs."""

from kpiloom.plans.shared_sql import kpi_rows_sql


def _figure_checks_sql(domain: str, year_expr: str) -> str:
    return f"""
    SELECT '{domain}' AS domain, figure_id, figure_set, metric, actual,
        (isfinite(expected) AND abs(actual - expected) <= greatest(
            if(isfinite(rel_tol) AND rel_tol >= 0, rel_tol, 1e-6)
                * greatest(abs(actual), abs(expected)),
            if(isfinite(abs_tol) AND abs_tol >= 0, abs_tol, 1e-9)
        )) IS TRUE AS passed,
        CASE WHEN NOT known THEN 'Calculation failed: Unknown KPI: ''' || metric || ''''
            WHEN actual IS NULL THEN 'No data returned'
            WHEN NOT passed THEN 'Value does not match ground truth' END AS reason
    FROM (
        SELECT f.*, overall.metric IS NOT NULL AS known,
            CASE WHEN f.figure_year IS NULL THEN overall.value
                WHEN overall.metric IN ('incident_count', 'orders') THEN coalesce(yearly.value, 0)
                ELSE yearly.value END AS actual
        FROM approved_figures f
        LEFT JOIN {kpi_rows_sql(domain)} overall ON overall.metric = f.metric
        LEFT JOIN {kpi_rows_sql(domain, f"{year_expr} AS in_year")} yearly
            ON yearly.metric = f.metric AND in_year = f.figure_year
        WHERE f.domain = '{domain}'
    )"""


FIGURE_CHECKS = f"{_figure_checks_sql('telecom', 'year')} UNION ALL {_figure_checks_sql('retail', 'year(order_day)')}"

KPI_CHECKS = f"""
SELECT * EXCLUDE (domain) FROM ({FIGURE_CHECKS})
WHERE domain = 'telecom' AND metric = 'sla_breach_rate'
"""

RELEASE_PREVIEW = f"""
SELECT domain, figure_set, count(*) FILTER (NOT passed) AS failures, bool_and(passed) AS released
FROM ({FIGURE_CHECKS}) GROUP BY ALL
"""

STARTUP_VALIDATION_GATE = f"""
SELECT * EXCLUDE (domain), bool_and(passed) OVER (PARTITION BY figure_set) AS released
FROM ({FIGURE_CHECKS}) WHERE domain = 'telecom'
"""

RETAIL_RELEASE_GATE = f"""
SELECT figure_set, count(*) AS checks,
    count(*) FILTER (reason LIKE 'Calculation failed%') AS unknown_metric,
    count(*) FILTER (reason = 'No data returned') AS no_data,
    count(*) FILTER (reason = 'Value does not match ground truth') AS mismatched,
    bool_and(passed) AS released
FROM ({FIGURE_CHECKS}) WHERE domain = 'retail' GROUP BY ALL
"""
