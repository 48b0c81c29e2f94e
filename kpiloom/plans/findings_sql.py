"""DuckDB reference queries for the findings jobs."""

from kpiloom.plans.shared_sql import (
    CONTRIBUTOR_LIST,
    DOMAINS,
    HEADLINE,
    METRIC_LABEL,
    MEMBER_LIST,
    RETAIL_RANKINGS,
    findings,
    incident_windows_sql,
    kpi_rows_sql,
    rankings,
    union,
)

_TIER = """CASE
    WHEN metric = 'sla_breach_rate' AND value > 0.10::DOUBLE THEN 1
    WHEN metric = 'sla_breach_rate' AND value > 0.06::DOUBLE THEN 2
    WHEN value < 0 THEN 3
    WHEN metric IN ('sla_breach_rate', 'sales', 'profit', 'shipping_cost') THEN 4
    WHEN metric IN (
        'total_cost', 'dispatch_cost', 'cost_per_incident', 'profit_margin', 'average_order_value'
    ) THEN 5
    WHEN metric IN ('incident_count', 'avg_resolution_time', 'orders', 'avg_shipping_days') THEN 6
    ELSE 7 END"""


def _classified_kpis_sql(*group_cols: str) -> str:
    return f"""
    SELECT k.* EXCLUDE (position),
        CASE WHEN t.metric IS NULL THEN 'Not Configured'
            WHEN (direction = 'lower_is_better' AND NOT isnan(good) AND NOT isnan(warning))
                IS NOT TRUE THEN 'Invalid Rule'
            WHEN value <= good THEN 'Good' WHEN value <= warning THEN 'Warning'
            WHEN value IS NOT NULL THEN 'Critical' END AS status,
        CASE status WHEN 'Not Configured' THEN 'No business rule defined.'
            WHEN 'Invalid Rule' THEN NULL
            ELSE k.metric || ' is currently classified as ' || status || '.' END AS finding
    FROM {kpi_rows_sql("telecom", *group_cols)} k LEFT JOIN kpi_thresholds t ON t.metric = k.metric
    """


def _interpreted_findings_sql(domain: str, *group_cols: str) -> str:
    return f"SELECT * EXCLUDE (position) FROM {findings(domain, *group_cols)} WHERE value IS NOT NULL"


NETWORK_BREACH_STATUS = f"{_classified_kpis_sql()} WHERE k.metric = 'sla_breach_rate'"
NETWORK_KPI_STATUSES = _classified_kpis_sql()
CLASSIFY_KPIS_BY_THRESHOLDS = _classified_kpis_sql("state_ut", "city")

TELECOM_FINDINGS = _interpreted_findings_sql("telecom")
TELECOM_FINDINGS_BY_VENDOR = _interpreted_findings_sql("telecom", "vendor")
RETAIL_FINDINGS = _interpreted_findings_sql("retail")
RETAIL_FINDINGS_BY_REGION = _interpreted_findings_sql("retail", "region")

NETWORK_BREACH_FINDING = f"""
WITH ranked AS {rankings("telecom")}
SELECT value, status, current_value, previous_value, change_pct, direction,
    (SELECT {MEMBER_LIST} FROM ranked WHERE diagnostic = 'top_state') AS top_state,
    (SELECT {MEMBER_LIST} FROM ranked WHERE diagnostic = 'top_vendor') AS top_vendor,
    (SELECT {MEMBER_LIST} FROM ranked WHERE diagnostic = 'top_fault') AS top_fault
FROM {findings("telecom")} LEFT JOIN {incident_windows_sql(7)} USING (metric)
WHERE metric = 'sla_breach_rate'
"""

CIRCLE_BREACH_FINDINGS = f"""
SELECT f.circle, value, status, current_value, previous_value, change_pct, direction,
    top_vendor, top_fault
FROM {findings("telecom", "circle")} f
LEFT JOIN {incident_windows_sql(7, "circle")} w
    ON w.metric = f.metric AND w.circle IS NOT DISTINCT FROM f.circle
JOIN (
    SELECT circle, {MEMBER_LIST} FILTER (diagnostic = 'top_vendor') AS top_vendor,
        {MEMBER_LIST} FILTER (diagnostic = 'top_fault') AS top_fault
    FROM {rankings("telecom", "circle")} GROUP BY circle
) r ON r.circle IS NOT DISTINCT FROM f.circle
WHERE f.metric = 'sla_breach_rate'
"""

_RETAIL_CONTRIBUTOR_LISTS = ", ".join(
    f"(SELECT {CONTRIBUTOR_LIST} FROM ranked WHERE diagnostic = '{name}') AS {name}"
    for name in RETAIL_RANKINGS
)

RANKED_RETAIL_FINDINGS = f"""
WITH ranked AS {rankings("retail")}
SELECT metric, value, status,
    if(metric = 'sales' AND value IS NOT NULL, (SELECT {HEADLINE} FROM ranked), NULL) AS headline,
    {_RETAIL_CONTRIBUTOR_LISTS}
FROM {findings("retail")} WHERE metric IN ('sales', 'profit', 'shipping_cost')
"""

KPI_RESULTS = union(
    f"""SELECT '{domain}' AS domain, position, metric, value IS NOT NULL AS success,
        if(value IS NULL, 'No data available for this KPI.', NULL) AS error, value, display, status
    FROM {findings(domain)}""" for domain in DOMAINS
)

KPI_DISPLAYS = union(
    f"SELECT '{domain}' AS domain, metric, {METRIC_LABEL} AS label, value, display FROM {findings(domain)}"
    for domain in DOMAINS
)

PRIORITISED_FINDINGS = f"""
SELECT domain, state_ut AS area, metric, value, {_TIER} AS tier,
    (row_number() OVER (PARTITION BY domain, state_ut ORDER BY {_TIER}, position))::INT AS priority
FROM (
    SELECT 'telecom' AS domain, * FROM {kpi_rows_sql("telecom", "state_ut")}
    UNION ALL SELECT 'retail', * FROM {kpi_rows_sql("retail", "country")}
) WHERE value IS NOT NULL
"""

DOMAIN_PRIORITIES = f"""
SELECT domain, metric, value, {_TIER} AS tier,
    (row_number() OVER (PARTITION BY domain ORDER BY {_TIER}, position))::INT AS priority
FROM {KPI_RESULTS} WHERE success
"""
