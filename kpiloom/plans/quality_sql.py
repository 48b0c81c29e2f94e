"""DuckDB reference queries for the data quality jobs."""

from kpiloom.plans.shared_sql import (
    LATEST_INCIDENT_VERSIONS,
    INCIDENTS,
    RETAIL_DIMENSIONS,
    TELECOM_DIMENSIONS,
    HAS_INVALID_FLAG,
    rate_status_sql,
    union,
)

_CONSISTENCY_CHECKS = {
    "breach_mismatch": """(resolution_minutes > sla_target_minutes)
        <> coalesce(sla_breach = 'Yes', false)""",
    "total_mismatch": """dispatch_cost + estimated_operational_cost + estimated_service_impact_cost
        <> estimated_total_incident_cost""",
    "cost_without_dispatch": "dispatch_cost > 0 AND dispatch_required = 'No'",
    "negative_value": """resolution_minutes < 0 OR customers_impacted < 0 OR dispatch_cost < 0
        OR estimated_operational_cost < 0 OR estimated_service_impact_cost < 0
        OR estimated_total_incident_cost < 0""",
    "unclear_flag": HAS_INVALID_FLAG,
}

INCIDENT_CONSISTENCY_CHECKS = union(
    f"SELECT incident_id, '{name}' AS problem, site_id FROM {LATEST_INCIDENT_VERSIONS} WHERE {condition}"
    for name, condition in _CONSISTENCY_CHECKS.items()
)

REPEAT_FAULT_AUDIT = f"""
SELECT incident_id, lag(incident_id) OVER history AS previous_incident_id,
    (date - lag(date) OVER history)::INT AS days_since,
    coalesce(days_since <= 30, false) AS recurred,
    coalesce(repeat_fault = 'Yes', false) AS flagged,
    count(*) OVER (
        PARTITION BY site_id, fault_id ORDER BY date
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) + row_number() OVER (PARTITION BY site_id, fault_id, date ORDER BY incident_id) - 1
        AS recent_count
FROM {LATEST_INCIDENT_VERSIONS} JOIN dim_date USING (date_id)
WHERE site_id IS NOT NULL AND fault_id IS NOT NULL
WINDOW history AS (PARTITION BY site_id, fault_id ORDER BY date, incident_id)
"""

RECONCILE_FACT_WITH_VIEW = f"""
SELECT f.date_id, fact_rows, coalesce(v.n, 0) AS view_rows, lost_rows,
    view_rows - fact_rows + lost_rows AS extra_rows,
    coalesce(f.cost, 0)::DOUBLE AS fact_cost, coalesce(v.cost, 0)::DOUBLE AS view_cost,
    fact_rows = view_rows
        AND abs(fact_cost - view_cost) <= 1e-6 * greatest(abs(fact_cost), abs(view_cost)) AS passed
FROM (
    SELECT date_id, count(*) AS fact_rows, sum(estimated_total_incident_cost) AS cost,
        count(*) FILTER ((
            date_id IN (SELECT date_id FROM dim_date) AND site_id IN (SELECT site_id FROM dim_site)
            AND vendortech_id IN (SELECT vendortech_id FROM dim_vendortechnology)
        ) IS NOT TRUE) AS lost_rows
    FROM fact_incident GROUP BY date_id
) f LEFT JOIN (
    SELECT date_id, count(*) AS n, sum(estimated_total_incident_cost) AS cost
    FROM {INCIDENTS} GROUP BY date_id
) v USING (date_id)
"""

KPI_RESTATEMENTS = f"""
WITH versions AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY incident_id ORDER BY loaded_at) AS replaced_at
    FROM (SELECT DISTINCT * FROM fact_incident)
),
pictures AS (
    SELECT date_trunc('month', date)::DATE AS month_start, zone,
        coalesce(sla_breach = 'Yes', false)::INT AS breached, replaced_at IS NULL AS in_final,
        loaded_at < month_start + INTERVAL 1 MONTH
            AND coalesce(replaced_at >= month_start + INTERVAL 1 MONTH, true) AS in_first
    FROM versions JOIN dim_date USING (date_id) JOIN dim_site USING (site_id)
    JOIN dim_vendortechnology USING (vendortech_id)
)
SELECT month_start, zone,
    count(*) FILTER (in_first) AS first_count, count(*) FILTER (in_final) AS final_count,
    (sum(breached) FILTER (in_first))::DOUBLE / first_count AS first_rate,
    (sum(breached) FILTER (in_final))::DOUBLE / final_count AS final_rate,
    {rate_status_sql("first_rate")} AS first_status, {rate_status_sql("final_rate")} AS final_status
FROM pictures WHERE in_first OR in_final GROUP BY month_start, zone
"""

_TELECOM_MEASURES = (
    "resolution_minutes customers_impacted dispatch_cost estimated_total_incident_cost"
)
_RETAIL_MEASURES = "sales profit quantity shipping_cost discount time_for_shipping"
_PROFILED_COLUMNS = [
    ("telecom", INCIDENTS, "dimension", TELECOM_DIMENSIONS, "NULL"),
    ("telecom", INCIDENTS, "measure", _TELECOM_MEASURES.split(), "value"),
    ("retail", "sales_flat", "dimension", RETAIL_DIMENSIONS, "NULL"),
    ("retail", "sales_flat", "measure", _RETAIL_MEASURES.split(), "value"),
]

PROFILE_MODEL_COLUMNS = union(
    f"""SELECT '{domain}' AS domain, '{column}' AS column_name, '{role}' AS role,
        coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
        count(value) AS distinct_count, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
        min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value
    FROM (SELECT {column} AS value, count(*) AS n FROM {source} GROUP BY 1)"""
    for domain, source, role, columns, numeric_expr in _PROFILED_COLUMNS
    for column in columns
)

CASE_INSENSITIVE_BREACH_RATES = union(
    f"""SELECT '{name}' AS dimension, lower(trim({name}, ' ')) AS folded,
        count(DISTINCT {name}) AS spellings, first({name} ORDER BY uses DESC, {name})
            AS usual_spelling,
        count(*) AS incidents, avg(if(lower(trim(sla_breach, ' ')) = 'yes', 1, 0)) AS folded_rate,
        avg(sla_breach_flag) AS strict_rate
    FROM (SELECT *, count(*) OVER (PARTITION BY {name}) AS uses FROM {INCIDENTS}) GROUP BY 2"""
    for name in TELECOM_DIMENSIONS
)
