"""DuckDB reference queries for the ungrouped KPI jobs."""

from kpiloom.plans.shared_sql import DOMAINS, INCIDENTS, kpi_rows_sql, union

_TELECOM = f"""
SELECT (row_number() OVER (ORDER BY k.position))::INT AS position, metric, value
FROM {kpi_rows_sql("telecom")} k
"""
_RETAIL = f"SELECT 1 AS position, metric, value FROM {kpi_rows_sql('retail')}"

STANDARD_KPIS = union(
    f"SELECT '{domain}' AS domain, * FROM {kpi_rows_sql(domain)}" for domain in DOMAINS
)
INCIDENT_VOLUME = f"{_TELECOM} WHERE metric = 'incident_count'"
INCIDENT_TOTALS = (
    f"{_TELECOM} WHERE metric IN ('total_cost', 'dispatch_cost', 'customers_impacted')"
)
MEAN_RESOLUTION_TIME = f"{_TELECOM} WHERE metric = 'avg_resolution_time'"
OVERALL_BREACH_RATE = f"{_TELECOM} WHERE metric = 'sla_breach_rate'"
UNIT_INCIDENT_COST = f"{_TELECOM} WHERE metric = 'cost_per_incident'"
OVERALL_PROFIT_MARGIN = f"{_RETAIL} WHERE metric = 'profit_margin'"
MEAN_LINE_VALUE = f"{_RETAIL} WHERE metric = 'average_order_value'"

_USABLE_COLUMNS = {
    "telecom": """resolution_minutes customers_impacted dispatch_cost estimated_total_incident_cost
        sla_breach_flag repeat_fault_flag escalation_flag""".split(),
    "retail": "sales profit quantity shipping_cost discount time_for_shipping".split(),
}
_MEASURES = union(
    f"""SELECT '{domain}' AS domain, '{column}' AS name, sum({column})::DOUBLE AS total,
        count({column}) AS n FROM {DOMAINS[domain][0]}"""
    for domain, columns in _USABLE_COLUMNS.items()
    for column in columns
)

MODEL_DRIVEN_KPIS = f"""
WITH measures AS {_MEASURES},
grains AS (
    SELECT 'telecom' AS domain, 'incident_id' AS name, count(incident_id) AS total, count(*) AS n
    FROM {INCIDENTS}
    UNION ALL SELECT 'retail', 'order_id', count(order_id), count(*) FROM sales_flat
),
operands AS (FROM measures UNION ALL FROM grains),
evaluated AS (
    SELECT k.metric, k.domain,
        CASE WHEN kpi_type = 'count' THEN g.name IS NOT NULL
            WHEN kpi_type IN ('sum', 'average', 'rate') THEN m.name IS NOT NULL
            WHEN kpi_type = 'calculated' THEN len(string_split(formula, '/')) = 2
                AND a.name IS NOT NULL AND b.name IS NOT NULL END IS TRUE AS valid,
        CASE kpi_type WHEN 'count' THEN g.n WHEN 'sum' THEN m.total
            WHEN 'calculated' THEN a.total / nullif(b.total, 0) ELSE m.total / m.n END AS result
    FROM kpi_model k
    LEFT JOIN grains g ON g.domain = k.domain
    LEFT JOIN measures m ON m.domain = k.domain AND m.name = source_column
    LEFT JOIN operands a ON a.domain = k.domain AND a.name = trim(split_part(formula, '/', 1), ' ')
    LEFT JOIN operands b ON b.domain = k.domain AND b.name = trim(split_part(formula, '/', 2), ' ')
)
SELECT metric, domain, if(valid, result, NULL) AS value,
    CASE WHEN NOT valid THEN 'invalid' WHEN result IS NULL THEN 'no data' ELSE 'ok' END AS outcome
FROM evaluated
"""
