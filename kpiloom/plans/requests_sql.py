"""DuckDB SQL for the expected results of the request jobs."""

from kpiloom.plans.gates_sql import FIGURE_CHECKS
from kpiloom.plans.kpis_sql import STANDARD_KPIS
from kpiloom.plans.shared_sql import SCORECARD, findings, kpi_rows_sql

_REQUESTED_METRICS = """(
    SELECT request_id, domain, generate_subscripts(metric_names, 1)::INT AS position,
        unnest(metric_names) AS metric
    FROM metric_requests
)"""

METRIC_REQUEST_RESULTS = f"""
SELECT request_id, n.position, n.metric, value IS NOT NULL AS success,
    CASE WHEN f.metric IS NULL THEN 'Unknown KPI: ''' || coalesce(n.metric, 'None') || ''''
        WHEN value IS NULL THEN 'No data available for this KPI.' END AS error,
    value, display, status
FROM {_REQUESTED_METRICS} n LEFT JOIN {findings("telecom")} f ON f.metric = n.metric
WHERE domain = 'telecom'
"""

REPORT_COVERAGE = f"""
SELECT request_id, coalesce(len(metric_names), 0)::INT AS requested,
    coalesce(served, 0)::INT AS available, available < requested AS any_unavailable,
    requested > 0 AND available >= requested / 2 AS sufficient
FROM metric_requests LEFT JOIN (
    SELECT request_id, count(value) AS served
    FROM {_REQUESTED_METRICS} JOIN {STANDARD_KPIS} USING (domain, metric) GROUP BY request_id
) USING (request_id)
"""

REQUEST_SCORECARDS = f"""
SELECT request_id, {SCORECARD} AS scorecard
FROM metric_requests LEFT JOIN (
    SELECT request_id, n.position, metric, display, status
    FROM {_REQUESTED_METRICS} n JOIN {findings("retail")} USING (metric)
) USING (request_id)
WHERE domain = 'retail' GROUP BY request_id
"""

GATED_KPI_REQUESTS = f"""
WITH failed AS (SELECT figure_set FROM ({FIGURE_CHECKS}) WHERE domain = 'telecom' AND NOT passed),
attempts AS (
    SELECT attempt, CASE WHEN checked IS NULL THEN 'unchecked'
        WHEN checked IN (FROM failed) THEN 'withheld' END AS refusal
    FROM (VALUES (1, NULL), (2, 'planning bands'), (3, 'board pack')) AS a(attempt, checked)
)
SELECT attempt, request_id, n.position, n.metric, CASE WHEN k.metric IS NULL THEN 'unknown'
    WHEN value IS NULL THEN 'no data' ELSE 'served' END AS outcome, value
FROM attempts, {_REQUESTED_METRICS} n LEFT JOIN {kpi_rows_sql("telecom")} k ON k.metric = n.metric
WHERE domain = 'telecom' AND refusal IS NULL
UNION ALL SELECT attempt, request_id, NULL, NULL, refusal, NULL
FROM attempts, metric_requests WHERE domain = 'telecom' AND refusal IS NOT NULL
"""
