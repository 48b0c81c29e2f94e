"""DuckDB SQL for the expected results of the non-iterative resolution jobs."""

from kpiloom.plans.shared_sql import INCIDENTS

SEVERITY_WEIGHTED_RESOLUTION = f"""
SELECT site_id, count(*) AS resolved, avg(resolution_minutes) AS avg_resolution_time,
    avg(norm) AS expected_resolution_time,
    avg_resolution_time / nullif(expected_resolution_time, 0) AS resolution_index
FROM (
    SELECT *, avg(resolution_minutes) OVER (PARTITION BY severity) AS norm
    FROM {INCIDENTS} WHERE resolution_minutes IS NOT NULL
) GROUP BY site_id
"""

RESOLUTION_PERCENTILES = f"""
SELECT vendor, severity, resolved, minutes[(50 * resolved + 99) // 100] AS p50,
    minutes[(90 * resolved + 99) // 100] AS p90, minutes[(99 * resolved + 99) // 100] AS p99,
    minutes[resolved] AS longest
FROM (
    SELECT vendor, severity, count(*) AS resolved, list_sort(list(resolution_minutes)) AS minutes
    FROM {INCIDENTS} WHERE resolution_minutes IS NOT NULL GROUP BY ALL
)
"""
