"""DuckDB reference queries for the database jobs, run against the same tables."""

from kpiloom.plans.shared_sql import INCIDENTS, TELECOM_KPI_COLUMNS, TELECOM_KPIS

DATABASE_SOURCE_KPIS = (
    f"SELECT year, severity, {TELECOM_KPI_COLUMNS} FROM {INCIDENTS} GROUP BY ALL"
)

DATABASE_SITES = "SELECT * FROM dim_site"

_RECONCILIATION_METRICS = " UNION ALL ".join(f"""SELECT period, '{metric}' AS metric,
        (SELECT ({agg_expr})::DOUBLE FROM counted WHERE label = period) AS source_value,
        (SELECT ({agg_expr})::DOUBLE FROM counted WHERE label = period AND loaded_at < '2024-11-01')
            AS extract_value
    FROM periods""" for metric, agg_expr in TELECOM_KPIS.items())

RECONCILE_EXTRACT_WITH_DATABASE = f"""
WITH counted AS MATERIALIZED (SELECT *, unnest([year_month, 'all']) AS label FROM {INCIDENTS}),
    periods AS (SELECT label AS period FROM counted UNION SELECT 'all'),
    compared AS (
        SELECT *, coalesce(
            abs(source_value - extract_value)
                <= greatest(1e-6 * greatest(abs(source_value), abs(extract_value)), 1e-9),
            source_value IS NULL AND extract_value IS NULL) AS agrees
        FROM ({_RECONCILIATION_METRICS}))
SELECT *, NOT bool_and(agrees) OVER (PARTITION BY period) AS stale FROM compared
"""
