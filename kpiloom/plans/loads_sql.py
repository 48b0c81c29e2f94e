"""DuckDB reference queries for the load jobs."""

from kpiloom.plans.shared_sql import (
    LATEST_INCIDENT_VERSIONS,
    INCIDENTS,
    ORDER_LINES,
    TELECOM_KPI_COLUMNS,
)

PUBLISH_FLAT_INCIDENTS = f"""
SELECT outcome, year_month, count(*) AS stored_rows, count(DISTINCT incident_id) AS incidents,
    sum(estimated_total_incident_cost)::DOUBLE AS total_cost
FROM (
    SELECT 'published' AS outcome, year_month, incident_id, estimated_total_incident_cost
    FROM {INCIDENTS}
    UNION ALL
    SELECT CASE WHEN date_id IS NULL THEN 'missing date' WHEN date IS NULL THEN 'unknown date'
            WHEN site_id IS NULL THEN 'missing site'
            WHEN site_id NOT IN (SELECT site_id FROM dim_site) THEN 'unknown site'
            WHEN vendortech_id IS NULL THEN 'missing vendor'
            WHEN vendortech_id NOT IN (SELECT vendortech_id FROM dim_vendortechnology)
                THEN 'unknown vendor' END,
        year_month, incident_id, estimated_total_incident_cost
    FROM fact_incident LEFT JOIN dim_date USING (date_id)
) WHERE outcome IS NOT NULL GROUP BY ALL
"""

LOAD_RETAIL_TYPED = f"""
SELECT
    CASE WHEN coalesce(order_date, '') = '' THEN 'missing date'
        WHEN NOT regexp_full_match(order_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
            THEN 'wrong format'
        WHEN order_day IS NULL THEN 'impossible date' ELSE 'loaded' END AS outcome,
    date_trunc('month', order_day)::DATE AS month_start, market, count(*) AS line_count,
    sum(sales)::DOUBLE AS sales, sum(profit)::DOUBLE AS profit
FROM {ORDER_LINES} GROUP BY ALL
"""

UPSERT_INCIDENT_VERSIONS = f"SELECT * FROM {LATEST_INCIDENT_VERSIONS}"

REFRESH_DAILY_KPIS = f"""
SELECT date, vendor, {TELECOM_KPI_COLUMNS},
    CASE WHEN max(loaded_at) < '2024-07-01' THEN 1 WHEN max(loaded_at) < '2024-11-01' THEN 2
        ELSE 3 END AS last_load
FROM {INCIDENTS} GROUP BY date, vendor
"""

BUCKET_INCIDENTS_BY_SITE = (
    f"SELECT site_cluster, {TELECOM_KPI_COLUMNS} FROM {INCIDENTS} GROUP BY ALL"
)
