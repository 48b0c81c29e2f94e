"""DuckDB reference queries for the breakdown jobs."""

from kpiloom.plans.shared_sql import (
    BREACH_RATE,
    INCIDENTS,
    RETAIL_KPI_COLUMNS,
    RETAIL_DIMENSIONS,
    TELECOM_KPI_COLUMNS,
    TELECOM_DIMENSIONS,
    HAS_INVALID_FLAG,
    rate_status_sql,
    union,
)

TELECOM_KPIS_BY_DIMENSION = union(
    f"""SELECT '{name}' AS dimension, {name} AS category, {TELECOM_KPI_COLUMNS}
    FROM {INCIDENTS} GROUP BY 2""" for name in TELECOM_DIMENSIONS
)

RETAIL_KPIS_BY_DIMENSION = union(
    f"SELECT '{name}' AS dimension, {name} AS member, {RETAIL_KPI_COLUMNS} FROM sales_flat GROUP BY 2"
    for name in RETAIL_DIMENSIONS
)

MEASURE_BY_DIMENSION = f"""
SELECT fault_category, count(resolution_minutes) AS count_value,
    sum(resolution_minutes)::DOUBLE AS sum_value, avg(resolution_minutes) AS avg_value,
    min(resolution_minutes)::DOUBLE AS min_value, max(resolution_minutes)::DOUBLE AS max_value
FROM {INCIDENTS} GROUP BY ALL
"""

SITE_KPI_STATUS = f"""
SELECT site_id, {TELECOM_KPI_COLUMNS}, {rate_status_sql(BREACH_RATE)} AS status
FROM {INCIDENTS} GROUP BY site_id
"""

INCIDENT_FLAG_RATES = f"""
SELECT vendor, technology, count(*) AS incidents, avg(sla_breach_flag) AS sla_breach_rate,
    avg(repeat_fault_flag) AS repeat_fault_rate, avg(escalation_flag) AS escalation_rate,
    avg(dispatch_required_flag) AS dispatch_rate, count(*) FILTER ({HAS_INVALID_FLAG}) AS unclear_rows
FROM {INCIDENTS} GROUP BY ALL
"""

GEOGRAPHY_KPI_ROLLUP = f"""
SELECT (3 - grouping(zone) - grouping(state_ut) - grouping(city))::INT AS depth,
    zone, state_ut, city, count(DISTINCT site_id) AS sites, {TELECOM_KPI_COLUMNS}
FROM {INCIDENTS} GROUP BY ROLLUP (zone, state_ut, city) HAVING count(*) > 0
"""

RETAIL_KPI_CUBE = f"""
SELECT
    coalesce(nullif(concat_ws(',',
        if(grouping(market) = 0, 'market', NULL), if(grouping(segment) = 0, 'segment', NULL),
        if(grouping(category) = 0, 'category', NULL), if(grouping(ship_mode) = 0, 'ship_mode', NULL)
    ), ''), 'total') AS grouped_by,
    market, segment, category, ship_mode, {RETAIL_KPI_COLUMNS},
    count(DISTINCT order_id) AS distinct_orders
FROM sales_flat GROUP BY CUBE (market, segment, category, ship_mode) HAVING count(*) > 0
"""
