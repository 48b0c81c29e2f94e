"""DuckDB batch queries that compute the final results of the streaming jobs."""

from kpiloom.plans.questions_sql import ROUTED_RETAIL
from kpiloom.plans.shared_sql import (
    BREACH_RATE,
    LATEST_INCIDENT_VERSIONS,
    INCIDENTS,
    ORDER_LINES,
    TELECOM_KPI_COLUMNS,
    rate_status_sql,
)

_DISTINCT_INCIDENTS = INCIDENTS.replace(
    "fact_incident", "(SELECT DISTINCT * FROM fact_incident)"
)
_CURRENT_INCIDENTS = INCIDENTS.replace("fact_incident", LATEST_INCIDENT_VERSIONS)

STREAM_FLAT_INCIDENTS = f"""
SELECT incident_id, loaded_at, date, site_id, state_ut, vendor, fault_category, severity,
    resolution_minutes, sla_breach_flag, estimated_total_incident_cost
FROM {_DISTINCT_INCIDENTS}
"""

STREAM_DAILY_KPIS = f"""
SELECT date, zone, {TELECOM_KPI_COLUMNS}, {rate_status_sql(BREACH_RATE)} AS status
FROM {INCIDENTS} GROUP BY date, zone
"""

STREAM_SLIDING_BREACH_RATE = f"""
SELECT state_ut, window_end, count(*) AS incidents, sum(sla_breach_flag)::BIGINT AS breaches,
    {BREACH_RATE} AS sla_breach_rate, {rate_status_sql(BREACH_RATE)} AS status
FROM (SELECT *, date + unnest(range(7))::INT AS window_end FROM {INCIDENTS})
GROUP BY state_ut, window_end
"""

STREAM_CORRECTED_KPIS = f"""
SELECT year_month, severity, {TELECOM_KPI_COLUMNS} FROM {_CURRENT_INCIDENTS} GROUP BY ALL
"""

STREAM_SITE_STATUS_ALERTS = f"""
WITH running AS (
    SELECT site_id, loaded_at, (sum(count(*)) OVER history)::BIGINT AS incidents,
        (sum(count(*) FILTER (sla_breach = 'Yes')) OVER history)::DOUBLE / incidents
            AS sla_breach_rate
    FROM fact_incident WHERE site_id IS NOT NULL GROUP BY site_id, loaded_at
    WINDOW history AS (PARTITION BY site_id ORDER BY loaded_at)
)
SELECT site_id, loaded_at, incidents, sla_breach_rate,
    lag(status) OVER (PARTITION BY site_id ORDER BY loaded_at) AS previous_status, status
FROM (SELECT *, {rate_status_sql("sla_breach_rate")} AS status FROM running WHERE incidents >= 20)
QUALIFY status IS DISTINCT FROM previous_status
"""

STREAM_RETAIL_LOSS_RANKING = f"""
SELECT month_start, market,
    (row_number() OVER (PARTITION BY month_start, market ORDER BY total, sub_category NULLS LAST))
        ::INT AS rank,
    sub_category, total::DOUBLE AS profit
FROM (
    SELECT date_trunc('month', order_day)::DATE AS month_start, market, sub_category,
        sum(profit) AS total
    FROM {ORDER_LINES} WHERE order_day IS NOT NULL AND profit IS NOT NULL GROUP BY ALL
) QUALIFY rank <= 3
"""

STREAM_RETAIL_ANSWERS = f"""
WITH asked AS (
    SELECT question_id, asked_at::DATE AS asked_on, unnest(coalesce(metric_names, [NULL])) AS metric
    FROM {ROUTED_RETAIL}
),
earlier AS (
    SELECT asked_on, count(order_day) AS lines, count(order_id) AS identified,
        sum(sales)::DOUBLE AS sales, sum(profit)::DOUBLE AS profit, sum(quantity) AS quantity,
        avg(time_for_shipping) AS shipping_days, sum(shipping_cost)::DOUBLE AS shipping_cost
    FROM (SELECT DISTINCT asked_on FROM asked) LEFT JOIN {ORDER_LINES} ON order_day < asked_on
    GROUP BY asked_on
)
SELECT question_id, metric,
    CASE metric WHEN 'sales' THEN sales WHEN 'profit' THEN profit
        WHEN 'profit_margin' THEN profit / nullif(sales, 0)
        WHEN 'average_order_value' THEN sales / nullif(identified, 0)
        WHEN 'orders' THEN lines WHEN 'quantity' THEN quantity
        WHEN 'avg_shipping_days' THEN shipping_days WHEN 'shipping_cost' THEN shipping_cost
    END AS value
FROM asked JOIN earlier USING (asked_on)
"""
