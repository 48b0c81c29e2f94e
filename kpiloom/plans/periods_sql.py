"""DuckDB reference queries for the period jobs."""

from kpiloom.plans.shared_sql import INCIDENTS, ORDER_LINES, union

DOMAIN_PERIODS = f"""
SELECT 'telecom' AS domain, min(date) AS start_date, max(date) AS end_date FROM {INCIDENTS}
UNION ALL SELECT 'retail', min(order_day), max(order_day) FROM {ORDER_LINES}
"""

LATEST_DATES = f"SELECT domain, end_date AS latest_date FROM ({DOMAIN_PERIODS})"

COMPARISON_WINDOWS = f"""
SELECT *, latest_date - 6 AS current_start, latest_date AS current_end,
    latest_date - 13 AS previous_start, latest_date - 7 AS previous_end
FROM ({LATEST_DATES})
"""

REPORTING_PERIODS = f"""
SELECT domain, area, start_date, end_date, (latest_date - end_date)::INT AS days_behind,
    current_start, previous_start, previous_end
FROM (
    SELECT 'telecom' AS domain, state_ut AS area, min(date) AS start_date, max(date) AS end_date
    FROM {INCIDENTS} GROUP BY state_ut
    UNION ALL
    SELECT 'retail', country, min(order_day), max(order_day)
    FROM {ORDER_LINES} WHERE order_day IS NOT NULL GROUP BY country
) JOIN ({COMPARISON_WINDOWS}) USING (domain)
"""

MEASURE_BETWEEN = union(
    f"""SELECT '{name}' AS aggregation, {name}(resolution_minutes)::DOUBLE AS value
    FROM {INCIDENTS} WHERE year(date) = 2024"""
    for name in ("COUNT", "SUM", "AVG", "MIN", "MAX")
)

_MEASURES = (
    """resolution_minutes customers_impacted dispatch_cost estimated_total_incident_cost
    sla_breach_flag""".split()
)
_DAILY_TOTALS = union(
    f"""SELECT '{name}' AS measure, date, count({column}) AS n,
        sum({column})::DECIMAL(30, 2) AS total, min({column})::DOUBLE AS lowest,
        max({column})::DOUBLE AS highest
    FROM {INCIDENTS} GROUP BY date"""
    for name, column in [("*", "1"), *zip(_MEASURES, _MEASURES)]
)

PERIOD_REQUEST_AGGREGATES = f"""
SELECT request_id, valid,
    CASE if(valid, aggregation, NULL)
        WHEN 'COUNT' THEN coalesce(sum(n), 0)::DOUBLE WHEN 'SUM' THEN sum(total)::DOUBLE
        WHEN 'AVG' THEN sum(total)::DOUBLE / sum(n)
        WHEN 'MIN' THEN min(lowest) WHEN 'MAX' THEN max(highest) END AS value
FROM (
    SELECT *, (
        aggregation IN ('COUNT', 'SUM', 'AVG', 'MIN', 'MAX') AND measure_name IN {tuple(_MEASURES)}
        OR aggregation = 'COUNT' AND measure_name = '*'
    ) IS TRUE AS valid
    FROM period_requests
) LEFT JOIN {_DAILY_TOTALS} ON measure = measure_name AND date BETWEEN start_date AND end_date
GROUP BY request_id, valid, aggregation
"""
