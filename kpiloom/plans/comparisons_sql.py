"""DuckDB reference queries for the period-over-period comparison jobs."""

from kpiloom.plans.shared_sql import (
    CHANGE_COLUMNS,
    INCIDENTS,
    LATEST_INCIDENT_DAY,
    ORDER_LINES,
    incident_windows_sql,
    union,
)

COMPARISON_TEXT = """format(
    'Window: Last 7 Days\nPrevious: {:.2f}%\nCurrent: {:.2f}%\nDirection: {}\nChange: {}%',
    previous_value * 100, current_value * 100, direction,
    regexp_replace(printf('%.2f', change_pct), '0$', ''))"""

NETWORK_WEEKLY_COMPARISON = (
    f"SELECT * FROM {incident_windows_sql(7)} WHERE direction IS NOT NULL"
)

NETWORK_BREACH_COMPARISON = f"""
SELECT * EXCLUDE (window_days, metric), {COMPARISON_TEXT} AS comparison_text
FROM {incident_windows_sql(7)} WHERE metric = 'sla_breach_rate' AND direction IS NOT NULL
"""

BREACH_COMPARISON_BY_STATE = f"""
SELECT * EXCLUDE (window_days, metric), {COMPARISON_TEXT} AS comparison_text
FROM {incident_windows_sql(7, "state_ut")} WHERE metric = 'sla_breach_rate' AND direction IS NOT NULL
"""

KPI_WINDOW_COMPARISONS = union(
    f"SELECT * FROM {incident_windows_sql(days, 'zone')} WHERE direction IS NOT NULL"
    for days in (7, 30, 90)
)

RETAIL_PROFIT_COMPARISON = union(f"""SELECT *, {CHANGE_COLUMNS} FROM (
        SELECT market, sub_category, {days} AS window_days, 'Last {days} Days' AS window_label,
            (sum(profit) FILTER (age < {days}))::DOUBLE AS current_value,
            (sum(profit) FILTER (age >= {days} AND age < {2 * days}))::DOUBLE AS previous_value
        FROM (SELECT *, max(order_day) OVER () - order_day AS age FROM {ORDER_LINES})
        GROUP BY market, sub_category
    ) WHERE direction IS NOT NULL""" for days in (7, 30))

SITE_WORKLOAD_COMPARISON = f"""
SELECT site_id, current_value::BIGINT AS current_value, previous_value::BIGINT AS previous_value,
    change_pct, direction
FROM {incident_windows_sql(7, "site_id")} WHERE metric = 'incident_count' AND direction IS NOT NULL
"""

COMPARISON_BACKFILL = f"""
SELECT *, {CHANGE_COLUMNS} FROM (
    SELECT vendor, d.date AS as_of,
        (sum(sla_breach_flag) FILTER (i.date > d.date - 7))::DOUBLE
            / count(*) FILTER (i.date > d.date - 7) AS current_value,
        (sum(sla_breach_flag) FILTER (i.date <= d.date - 7))::DOUBLE
            / count(*) FILTER (i.date <= d.date - 7) AS previous_value
    FROM {INCIDENTS} i JOIN dim_date d ON i.date BETWEEN d.date - 13 AND d.date
    WHERE d.date <= {LATEST_INCIDENT_DAY}
    GROUP BY ALL
) WHERE direction IS NOT NULL
"""
