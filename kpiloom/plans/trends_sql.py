"""DuckDB SQL for the expected results of the time series jobs."""

from kpiloom.plans.shared_sql import (
    BREACH_RATE,
    CHANGE_COLUMNS,
    INCIDENTS,
    LATEST_INCIDENT_DAY,
    ORDER_LINES,
    RETAIL_KPI_COLUMNS,
    TELECOM_KPI_COLUMNS,
    TELECOM_KPIS,
    rate_status_sql,
)

TELECOM_WEEKLY_KPIS = f"""
WITH weeks AS (
    SELECT state_ut, date_trunc('week', date)::DATE AS week_start, {TELECOM_KPI_COLUMNS},
        {rate_status_sql(BREACH_RATE)} AS status
    FROM {INCIDENTS} GROUP BY 1, 2
)
SELECT c.*, p.status AS previous_status
FROM weeks c LEFT JOIN weeks p
    ON p.state_ut IS NOT DISTINCT FROM c.state_ut AND p.week_start = c.week_start - 7
"""

RETAIL_WEEKLY_KPIS = f"""
SELECT country, week_start, {RETAIL_KPI_COLUMNS},
    (sum(sum(sales))
        OVER (PARTITION BY country ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING))
        ::DOUBLE AS sales_4_weeks
FROM (SELECT *, date_trunc('week', order_day)::DATE AS week_start FROM {ORDER_LINES})
WHERE week_start IS NOT NULL GROUP BY country, week_start
"""

RETAIL_YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT market, category, date_trunc('month', order_day)::DATE AS month_start,
        sum(sales)::DOUBLE AS sales, sum(profit)::DOUBLE AS profit
    FROM {ORDER_LINES} WHERE order_day IS NOT NULL GROUP BY ALL
)
SELECT c.*, p.sales AS prior_sales, p.profit AS prior_profit,
    (c.sales - p.sales) / nullif(p.sales, 0) * 100 AS sales_change_pct,
    (c.profit - p.profit) / nullif(p.profit, 0) * 100 AS profit_change_pct
FROM months c LEFT JOIN months p ON p.market IS NOT DISTINCT FROM c.market
    AND p.category IS NOT DISTINCT FROM c.category
    AND p.month_start = c.month_start - INTERVAL 1 YEAR
"""

RETAIL_PERIOD_TO_DATE = f"""
SELECT market, order_day, sum(sales)::DOUBLE AS day_sales,
    (sum(sum(sales)) OVER in_month)::DOUBLE AS mtd_sales,
    (sum(sum(sales)) OVER in_quarter)::DOUBLE AS qtd_sales,
    (sum(sum(sales)) OVER in_year)::DOUBLE AS ytd_sales,
    (sum(sum(profit)) OVER in_year)::DOUBLE / nullif(ytd_sales, 0) AS ytd_margin
FROM {ORDER_LINES} WHERE order_day IS NOT NULL GROUP BY market, order_day
WINDOW in_month AS (PARTITION BY market, date_trunc('month', order_day) ORDER BY order_day),
    in_quarter AS (PARTITION BY market, date_trunc('quarter', order_day) ORDER BY order_day),
    in_year AS (PARTITION BY market, year(order_day) ORDER BY order_day)
"""

COST_PER_INCIDENT_TREND = f"""
WITH months AS (
    SELECT vendor, technology, date_trunc('month', date)::DATE AS month_start,
        {TELECOM_KPIS["cost_per_incident"]} AS current_value
    FROM {INCIDENTS} GROUP BY ALL
)
SELECT *, {CHANGE_COLUMNS} FROM (
    SELECT c.*, p.current_value AS previous_value
    FROM months c LEFT JOIN months p ON p.vendor IS NOT DISTINCT FROM c.vendor
        AND p.technology IS NOT DISTINCT FROM c.technology
        AND p.month_start = c.month_start - INTERVAL 1 MONTH
)
"""

WORKLOAD_BASELINE = f"""
WITH daily AS (SELECT state_ut, date, count(*) AS n FROM {INCIDENTS} GROUP BY ALL),
days AS (
    SELECT state_ut, unnest((
        SELECT list(date) FROM dim_date
        WHERE date BETWEEN (SELECT min(date) + 28 FROM daily) AND (SELECT max(date) FROM daily)
    )) AS date
    FROM (SELECT DISTINCT state_ut FROM daily)
),
sums AS (
    SELECT d.state_ut, d.date,
        coalesce(sum(n) FILTER (h.date = d.date), 0)::BIGINT AS incidents,
        coalesce(sum(n) FILTER (h.date < d.date), 0) AS total,
        28 * coalesce(sum(n * n) FILTER (h.date < d.date), 0) - total * total AS scatter
    FROM days d LEFT JOIN daily h
        ON h.state_ut IS NOT DISTINCT FROM d.state_ut AND h.date BETWEEN d.date - 28 AND d.date
    GROUP BY d.state_ut, d.date
)
SELECT state_ut, date, incidents, total / 28 AS baseline_mean,
    sqrt(scatter / (28 * 27)) AS baseline_sd,
    scatter > 0 AND 28 * incidents > total
        AND 27 * (28 * incidents - total) * (28 * incidents - total) > 9 * 28 * scatter AS abnormal
FROM sums
"""

CRITICAL_STREAKS = f"""
WITH critical AS (
    SELECT state_ut, city, date_trunc('week', date)::DATE AS week_start, count(*) AS n,
        sum(sla_breach_flag) AS breached
    FROM {INCIDENTS} GROUP BY ALL HAVING 10 * breached > n
),
starts AS (
    SELECT *, lag(week_start) OVER (PARTITION BY state_ut, city ORDER BY week_start)
        IS DISTINCT FROM week_start - 7 AS starts_run
    FROM critical
)
SELECT state_ut, city, first_week, max(week_start) AS last_week, count(*)::INT AS weeks,
    sum(n)::BIGINT AS incidents, sum(breached)::BIGINT AS breaches,
    last_week + 6 >= {LATEST_INCIDENT_DAY} AS ongoing
FROM (
    SELECT *, max(week_start) FILTER (starts_run)
        OVER (PARTITION BY state_ut, city ORDER BY week_start) AS first_week
    FROM starts
) GROUP BY state_ut, city, first_week
"""
