"""DuckDB SQL for the expected results of the retail order, discount and shipping jobs."""

ORDER_LEVEL_KPIS = """
SELECT market, count(*) AS distinct_orders, avg(lines) AS lines_per_order,
    avg(value) AS mean_order_value, median(value::DOUBLE) AS median_order_value,
    max(value)::DOUBLE AS max_order_value, avg((gain < 0)::INT) AS loss_order_share
FROM (
    SELECT market, count(*) AS lines, sum(coalesce(sales, 0)) AS value,
        sum(coalesce(profit, 0)) AS gain
    FROM sales_flat WHERE order_id IS NOT NULL GROUP BY market, order_id
) GROUP BY market
"""

SHIPPING_SERVICE_CURVE = """
SELECT *, time_for_shipping = min(time_for_shipping) FILTER (share_within >= 0.95::DOUBLE)
    OVER (PARTITION BY ship_mode, order_priority) AS is_p95
FROM (
    SELECT ship_mode, order_priority, time_for_shipping, count(*) AS line_count, share_within
    FROM (
        SELECT *, cume_dist() OVER (
            PARTITION BY ship_mode, order_priority ORDER BY time_for_shipping
        ) AS share_within
        FROM sales_flat WHERE time_for_shipping >= 0
    ) GROUP BY ALL
)
"""

DISCOUNT_BAND_MARGINS = """
SELECT sub_category,
    CASE WHEN discount = 0 THEN 'none' WHEN discount > 0 AND discount <= 0.2 THEN 'low'
        WHEN discount > 0.2 AND discount <= 0.4 THEN 'medium'
        WHEN discount > 0.4 AND discount <= 1 THEN 'high' ELSE 'unknown' END AS band,
    count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines,
    sum(sales)::DOUBLE AS sales, sum(profit)::DOUBLE AS profit,
    sum(profit)::DOUBLE / nullif(sum(sales)::DOUBLE, 0) AS profit_margin
FROM sales_flat GROUP BY 1, 2
"""

DISCOUNT_MARGIN_FIT = """
SELECT sub_category, line_count, intercept, slope, r_squared,
    if(slope < 0, -intercept / slope, NULL) AS break_even_discount
FROM (
    SELECT sub_category, count(*) AS line_count,
        if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
        if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
        if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
    FROM (
        SELECT sub_category, discount::DOUBLE AS x,
            (profit * 100)::BIGINT / (sales * 100)::BIGINT AS y
        FROM sales_flat WHERE sales > 0 AND profit IS NOT NULL AND discount IS NOT NULL
    ) GROUP BY sub_category
)
"""
