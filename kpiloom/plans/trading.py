"""Retail order, discount and shipping analyses beyond the standard KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model import RETAIL, ROWS, Total
from kpiloom.operators.kpis import compute_kpis_wide
from kpiloom.operators.running import cumulative_counts, median
from kpiloom.sources.views import read_sales_view

DISCOUNT_BAND = """CASE
    WHEN discount IS NULL OR discount NOT BETWEEN 0 AND 1 THEN 'unknown'
    WHEN discount = 0 THEN 'none'
    WHEN discount <= 0.2 THEN 'low'
    WHEN discount <= 0.4 THEN 'medium'
    ELSE 'high' END"""


def order_level_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's KPIs at order grain rather than line grain, with an exact median."""
    orders_df = (
        read_sales_view(spark, data_dir)
        .filter("order_id IS NOT NULL")
        .groupBy("market", "order_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("zeroifnull(sum(sales)) AS value"),
            F.expr("sum(profit) < 0 AS is_loss"),
        )
    )
    value_counts_df = cumulative_counts(
        orders_df,
        ["market"],
        "value",
        F.expr("sum(lines) lines"),
        F.expr("count_if(is_loss) losses"),
    )
    return value_counts_df.groupBy("market").agg(
        F.expr("sum(n) AS distinct_orders"),
        F.expr("sum(lines) / sum(n) AS lines_per_order"),
        F.expr("double(sum(value * n)) / sum(n) AS mean_order_value"),
        median("value").alias("median_order_value"),
        F.expr("double(max(value)) AS max_order_value"),
        F.expr("sum(losses) / sum(n) AS loss_order_share"),
    )


def shipping_service_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of order lines by shipping days, per ship mode and priority."""
    group_cols = ["ship_mode", "order_priority"]
    shipped_df = read_sales_view(spark, data_dir).filter("time_for_shipping >= 0")
    return cumulative_counts(shipped_df, group_cols, "time_for_shipping").selectExpr(
        *group_cols,
        "time_for_shipping",
        "n AS line_count",
        "running_n / group_n AS share_within",
        "100 * running_n >= 95 * group_n AND 100 * (running_n - n) < 95 * group_n AS is_p95",
    )


def discount_band_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and loss-making lines of each sub-category at each level of discount."""
    order_lines_df = read_sales_view(spark, data_dir).selectExpr(
        "*", f"{DISCOUNT_BAND} AS band", "if(profit < 0, 1, 0) AS loss_flag"
    )
    formulas = {
        "line_count": ROWS,
        "loss_lines": Total("sum", "loss_flag"),
        **RETAIL.only("sales", "profit", "profit_margin").formulas,
    }
    return compute_kpis_wide(order_lines_df, formulas, ["sub_category", "band"])


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares line of margin on discount per sub-category, and where it crosses zero."""
    # Divide whole cents so that equal margins yield identical doubles and zero variance is detected.
    points_df = (
        read_sales_view(spark, data_dir)
        .filter("sales > 0 AND profit IS NOT NULL AND discount IS NOT NULL")
        .selectExpr(
            "sub_category",
            "double(discount) AS x",
            "double(profit * 100) / double(sales * 100) AS y",
        )
    )
    regression_df = points_df.groupBy("sub_category").agg(
        F.expr("count(*) AS line_count"),
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr(
            "if(min(x) = max(x), NULL, if(min(y) = max(y), 0, regr_slope(y, x))) AS slope"
        ),
        F.expr(
            "if(min(y) = max(y), NULL, try_divide(var_pop(x), var_pop(y))) AS variance_ratio"
        ),
    )
    return regression_df.withColumn(
        "intercept", F.expr("mean_y - slope * mean_x")
    ).selectExpr(
        "sub_category",
        "line_count",
        "intercept",
        "slope",
        "slope * slope * variance_ratio AS r_squared",
        "if(slope < 0, -intercept / slope, NULL) AS break_even_discount",
    )
