"""Low-cost approximate aggregations with known error bounds, based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators.frequent import find_frequent_items
from kpiloom.operators.sampling import file_position_hash, stratified_sample
from kpiloom.operators.series import trailing_days_window
from kpiloom.plans.resolution import (
    RESOLUTION_COLUMN,
    PERCENTILES,
    read_resolved_incidents,
)
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import (
    flatten_incidents,
    build_incident_star,
    read_incident_view,
    read_sales_view,
)
from kpiloom.storage.folders import get_job_dir
from kpiloom.storage.tables import SnapshotTable

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# Midpoint between the frequency that must be reported (0.2%) and the one that must not (0.1%).
FREQUENT_ITEM_SUPPORT = 0.0015
SAMPLE_SIZE = 2000
Z_95 = 1.96


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution times per zone and month.

    Rows with a null month are the zone's rollup across all months.
    """
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        F.col(RESOLUTION_COLUMN).cast("double"), fractions, QUANTILE_ACCURACY
    )
    return (
        read_resolved_incidents(spark, data_dir, needed=["zone"])
        .groupingSets([["zone", "year_month"], ["zone"]], "zone", "year_month")
        .agg(
            F.expr("count(*) AS resolved"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and value per order by market and category.

    Market subtotals count each order once, even if it spans several categories.
    """
    # Hash the IDs first because the HLL sketch ignores empty strings.
    sketches_df = (
        read_sales_view(spark, data_dir)
        .filter("order_id IS NOT NULL")
        .groupBy("market", "category")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(sales) AS sales"),
            F.hll_sketch_agg(F.xxhash64("order_id"), HLL_PRECISION_BITS).alias(
                "orders"
            ),
        )
    )
    return (
        sketches_df.groupingSets(
            [["market", "category"], ["market"]], "market", "category"
        )
        .agg(
            F.expr("grouping(category) = 1 AS all_categories"),
            F.expr("sum(lines) AS line_count"),
            F.expr("double(sum(sales)) AS sales"),
            F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS distinct_orders"),
        )
        .withColumn("value_per_order", F.expr("sales / distinct_orders"))
    )


def approx_sites_affected(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate the distinct sites with incidents in the trailing ``days`` days, per vendor and day.

    One HLL sketch is built per vendor and day, so the window merges sketches instead of raw rows.
    """
    daily_sketches_df = (
        read_incident_view(spark, data_dir, needed=())
        .groupBy("vendor", "date")
        .agg(
            F.expr("count(*) AS n"),
            F.hll_sketch_agg("site_id", HLL_PRECISION_BITS).alias("sites"),
        )
    )
    window = trailing_days_window(["vendor"], "date", days - 1)
    return daily_sketches_df.select(
        "vendor",
        "date",
        F.sum("n").over(window).alias("incidents"),
        F.hll_sketch_estimate(F.hll_union_agg("sites").over(window)).alias(
            "sites_affected"
        ),
    )


def approx_frequent_site_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (site, fault) pairs in the incident feed.

    Includes every pair with at least 0.2% of the rows and none with less than 0.1%.
    """
    facts_df = read_table(spark, data_dir, "fact_incident")
    non_null_df = facts_df.filter("site_id IS NOT NULL AND fault_id IS NOT NULL")
    site_fault_key = F.expr("concat(string(site_id), ':', string(fault_id))")
    return find_frequent_items(
        non_null_df, site_fault_key, FREQUENT_ITEM_SUPPORT
    ).selectExpr(
        "bigint(split_part(item, ':', 1)) AS site_id",
        "bigint(split_part(item, ':', 2)) AS fault_id",
        "estimated_rows",
        "total_rows",
    )


def sampled_breach_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each zone's breach rate and 95% margin of error from a stratified random sample.

    The weighted sample is persisted to ``output_dir``.
    """
    facts_df = read_table(spark, data_dir, "fact_incident").withColumn(
        "fact_row", file_position_hash()
    )
    star = build_incident_star(spark, data_dir, needed=["zone"])
    star = star.replacing(
        site_id=star["site_id"].withColumn("site_row", file_position_hash())
    )
    row_id_cols = ["fact_row", "site_row"]
    incidents_df = flatten_incidents(facts_df, star).select(
        "zone",
        "incident_id",
        "loaded_at",
        "date",
        "site_id",
        "sla_breach_flag",
        *row_id_cols,
    )
    output_dir = output_dir or get_job_dir(spark, "breach_sample", data_dir)
    sample_df = SnapshotTable(spark, output_dir).replace(
        stratified_sample(incidents_df, ["zone"], SAMPLE_SIZE, row_id_cols)
    )
    variance_expr = (
        "estimated_rate * (1 - estimated_rate) / sampled * (1 - sampled / incidents)"
    )
    return (
        sample_df.groupBy("zone", F.col("population").alias("incidents"), "sampled")
        .agg(F.expr("avg(sla_breach_flag) AS estimated_rate"))
        .withColumn("margin", Z_95 * F.sqrt(F.expr(variance_expr)))
    )
