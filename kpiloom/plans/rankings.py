"""Jobs that rank the top and bottom contributors to a KPI."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant
from kpiloom.model import BREACH_RATE, RETAIL, TELECOM, KpiModel, Ranking
from kpiloom.model.formats import get_display_pattern
from kpiloom.operators.rankings import (
    collect_contributors,
    format_contributors,
    diagnostics,
    format_headline,
    top_contributors,
)
from kpiloom.operators.series import lag_by_periods, compute_kpi_series
from kpiloom.plans.domains import union_across_domains
from kpiloom.sources.views import (
    read_incident_view,
    resolve_model_source,
    read_sales_view,
)

LOSS_HEADLINE = RETAIL.kpi("sales").headline
LOSS_RANKING = RETAIL.ranking(LOSS_HEADLINE.ranking)
TOP_COST_SITES_RANKING = Ranking(
    name="top_cost_site",
    dimension="site_id",
    formula=TELECOM.kpi("total_cost").formula,
    pattern=get_display_pattern("signed_money"),
)


def best_selling_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three markets with the highest sales."""
    return top_contributors(
        read_sales_view(spark, data_dir), RETAIL.ranking("top_sales_market")
    )


def least_profitable_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sub-categories with the lowest profit, ranking the largest loss first."""
    return top_contributors(read_sales_view(spark, data_dir), LOSS_RANKING)


def loss_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least profitable sub-category, with the headline that names it."""
    least_profitable = least_profitable_sub_categories(spark, data_dir).filter(
        "rank = 1"
    )
    return _with_headline(least_profitable).drop("rank")


def loss_headlines_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three least profitable sub-categories per territory, with a rank 1 headline."""
    order_lines = read_sales_view(spark, data_dir)
    return _with_headline(
        top_contributors(order_lines, LOSS_RANKING, ["country", "state"])
    )


def top_cost_sites_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sites with the highest cost-to-serve in each state."""
    group_columns = ["state_ut"]
    return top_contributors(
        read_incident_view(spark, data_dir, group_columns),
        TOP_COST_SITES_RANKING,
        group_columns,
    )


def breach_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three states, vendors and fault categories by breach rate."""
    return diagnostics(
        read_incident_view(spark, data_dir, TELECOM.ranked_dimensions), TELECOM.rankings
    )


def monthly_breach_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three states, vendors and fault categories by breach rate for each month."""
    view = read_incident_view(spark, data_dir, TELECOM.ranked_dimensions)
    ranked = diagnostics(view, TELECOM.rankings, ["year_month"])
    return ranked.drop("dimension").withColumnRenamed("member", "category")


def retail_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top markets and categories, bottom sub-categories and costliest ship modes."""
    return diagnostics(read_sales_view(spark, data_dir), RETAIL.rankings)


def retail_diagnostics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four retail rankings within each customer segment."""
    return diagnostics(
        read_sales_view(spark, data_dir), RETAIL.rankings, ["segment"]
    ).drop("dimension")


def contributor_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each standard ranking entry: rates as percentages, currency with a leading sign."""
    ranked = union_across_domains(
        lambda model: _compute_standard_rankings(spark, data_dir, model)
    )
    return ranked.select("domain", "diagnostic", "rank", "member", "display")


def contributor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one 'A (x), B (y), C (z)' row per standard ranking, including empty rankings."""

    def summarize_rankings(model: KpiModel) -> DataFrame:
        ranked = _compute_standard_rankings(spark, data_dir, model)
        dimensions = {ranking.name: ranking.dimension for ranking in model.rankings}
        rankings = F.explode(constant(dimensions, "map<string, string>"))
        ranking_entries = F.expr(
            "filter(places, place -> place.diagnostic = diagnostic)"
        )
        return (
            ranked.agg(collect_contributors().alias("places"))
            .select("places", rankings.alias("diagnostic", "dimension"))
            .select(
                "diagnostic",
                "dimension",
                format_contributors(ranking_entries).alias("contributors"),
            )
        )

    return union_across_domains(summarize_rankings)


def vendor_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by breach rate per state and month, with the month-over-month rank change."""
    group_columns = ["state_ut", "vendor"]
    formulas = TELECOM.only(BREACH_RATE.name).formulas
    view = read_incident_view(spark, data_dir, group_columns)
    series = compute_kpi_series(view, formulas, "date", "month", group_columns)
    rates = series.select("state_ut", "month_start", "vendor", BREACH_RATE.name)
    rank_window = Window.partitionBy("state_ut", "month_start").orderBy(
        F.desc(BREACH_RATE.name), F.asc_nulls_last("vendor")
    )
    return (
        rates.withColumn("rank", F.row_number().over(rank_window))
        .withColumn("previous_rank", lag_by_periods("rank", group_columns, "month"))
        .withColumn("movement", F.expr("previous_rank - rank"))
    )


def _with_headline(ranked: DataFrame) -> DataFrame:
    headline = format_headline(
        LOSS_HEADLINE.label, F.col(LOSS_RANKING.dimension), F.col("display")
    )
    return ranked.withColumn("headline", F.when(F.expr("rank = 1"), headline))


def _compute_standard_rankings(
    spark: SparkSession, data_dir: str, model: KpiModel
) -> DataFrame:
    view = resolve_model_source(spark, data_dir, model, model.ranked_dimensions)
    return diagnostics(view, model.rankings)
