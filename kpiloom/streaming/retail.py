"""Streaming jobs over order lines and questions. Each returns an unstarted stream writer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kpiloom.model import RETAIL
from kpiloom.model.formulas import totals_of
from kpiloom.operators.joins import lookup_join, plan_join
from kpiloom.operators.kpis import formula_value_by_name, aggregate_totals
from kpiloom.operators.periods import PLACEHOLDER_DATE, get_reporting_period
from kpiloom.operators.questions import match_routing_rule, rule_metrics
from kpiloom.operators.rankings import rank_members
from kpiloom.operators.running import with_running_sums
from kpiloom.operators.series import with_period_start
from kpiloom.operators.versions import process_unseen_versions
from kpiloom.sources.views import with_order_dates
from kpiloom.storage.folders import checkpoint
from kpiloom.storage.id_ranges import IdRangeTable
from kpiloom.storage.tables import SnapshotTable, append_batch_idempotently
from kpiloom.streaming.writers import each_batch

LOSS_RANKING = RETAIL.ranking("bottom_profit_subcategory")
LOSS_RANKING_INPUT_COLUMNS = ("order_date", "market", "sub_category", "profit")
ANSWER_INPUT_COLUMNS = ("question_id", "domain", "asked_at", "question")


def loss_ranking(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the table maintained by ``update_loss_ranking``."""
    return SnapshotTable(spark, f"{output_dir}/ranking")


def update_loss_ranking(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain the three least profitable sub-categories per market and month.

    Streaming state holds the totals of all sub-categories, because one that drops out of the
    ranking may re-enter it.
    """
    table = loss_ranking(lines.sparkSession, output_dir)
    group_cols = ["month_start", "market"]
    lines_with_month = with_period_start(with_order_dates(lines), "order_date", "month")
    valid_df = lines_with_month.filter("month_start IS NOT NULL AND profit IS NOT NULL")
    totals_df = aggregate_totals(
        valid_df, [LOSS_RANKING.formula], [*group_cols, LOSS_RANKING.dimension]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranked_df = rank_members(batch_df, LOSS_RANKING, group_cols)
        table.replace(
            ranked_df.drop("display").withColumnRenamed("value", "profit"),
            load_id=batch_id,
        )

    return each_batch(totals_df, process_batch, output_dir).outputMode("complete")


def append_answers(
    questions: DataFrame, sales: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Append each retail question's KPIs to ``answers``, as of the day before it was asked.

    Sales are pre-aggregated once into daily running totals, so each question needs one lookup.
    Answered IDs are tracked in an ``IdRangeTable``, so the stream itself is stateless.
    """
    running_totals_df, last_day = _compute_running_totals(sales)
    as_of_date = F.least(F.date_sub(F.to_date("asked_at"), 1), F.lit(last_day)).alias(
        "order_date"
    )
    routed_df = questions.filter(F.col("domain") == RETAIL.domain).select(
        "question_id", match_routing_rule(RETAIL).alias("rule"), as_of_date
    )
    plan = plan_join(routed_df, running_totals_df, ["order_date"], fixed_size=True)
    seen_ids = IdRangeTable(questions.sparkSession, f"{output_dir}/seen", "question_id")
    metric_value = formula_value_by_name(RETAIL.formulas, "metric", "running_")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_answers(new_df: DataFrame) -> None:
            answers_df = (
                lookup_join(
                    new_df,
                    running_totals_df,
                    ["order_date"],
                    "left",
                    spread="question_id",
                    plan=plan,
                )
                .withColumn("metric", F.explode_outer(rule_metrics(RETAIL)))
                .select("question_id", "metric", metric_value.alias("value"))
            )
            append_batch_idempotently(answers_df, f"{output_dir}/answers", batch_id)

        process_unseen_versions(
            seen_ids, batch_df, batch_id, write_answers, version="order_date"
        )

    return each_batch(routed_df, process_batch, output_dir)


def _compute_running_totals(sales: DataFrame) -> tuple[DataFrame, date]:
    """Return running totals for each day from the first sale to the last, and the last date."""
    totals = totals_of(RETAIL.formulas.values())
    daily_df = checkpoint(aggregate_totals(sales, totals, ["order_date"]))
    first_day, last_day = (
        day or PLACEHOLDER_DATE
        for day in get_reporting_period(daily_df, "order_date").first()
    )
    calendar_df = sales.sparkSession.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("order_date")
    )
    total_cols = [total.name for total in totals]
    running_df = with_running_sums(
        calendar_df.join(daily_df, "order_date", "left"), [], ["order_date"], total_cols
    )
    return checkpoint(running_df.drop(*total_cols)), last_day
