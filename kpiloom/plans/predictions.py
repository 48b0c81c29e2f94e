"""Jobs that train models on historical data and compare predictions with later actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.flags import yes_flag
from kpiloom.model import BUILT_IN_MODELS
from kpiloom.operators.forecasting import forecast_daily_counts
from kpiloom.operators.intents import learn_term_votes, predict_tags
from kpiloom.operators.joins import join_groups
from kpiloom.operators.learning import (
    assign_clusters,
    predict_probability,
    predict_median,
)
from kpiloom.operators.periods import latest_date
from kpiloom.operators.versions import get_latest_versions
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import build_incident_star, read_incident_view
from kpiloom.storage.folders import checkpoint

INCIDENT_SCORING_START_DATE = date(2024, 6, 1)
QUESTION_SCORING_START_DATE = date(2024, 9, 1)
FORECAST_DAYS = 28
NUM_PEER_GROUPS = 5

# To avoid data leakage, only use features that are known when an incident is opened.
INCIDENT_FEATURE_COLUMNS = (
    "fault_id",
    "fault_category",
    "fault_type",
    "severity",
    "sla_target_minutes",
    "dispatch_required",
    "vendor",
    "state_ut",
    "site_type",
)


def breach_risk_model(
    spark: SparkSession, data_dir: str, score_from: date = INCIDENT_SCORING_START_DATE
) -> DataFrame:
    """Train an SLA breach classifier and predict ``risk`` for incidents from ``score_from`` on."""
    train_df, scoring_df = _split_incidents(spark, data_dir, score_from)
    predictions = predict_probability(
        train_df, scoring_df, INCIDENT_FEATURE_COLUMNS, "breached", "risk"
    )
    return predictions.select("incident_id", "breached", "risk")


def expected_resolution_model(
    spark: SparkSession, data_dir: str, score_from: date = INCIDENT_SCORING_START_DATE
) -> DataFrame:
    """Train a model of median resolution minutes and score incidents from ``score_from`` on."""
    train_df, scoring_df = _split_incidents(spark, data_dir, score_from)
    label_column = "resolution_minutes"
    output_column = "expected_minutes"
    predictions = predict_median(
        train_df, scoring_df, INCIDENT_FEATURE_COLUMNS, label_column, output_column
    )
    return predictions.select("incident_id", label_column, output_column)


def workload_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each state's daily incident forecast against actuals for the last 28 days."""
    group_columns = ["state_ut"]
    daily_counts = checkpoint(
        read_incident_view(spark, data_dir, group_columns)
        .groupBy(*group_columns, "date")
        .count()
    )
    max_date = latest_date(daily_counts, "date")
    cutoff_date = max_date and max_date - timedelta(days=FORECAST_DAYS)
    forecasts = forecast_daily_counts(
        daily_counts, group_columns, cutoff_date, FORECAST_DAYS
    )
    return join_groups(
        forecasts, daily_counts, [*group_columns, "date"], "left"
    ).selectExpr(*group_columns, "date", "zeroifnull(count) AS actual", "forecast")


def site_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites by workload and flag rates so that each can be compared with its peers."""
    rate_flags = {
        "sla_breach_rate": "sla_breach_flag",
        "dispatch_rate": "dispatch_required_flag",
        "escalation_rate": "escalation_flag",
    }
    site_features = (
        read_incident_view(spark, data_dir, needed=())
        .groupBy("site_id")
        .agg(
            F.expr("count(*) AS incidents"),
            *(F.avg(flag).alias(name) for name, flag in rate_flags.items()),
        )
        .withColumn("workload", F.log("incidents"))
    )
    clustered = assign_clusters(
        site_features, ["workload", *rate_flags], NUM_PEER_GROUPS, "peer_group"
    )
    return clustered.drop("workload")


def question_intent_model(
    spark: SparkSession, data_dir: str, score_from: date = QUESTION_SCORING_START_DATE
) -> DataFrame:
    """Train on tagged questions and predict the KPI of each question from ``score_from`` on."""
    question_log = read_table(spark, data_dir, "analyst_questions")
    domains = [model.domain for model in BUILT_IN_MODELS]
    questions = question_log.filter(
        F.col("domain").isin(domains) & F.isnotnull("question")
    )
    columns = ["question_id", "domain", "tagged_metric", "question"]
    in_scoring_period = F.expr(f"asked_at >= TIMESTAMP_NTZ '{score_from}'")
    train_df = questions.filter(
        ~in_scoring_period & F.isnotnull("tagged_metric")
    ).select(*columns)
    scoring_df = questions.filter(in_scoring_period).select(*columns)
    term_votes = learn_term_votes(train_df, "tagged_metric")
    return predict_tags(scoring_df, term_votes, "predicted_metric")


def _split_incidents(
    spark: SparkSession, data_dir: str, score_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split dated incidents into training and scoring sets, keeping one latest version of each."""
    star = build_incident_star(spark, data_dir)
    site_attributes = F.min(F.struct("state_ut", "site_type")).alias("site")
    deduplicated_sites = (
        star["site_id"]
        .groupBy("site_id")
        .agg(site_attributes)
        .select("site_id", "site.*")
    )
    facts = read_table(spark, data_dir, "fact_incident")
    joined = star.replacing(site_id=deduplicated_sites).join(
        get_latest_versions(facts), "left", facts
    )
    breached = yes_flag("sla_breach").alias("breached")
    incidents = checkpoint(
        joined.select(
            "incident_id",
            "date",
            "resolution_minutes",
            breached,
            *INCIDENT_FEATURE_COLUMNS,
        )
    )
    return incidents.filter(F.col("date") < score_from), incidents.filter(
        F.col("date") >= score_from
    )
