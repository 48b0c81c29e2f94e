"""Jobs that route and answer logged analyst questions and analyze gaps in routing coverage."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.text import is_blank, words
from kpiloom.model import RETAIL, TELECOM, KpiModel, load_model
from kpiloom.operators.contributors import find_contributors, rank_members
from kpiloom.operators.joins import lookup_join
from kpiloom.operators.narration import narrate_answers
from kpiloom.operators.questions import answer_questions, route_questions, rule_metrics
from kpiloom.operators.validation import assert_matches_approved
from kpiloom.plans.briefs import build_verified_findings
from kpiloom.plans.domains import union_across_domains, overall_findings
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import resolve_model_source
from kpiloom.storage.folders import checkpoint, get_job_dir
from kpiloom.storage.tables import SnapshotTable

# Commands that end a session at the question prompt.
EXIT_COMMANDS = ("exit", "quit")


def run_answers(
    spark: SparkSession,
    data_dir: str,
    model: str | Path | KpiModel,
    approved: Mapping[str, float] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer every logged question in a model's domain, returning one row per question and KPI.

    No questions are answered if validation against ``approved`` fails. Each question's supporting
    facts, or a fallback message, are written to ``output_dir``.
    """
    model = load_model(model)
    findings = build_verified_findings(spark, data_dir, model, approved)
    output_dir = output_dir or get_job_dir(spark, f"{model.domain}_answers", data_dir)
    answers = answer_questions(_log(spark, data_dir), findings, model)
    saved_answers = SnapshotTable(spark, output_dir).replace(answers)
    return saved_answers.selectExpr(
        "question_id", "rule", "inline_outer(figures)"
    ).drop("position")


def telecom_analyst_answers(
    spark: SparkSession,
    data_dir: str,
    approved: Mapping[str, float] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer the telecom questions with verified values; see ``run_answers``."""
    return run_answers(spark, data_dir, "telecom", approved, output_dir).drop("display")


def retail_analyst_answers(
    spark: SparkSession,
    data_dir: str,
    approved: Mapping[str, float] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer the retail questions with verified, formatted values; see ``run_answers``."""
    return run_answers(spark, data_dir, "retail", approved, output_dir)


def telecom_answer_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of the verified facts for each telecom answer, without persisting it."""
    sentences = read_table(spark, data_dir, "kpi_model")
    findings = build_verified_findings(spark, data_dir, TELECOM, sentences=sentences)
    return answer_questions(_log(spark, data_dir), findings, TELECOM).drop("figures")


def narrate_analyst_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short prose ``answer`` from verified facts for each question in both domains."""
    sentences = read_table(spark, data_dir, "kpi_model")

    def build_answers(model: KpiModel) -> DataFrame:
        findings = build_verified_findings(spark, data_dir, model, sentences=sentences)
        members = ranked_members(spark, data_dir, model)
        return narrate_answers(_log(spark, data_dir), findings, members, model)

    return union_across_domains(build_answers)


def contributor_answers(
    spark: SparkSession, data_dir: str, approved: Mapping[str, float] | None = None
) -> DataFrame:
    """Return the ranked member and value that each logged or follow-up question names or asks for.

    No questions are answered if validation against ``approved`` fails for either domain.
    """
    if approved:
        assert_matches_approved(overall_findings(spark, data_dir), approved)
    key_columns = ["source", "question_id"]
    logged_questions, followup_questions = (
        read_table(spark, data_dir, table)
        .withColumn("source", F.lit(table))
        .select(*key_columns, "domain", "question")
        for table in ("analyst_questions", "followup_questions")
    )

    def build_answers(model: KpiModel) -> DataFrame:
        members = ranked_members(spark, data_dir, model)
        return find_contributors(
            logged_questions.union(followup_questions), members, model, key_columns
        )

    answers = union_across_domains(build_answers)
    return answers.select(
        *key_columns, "domain", "dimension", "metric", "member", "rank", "value"
    )


def ranked_members(spark: SparkSession, data_dir: str, model: KpiModel) -> DataFrame:
    """Rank the members of each of a model's rankings over its full view; see ``rank_members``."""
    return rank_members(
        resolve_model_source(spark, data_dir, model, model.ranked_dimensions), model
    )


def telecom_question_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing rule matched by each telecom question, without computing any KPIs."""
    return _build_question_routes(_log(spark, data_dir), TELECOM)


def retail_question_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing rule matched by each retail question, without computing any KPIs."""
    return _build_question_routes(_log(spark, data_dir), RETAIL)


def analyst_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions, blank lines and lines entered after exit in each session.

    Lines are compared with their session's first exit command instead of being sorted, so even
    very long sessions stay distributed across partitions.
    """
    lines = _log(spark, data_dir).select(
        "session_id",
        "question_id",
        "asked_at",
        is_blank(F.col("question")).alias("is_blank"),
        F.lower("question").isin(*EXIT_COMMANDS).alias("leaves"),
    )
    lines = checkpoint(lines.distinct())
    order_key = "struct(asked_at, question_id)"
    first_exits = (
        lines.filter("leaves")
        .groupBy("session_id")
        .agg(F.expr(f"min({order_key}) AS exit"))
    )
    return (
        lookup_join(lines, first_exits, ["session_id"], "left", spread="question_id")
        .withColumn("is_open", F.expr(f"exit IS NULL OR {order_key} < exit"))
        .groupBy("session_id")
        .agg(
            F.expr("count_if(is_open AND NOT is_blank) AS asked"),
            F.expr("count_if(is_open AND is_blank) AS blank"),
            F.expr(f"count_if({order_key} > exit) AS ignored"),
            F.expr("bool_or(exit IS NOT NULL) AS ended"),
        )
    )


def unanswered_question_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms from retail questions that match no routing rule, as candidate keywords."""
    terms = F.array_distinct(words("question")).alias("terms")
    session_term_counts = (
        route_questions(_log(spark, data_dir), RETAIL, "session_id", terms)
        .selectExpr("explode(terms) AS term", "session_id", "rule")
        .groupBy(
            "term", F.expr("if(rule IS NULL, session_id, NULL) AS unrouted_session")
        )
        .count()
    )
    return (
        session_term_counts.groupBy("term")
        .agg(
            F.expr("sum(if(unrouted_session IS NULL, 0, count)) AS unrouted"),
            F.expr("sum(if(unrouted_session IS NULL, count, 0)) AS routed"),
            F.expr("count(unrouted_session) AS sessions"),
        )
        .filter("unrouted > 0")
        .withColumn("unrouted_share", F.expr("unrouted / (unrouted + routed)"))
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analyst_questions")


def _build_question_routes(questions: DataFrame, model: KpiModel) -> DataFrame:
    return route_questions(questions, model).withColumns(
        {
            "matched": F.isnotnull("rule"),
            "metrics": F.array_join(rule_metrics(model), ","),
        }
    )
