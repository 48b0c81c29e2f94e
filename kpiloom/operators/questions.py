"""Keyword-based routing of free-text questions to KPIs and the facts that answer them."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant, lookup_literal
from kpiloom.model import KpiModel, Route
from kpiloom.operators.findings import NO_DATA_MESSAGE
from kpiloom.operators.reports import format_fact_sheet

NO_MATCH_MESSAGE = "Sorry, this question does not name any KPI that can be reported on."


def match_routing_rule(model: KpiModel, question: Column | str = "question") -> Column:
    """Return the 1-based index of the first route that matches the question, or null if none does.

    Phrases are matched as case-insensitive substrings, so they can match inside longer words.
    """
    text = F.lower(question)
    return F.coalesce(
        *(
            F.when(_matches(route, text), rule)
            for rule, route in enumerate(model.routes, start=1)
        ),
        F.lit(None).cast("int"),
    )


def rule_metrics(model: KpiModel, rule: Column | str = "rule") -> Column:
    """Return the ordered KPI names for a rule, or null if the rule is null."""
    metrics_by_rule = constant(
        [route.metrics for route in model.routes], "array<array<string>>"
    )
    return F.try_element_at(metrics_by_rule, rule)


def route_questions(
    questions_df: DataFrame, model: KpiModel, *extra_cols: Column | str
) -> DataFrame:
    """Return ``question_id``, ``rule`` and ``extra_cols`` for each question in the model's domain.

    Rows are deduplicated after routing, so the question text is never shuffled. Also supports
    streaming DataFrames.
    """
    domain_questions_df = questions_df.filter(F.col("domain") == model.domain)
    return domain_questions_df.select(
        "question_id", match_routing_rule(model).alias("rule"), *extra_cols
    ).distinct()


def explode_findings_by_rule(findings_df: DataFrame, model: KpiModel) -> DataFrame:
    """Return one row per successful finding and ``rule`` using it, with its ``position`` there."""
    rules_by_metric: dict[str, list[dict]] = {}
    for rule, route in enumerate(model.routes, start=1):
        for position, metric in enumerate(route.metrics, start=1):
            rules_by_metric.setdefault(metric, []).append(
                {"rule": rule, "position": position}
            )
    rules = lookup_literal(
        rules_by_metric, "array<struct<rule int, position int>>", "metric"
    )
    successful_df = findings_df.filter("success").drop("position")
    return successful_df.select("*", F.inline(rules))


def answer_questions(
    questions_df: DataFrame, findings_df: DataFrame, model: KpiModel
) -> DataFrame:
    """Return each question's ``rule``, ``figures`` and formatted ``facts``.

    Answers are built once per rule from ungrouped findings, and that small table is broadcast.
    Questions that match no rule get ``NO_MATCH_MESSAGE``.
    """
    rule_answers_df = (
        explode_findings_by_rule(findings_df, model)
        .groupBy("rule")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, metric, value, display))) figures"
            ),
            format_fact_sheet(model, with_comparison=False).alias("facts"),
        )
    )
    answers_df = route_questions(questions_df, model).join(
        F.broadcast(rule_answers_df), "rule", "left"
    )
    return answers_df.select(
        "question_id", "rule", "figures", answer_or_fallback("facts").alias("facts")
    )


def answer_or_fallback(answer: Column | str) -> Column:
    """Return the answer, falling back to a no-match or no-data message if it is null."""
    return F.coalesce(
        answer, F.when(F.isnull("rule"), NO_MATCH_MESSAGE).otherwise(NO_DATA_MESSAGE)
    )


def _matches(route: Route, text: Column) -> Column:
    conditions = [text.contains(phrase) for phrase in route.all_of]
    if route.any_of:
        conditions.append(
            reduce(operator.or_, (text.contains(phrase) for phrase in route.any_of))
        )
    return reduce(operator.and_, conditions)
