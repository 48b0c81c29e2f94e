"""Template-based text generation from findings.

Templates are filled with verified display values, so the output is deterministic and never states
a number, trend or cause that is not in the findings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.numbers import display
from kpiloom.functions.status import CRITICAL, DESCRIPTIVE, WARNING
from kpiloom.functions.text import collect_in_order, format_template
from kpiloom.model import KpiModel
from kpiloom.operators.contributors import find_contributors
from kpiloom.operators.questions import (
    explode_findings_by_rule,
    answer_or_fallback,
    route_questions,
)
from kpiloom.operators.rankings import format_contributors
from kpiloom.operators.reports import (
    SCORECARD_ROW_TEMPLATE,
    format_period,
    format_report_header,
    format_scorecard,
    tier,
    report_or_notice,
    format_withheld_notice,
)

MAX_SUMMARY_FINDINGS = 3
CONTRIBUTOR_TABLE_HEADER = "| Dimension | Metric | Top Contributors |\n|---|---|---|"
CAUSATION_DISCLAIMER = (
    "The rankings show where to look first; they do not show what caused the figures."
)
ALERT_TEMPLATE = "%s needs attention first: it is rated %s."
UNRATED_TEMPLATE = "No limits are set for %s, so no rating is given."
UNAVAILABLE_TEMPLATE = "No figure is available for %s, and none is inferred."
NO_ALERT_MESSAGE = "No KPI is rated Warning or Critical."
NO_BREAKDOWN_TEMPLATE = "The verified facts do not break this down by %s."

# Regexes for questions about causes, forecasts, other periods or decisions, with their responses.
OUT_OF_SCOPE_RESPONSES = {
    r"\b(why|(be)?caus\w+|reasons?|due to|blame|drives?|driving|explains?)\b": (
        "No cause is established by the verified facts."
    ),
    r"\b(predict\w*|forecast\w*|will|next (week|month|quarter|year))\b": (
        "No forecast is established; the figures describe the reporting period only."
    ),
    r"\b((last|previous|prior) (month|quarter|year)|year (ago|before|on year)|yesterday|since \d+)\b": (
        "No figure for that period is established; these cover the whole reporting period."
    ),
    r"\b(should we|shall we|replac\w+|hir(e|ing))\b": (
        "No such decision is established by the figures; they only show where to look."
    ),
}


def narrate_reports(
    findings_df: DataFrame, model: KpiModel, by: Sequence[str] = ()
) -> DataFrame:
    """Generate a Markdown ``report`` per group: a scorecard followed by an executive report.

    The summary starts with the highest-priority finding. If fewer than half of the KPIs are
    available, the whole report is replaced with a notice.
    """
    formatted_df = findings_df.withColumns(
        {
            "_order": F.struct(tier(), "position"),
            "_statement": _statement(),
            "_detail": F.when(
                F.col("success"),
                _join_sentences(
                    _statement(explained=True), "interpretation", _trend_sentence()
                ),
            ),
            "_advice": _advice(),
        }
    )
    is_alert = F.col("status").isin(WARNING, CRITICAL)
    is_financial = F.col("theme") == "financial"
    top_statements = F.slice(_collect_texts("_statement"), 1, MAX_SUMMARY_FINDINGS)
    headlines = _collect_texts(F.concat("headline", F.lit(".")))
    unavailable_note = _summarise_matching_findings(
        ~F.col("success"), UNAVAILABLE_TEMPLATE
    )
    alerts = _collect_texts(
        F.when(is_alert, format_template(ALERT_TEMPLATE, _kpi_display_name(), "status"))
    )
    unrated_note = _summarise_matching_findings(
        F.col("status") == DESCRIPTIVE, UNRATED_TEMPLATE
    )
    contributor_table = _contributor_table()
    sections = {
        "Executive Summary": _join_sentences(
            top_statements, headlines, unavailable_note
        ),
        "Operational Performance": _join_paragraphs(
            _collect_texts(F.when(~is_financial, F.col("_detail")))
        ),
        "Financial Performance": _join_paragraphs(
            _collect_texts(F.when(is_financial, F.col("_detail")))
        ),
        "Business Implications": _join_paragraphs(
            _join_sentences(
                F.coalesce(_join_sentences(alerts), F.lit(NO_ALERT_MESSAGE)),
                unrated_note,
            ),
            F.concat(contributor_table, F.lit(f"\n\n{CAUSATION_DISCLAIMER}")),
        ),
        "Recommendations": _join_non_null(
            "\n", _collect_texts("_advice"), _ranking_recommendations()
        ),
    }
    report = _join_paragraphs(
        format_scorecard(),
        F.lit("# Executive Report"),
        format_report_header(model),
        *(F.concat(F.lit(f"## {title}\n\n"), body) for title, body in sections.items()),
    )
    return formatted_df.groupBy(*by).agg(
        report_or_notice(report, format_withheld_notice()).alias("report")
    )


def narrate_answers(
    questions_df: DataFrame,
    findings_df: DataFrame,
    members_df: DataFrame,
    model: KpiModel,
) -> DataFrame:
    """Return each question's ``rule`` and ``answer``, from ungrouped findings and ``rank_members``.

    If the question names or asks for a ranked member for one of its KPIs, the first paragraph gives
    that member and its value, and the second the overall value. Otherwise the first lists the KPI
    values and the second explains the highest-priority one. In both cases, the first paragraph ends
    with disclaimers for any out-of-scope requests. Text is built once per rule and broadcast.
    """
    rule_findings_df = explode_findings_by_rule(findings_df, model).withColumn(
        "_order", F.struct(tier(), "position")
    )
    explanation = _join_sentences(
        F.coalesce("interpretation", "business_meaning"), _trend_sentence()
    )
    rule_answers_df = rule_findings_df.groupBy("rule").agg(
        _collect_texts(_statement()).alias("figures"),
        F.map_from_entries(F.collect_list(F.struct("metric", _statement()))).alias(
            "overall"
        ),
        format_template("This covers %s.", format_period()).alias("period"),
        F.get(_collect_texts(explanation), 0).alias("explanation"),
    )
    question_text = F.lower("question")
    disclaimers = (
        F.when(question_text.rlike(pattern), response)
        for pattern, response in OUT_OF_SCOPE_RESPONSES.items()
    )
    answers_df = (
        route_questions(
            questions_df, model, _join_sentences(*disclaimers).alias("limits")
        )
        .join(
            find_contributors(questions_df, members_df, model, whole_names=True),
            "question_id",
            "left",
        )
        .join(F.broadcast(rule_answers_df), "rule", "left")
    )
    overall_statement = F.try_element_at("overall", "metric")
    no_breakdown_note = F.when(
        F.isnotnull("title"), format_template(NO_BREAKDOWN_TEMPLATE, F.lower("title"))
    )
    ranked_answer = _join_paragraphs(
        _join_sentences(_rank_sentence(), "limits"),
        _join_sentences(overall_statement, "period"),
    )
    general_answer = _join_paragraphs(
        _join_sentences("figures", "period", no_breakdown_note, "limits"), "explanation"
    )
    is_ranked = overall_statement.isNotNull() | (F.isnull("rule") & F.col("named"))
    answer = F.when(is_ranked, ranked_answer).when(
        F.isnotnull("figures"), general_answer
    )
    return answers_df.select(
        "question_id", "rule", answer_or_fallback(answer).alias("answer")
    )


def _rank_sentence() -> Column:
    """Format 'A has the highest X of any state, at 5.', or the member's rank if it is not first."""
    superlative = F.when(F.col("descending"), "highest").otherwise("lowest")
    common_args = "member", superlative, "measure_label", F.lower("title"), "display"
    rank_text = F.format_string("%d of %d", "rank", "places")
    top_rank_sentence = format_template(
        "%s has the %s %s of any %s, at %s.", *common_args
    )
    other_rank_sentence = format_template(
        "%1$s is number %6$s for the %2$s %3$s by %4$s, at %5$s.",
        *common_args,
        rank_text,
    )
    return F.when(F.col("rank") == 1, top_rank_sentence).otherwise(other_rank_sentence)


def _kpi_display_name() -> Column:
    """Return the KPI label without its unit suffix, which the display value already includes."""
    return F.expr("regexp_replace(coalesce(label, metric), ' (%|[(].*[)])$', '')")


def _statement(explained: bool = False) -> Column:
    """Format 'X stood at 5, rated Good.', optionally with X's business meaning in parentheses."""
    meaning = F.expr(
        "' (' || trim(TRAILING '.' FROM nullif(business_meaning, '')) || ')'"
    )
    subject = (
        F.concat_ws("", _kpi_display_name(), meaning)
        if explained
        else _kpi_display_name()
    )
    rating = F.when(
        F.col("status") != DESCRIPTIVE, format_template(", rated %s", "status")
    ).otherwise("")
    return F.when(
        F.col("success"),
        format_template("%s stood at %s%s.", subject, "display", rating),
    )


def _trend_sentence() -> Column:
    sentence = F.format_string(
        "Over the last %1$d days it changed by %2$s%% against the %1$d days before (%3$s).",
        "comparison.window_days",
        display("comparison.change_pct", "0.0#"),
        "comparison.direction",
    )
    return F.when(F.isnotnull("comparison.change_pct"), sentence)


def _advice() -> Column:
    status = F.col("status")
    is_alert = status.isin(WARNING, CRITICAL)
    return (
        F.when(
            is_alert,
            format_template("- Investigate %s, rated %s.", _kpi_display_name(), status),
        )
        .when(
            F.expr("value < 0"),
            format_template(
                "- Investigate %s, which is negative.", _kpi_display_name()
            ),
        )
        .when(
            status != DESCRIPTIVE,
            format_template("- Continue monitoring %s.", _kpi_display_name()),
        )
    )


def _ranking_recommendations() -> Column:
    return F.transform(
        _distinct_rankings(),
        lambda ranking: format_template(
            "- Review %s by %s.", ranking.measure_label, F.lower(ranking.title)
        ),
    )


def _distinct_rankings() -> Column:
    """Aggregate a group's non-empty rankings, deduplicating those shared by several KPIs."""
    rankings = F.array_distinct(F.flatten(collect_in_order("diagnostics", "position")))
    return F.filter(rankings, lambda ranking: F.size(ranking.contributors) > 0)


def _contributor_table() -> Column:
    def format_row(ranking: Column) -> Column:
        order_suffix = F.when(ranking.descending, "").otherwise(" (lowest)")
        measure = F.concat(ranking.measure_label, order_suffix)
        return format_template(
            SCORECARD_ROW_TEMPLATE,
            ranking.title,
            measure,
            format_contributors(ranking.contributors),
        )

    table_rows = _join_non_null("\n", F.transform(_distinct_rankings(), format_row))
    return F.concat(F.lit(f"{CONTRIBUTOR_TABLE_HEADER}\n"), table_rows)


def _collect_texts(text: Column | str) -> Column:
    return collect_in_order(text, "_order")


def _summarise_matching_findings(condition: Column, template: str) -> Column:
    """Aggregate the KPI names of matching findings into one sentence; null if none match."""
    names = _join_non_null(", ", _collect_texts(F.when(condition, _kpi_display_name())))
    return F.when(names.isNotNull(), F.format_string(template, names))


def _join_sentences(*parts: Column | str) -> Column:
    return _join_non_null(" ", *parts)


def _join_paragraphs(*parts: Column | str) -> Column:
    return _join_non_null("\n\n", *parts)


def _join_non_null(separator: str, *parts: Column | str) -> Column:
    """Concatenate strings and string arrays, skipping nulls; null if the result is empty."""
    return F.nullif(F.concat_ws(separator, *parts), F.lit(""))
