"""Match questions to the ranked dimension members they mention or ask about."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant, lookup_literal
from kpiloom.functions.numbers import display
from kpiloom.functions.text import is_blank
from kpiloom.model import ROWS, KpiModel
from kpiloom.operators.joins import lookup_join
from kpiloom.operators.kpis import (
    View,
    group_by_each_dimension,
    merging,
    formula_value_by_name,
    split_computable_formulas,
    aggregate_totals,
)
from kpiloom.operators.rankings import top_n_per_group
from kpiloom.storage.folders import checkpoint

TOPICS_TYPE = """array<struct<
    topic int, ranking string, metric string, title string, measure_label string,
    descending boolean, pattern string>>"""
STANDING_COLUMNS = """
    topic dimension metric title measure_label descending member rank places value display rows
""".split()
WORD_CHARACTER = r"[\p{L}\p{N}]"
# Maximum number of names to check against each question one by one. Longer lists use a prefix join.
SHORT_LIST = 256


def rank_members(view: View, model: KpiModel) -> DataFrame:
    """Rank the members with a non-null value for each of the model's topics, in a single scan.

    Topics are numbered from 0 in order of precedence. Each member gets its ``rank``, the number of
    ranked members in the topic (``places``) and its row count in the view (``rows``). Rankings that
    cannot be computed from the view are skipped.
    """
    available_rankings = {
        topic.ranking
        for topic in model.topics
        if topic.ranking.dimension in view.columns
    }
    formulas, _ = split_computable_formulas(
        view, {ranking.name: ranking.formula for ranking in available_rankings}
    )
    topics_by_dimension: dict[str, list[dict]] = {}
    for topic_index, ranking in enumerate(topic.ranking for topic in model.topics):
        if ranking.name in formulas:
            entry = {
                "topic": topic_index,
                "ranking": ranking.name,
                "metric": model.metric_of(ranking),
            }
            topics_by_dimension.setdefault(ranking.dimension, []).append(
                vars(ranking) | entry
            )
    required_formulas = [ROWS, *formulas.values()]
    totals_df = aggregate_totals(view, required_formulas, list(topics_by_dimension))
    if not topics_by_dimension:
        totals_df = totals_df.limit(0)
        topics_by_dimension = {ROWS.name: []}

    topic_window = Window.partitionBy("topic")
    rank_window = topic_window.orderBy(
        F.expr("if(descending, -value, value)"), F.asc_nulls_last("member")
    )
    return checkpoint(
        group_by_each_dimension(totals_df, list(topics_by_dimension))
        .agg(*merging(required_formulas))
        .select(
            "*", F.inline(lookup_literal(topics_by_dimension, TOPICS_TYPE, "dimension"))
        )
        .withColumns(
            {
                "value": formula_value_by_name(formulas, "ranking"),
                "rows": F.col(ROWS.name),
            }
        )
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "places": F.count("*").over(topic_window),
            }
        )
        .withColumn("display", display("value", F.col("pattern")))
        .select(*STANDING_COLUMNS)
    )


def find_contributors(
    questions: DataFrame,
    members_df: DataFrame,
    model: KpiModel,
    keys: Sequence[str] = ("question_id",),
    whole_names: bool = False,
) -> DataFrame:
    """Return ``keys`` and the matching ``rank_members`` row for each question about a ranking.

    A question's topic is the first with a matching keyword, or else the first with a member that
    the question mentions. Within that topic, the mentioned member with the most rows is selected
    and flagged as ``named``; if none is mentioned, the top-ranked member is used. Matching is
    case-insensitive, and a name may match inside a longer word unless ``whole_names`` is set.
    Duplicate questions produce a single row.
    """
    text = F.lower("question")
    keyword_matches = (
        F.when(text.contains(keyword), topic_index)
        for topic_index, topic in enumerate(model.topics)
        for keyword in topic.cues
    )
    questions_df = questions.filter(F.col("domain") == model.domain).select(
        *keys,
        text.alias("text"),
        F.coalesce(*keyword_matches, F.expr("int(NULL)")).alias("cued"),
    )
    mentions_df = _find_mentions(questions_df, members_df, whole_names).filter(
        "cued IS NULL OR cued = topic"
    )
    # Safe to broadcast: there is only one top-ranked member per topic.
    top_ranked_df = questions_df.join(
        F.broadcast(members_df.filter("rank = 1")), F.expr("cued = topic")
    )
    candidates_df = mentions_df.selectExpr(
        *keys, *STANDING_COLUMNS, "true AS named"
    ).union(top_ranked_df.selectExpr(*keys, *STANDING_COLUMNS, "false"))
    sort_order = ["topic", F.desc("named"), F.desc("rows"), "place"]
    best_match_df = top_n_per_group(
        candidates_df.withColumnRenamed("rank", "place"), keys, sort_order, 1
    )
    return best_match_df.drop("rank").withColumnRenamed("place", "rank")


def _find_mentions(
    questions_df: DataFrame, members_df: DataFrame, whole_names: bool
) -> DataFrame:
    """Join each question to the members it mentions."""
    names_df = members_df.filter(~is_blank(F.col("member"))).withColumn(
        "name", F.lower("member")
    )
    names = [row.name for row in names_df.select("name").take(SHORT_LIST + 1)]
    if len(names) > SHORT_LIST:
        return _find_mentions_by_prefix(questions_df, names_df, whole_names)
    matched_names = F.filter(
        constant(sorted(set(names)), "array<string>"), lambda n: F.contains("text", n)
    )
    mentions_df = questions_df.withColumn("name", F.explode(matched_names)).join(
        F.broadcast(names_df), "name"
    )
    escaped_name = F.regexp_replace("name", r"\p{Punct}", r"\\$0")
    whole_word_pattern = F.format_string(
        f"(?<!{WORD_CHARACTER})%s(?!{WORD_CHARACTER})", escaped_name
    )
    return (
        mentions_df.filter(F.regexp_like("text", whole_word_pattern))
        if whole_names
        else mentions_df
    )


def _find_mentions_by_prefix(
    questions_df: DataFrame, names_df: DataFrame, whole_names: bool
) -> DataFrame:
    """Find mentions for any number of names, using the name prefix as the join key.

    Each position in a question yields a substring long enough to hold the longest name, so the cost
    scales with the text length rather than the number of members.
    """
    min_length, max_length = names_df.selectExpr(
        "min(length(name))", "max(length(name))"
    ).first()
    start_boundary = f"(?<!{WORD_CHARACTER})" if whole_names else ""
    substrings = F.regexp_extract_all(
        "text", F.lit(f"(?s){start_boundary}(?=(.{{1,{(max_length or 0) + 1}}}))")
    )

    def get_prefix(column: str) -> Column:
        return F.substring(column, 1, min_length or 1)

    substrings_df = questions_df.withColumn(
        "text", F.explode(F.array_distinct(substrings))
    )
    mentions_df = lookup_join(
        substrings_df.withColumn("initial", get_prefix("text")),
        names_df.withColumn("initial", get_prefix("name")),
        ["initial"],
        spread="question_id",
    ).filter("startswith(text, name)")
    next_char = F.substring("text", F.length("name") + 1, 1)
    return (
        mentions_df.filter(~next_char.rlike(WORD_CHARACTER))
        if whole_names
        else mentions_df
    )
