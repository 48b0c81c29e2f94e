"""Intent classification: learn from tagged questions which KPI a question refers to.

Each unigram and bigram votes for the tags it occurs with, weighted by the square of each tag's
share of its occurrences. Terms common to all tags, such as greetings and place names, therefore
carry almost no weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.text import words
from kpiloom.operators.joins import lookup_join
from kpiloom.storage.folders import checkpoint

# Votes are integers, so that sums and ties do not depend on summation order.
FULL_VOTE_WEIGHT = 1_000_000


def learn_term_votes(questions_df: DataFrame, tag_col: str) -> DataFrame:
    """Train on tagged questions, returning per-tag ``votes`` for each ``domain`` and ``term``."""
    term_counts_df = (
        _explode_terms(questions_df)
        .groupBy("domain", "term", F.col(tag_col).alias("tag"))
        .count()
        .groupBy("domain", "term")
        .agg(
            F.expr("sum(count) AS uses"),
            F.expr("collect_list(struct(tag, count)) AS tags"),
        )
    )
    # Smoothing: adding one to the denominator gives rare terms less weight than frequent ones.
    vote_expr = f"ceil(pow(seen.count / (uses + 1), 2) * {FULL_VOTE_WEIGHT})"
    votes_expr = (
        f"transform(tags, seen -> struct(seen.tag, {vote_expr} AS vote)) AS votes"
    )
    return checkpoint(term_counts_df.selectExpr("domain", "term", votes_expr))


def predict_tags(
    questions_df: DataFrame, votes_df: DataFrame, output_col: str
) -> DataFrame:
    """Replace each question's text with the tag that receives the most votes.

    A question with no known words gets its domain's most frequent tag, or null if the domain has
    no tags.
    """
    passthrough_cols = [
        column for column in questions_df.columns if column != "question"
    ]
    terms_df = _explode_terms(questions_df).select(*passthrough_cols, "term")
    # Explode the votes after repartitioning by question, so the exploded rows are never shuffled.
    tag_scores_df = (
        lookup_join(
            terms_df, votes_df, ["domain", "term"], "left", spread="question_id"
        )
        .repartition("question_id")
        .select(*passthrough_cols, F.inline_outer("votes"))
        .groupBy(*passthrough_cols, "tag")
        .agg(F.expr("zeroifnull(sum(vote)) AS votes"))
    )
    return tag_scores_df.groupBy(*passthrough_cols).agg(
        F.expr("min_by(tag, struct(-votes, tag))").alias(output_col)
    )


def _explode_terms(questions_df: DataFrame) -> DataFrame:
    """Return one row per distinct question and term: unigram, bigram or the shared empty term."""
    questions_df = questions_df.distinct().repartition("question_id")
    bigrams_expr = (
        "transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1)))"
    )
    return questions_df.withColumn("words", words("question")).withColumn(
        "term",
        F.expr(f"explode(array_distinct(concat(array(''), words, {bigrams_expr})))"),
    )
