"""Top and bottom contributor rankings.

Null values rank last in both directions. Ties are broken by member, with null members last.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.literals import identifier, lookup_literal, quote_sql_string
from kpiloom.functions.numbers import display
from kpiloom.functions.text import format_template, fill_null_text
from kpiloom.model import Formula, Ranking
from kpiloom.model.formulas import totals_of
from kpiloom.operators.kpis import (
    View,
    formula_value,
    merging,
    formula_value_by_name,
    aggregate_totals,
    totalling,
)

UNRANKED = "_unranked"


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so a large group is
    never sent to a single task in full.
    """
    if not group_by:
        # orderBy followed by limit yields a single partition, so the ids are consecutive from 0.
        rank = (F.monotonically_increasing_id() + 1).cast("int")
        return df.orderBy(*order_by).limit(limit).withColumn("rank", rank)
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def rank_members(
    totals_df: DataFrame, ranking: Ranking, group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank the members of the ranking's dimension, given one row of totals per group and member.

    Returns the ``group_by`` columns, ``rank``, the dimension, ``value`` and ``display``.
    """
    values_df = totals_df.withColumn("value", formula_value(ranking.formula))
    value_order = (
        F.desc_nulls_last("value") if ranking.descending else F.asc_nulls_last("value")
    )
    ranked_df = top_n_per_group(
        values_df,
        group_by,
        [value_order, F.asc_nulls_last(ranking.dimension)],
        ranking.limit,
    )
    display_value = display("value", ranking.pattern).alias("display")
    return ranked_df.select(
        *group_by, "rank", ranking.dimension, "value", display_value
    )


def top_contributors(
    view: View, ranking: Ranking, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a single ranking within each group of a view; see ``rank_members``."""
    return rank_members(
        aggregate_totals(view, [ranking.formula], [*group_by, ranking.dimension]),
        ranking,
        group_by,
    )


def aggregate_ranking_totals(
    source: View,
    rankings: Sequence[Ranking],
    group_by: Sequence[str],
    unranked_formulas: Sequence[Formula] = (),
    unranked_by: str | None = None,
) -> DataFrame:
    """Aggregate all rankings in one pass, to one row per group, ``diagnostic`` and ``member``.

    Any ``unranked_formulas`` are aggregated in the same pass under the diagnostic ``UNRANKED``. If
    ``unranked_by`` is given, they are also grouped by that column, which is null in ranking rows.
    """
    if not isinstance(source, DataFrame):
        return _aggregate_remote_ranking_totals(
            source, rankings, group_by, unranked_formulas, unranked_by
        )
    member_exprs = {ranking.name: identifier(ranking.dimension) for ranking in rankings}
    required_totals = {ranking.name: ranking.formula.totals for ranking in rankings}
    if unranked_formulas:
        member_exprs[UNRANKED], required_totals[UNRANKED] = "NULL", totals_of(
            unranked_formulas
        )
    all_totals = totals_of(chain(*required_totals.values()))

    group_keys: list[Column | str] = [*group_by, "diagnostic", "member"]
    if unranked_by:
        group_keys.append(
            F.when(F.col("diagnostic") == UNRANKED, F.col(unranked_by)).alias(
                unranked_by
            )
        )
        build_aggregates = totalling
    else:
        # The dimensions have few combinations, so pre-aggregate before the unpivot multiplies rows.
        dimensions = dict.fromkeys(
            [*group_by, *(ranking.dimension for ranking in rankings)]
        )
        source = aggregate_totals(source, all_totals, list(dimensions))
        build_aggregates = merging

    aggregates = []
    for total in all_totals:
        names_sql = ", ".join(
            quote_sql_string(name)
            for name, totals in required_totals.items()
            if total in totals
        )
        aggregates += build_aggregates([total], where=f"diagnostic IN ({names_sql})")
    member_columns = [
        F.expr(f"string({expr}) AS {identifier(name)}")
        for name, expr in member_exprs.items()
    ]
    return (
        source.unpivot("*", member_columns, "diagnostic", "member")
        .groupBy(*group_keys)
        .agg(*aggregates)
    )


def rank_totals(
    totals_df: DataFrame, rankings: Sequence[Ranking], group_by: Sequence[str]
) -> DataFrame:
    """Keep the top N rows of each ranking in the output of ``aggregate_ranking_totals``.

    Adds ``dimension``, ``rank``, ``value`` and ``display``. A group's single ``UNRANKED`` row is
    kept with a null value.
    """
    rules = {
        ranking.name: {
            "dimension": ranking.dimension,
            "descending": ranking.descending,
            "places": ranking.limit,
            "pattern": ranking.pattern,
        }
        for ranking in rankings
    }
    rule_schema = (
        "struct<dimension string, descending boolean, places int, pattern string>"
    )
    values_df = totals_df.withColumns(
        {
            "_rule": lookup_literal(rules, rule_schema, "diagnostic"),
            "value": formula_value_by_name(
                {ranking.name: ranking.formula for ranking in rankings}, "diagnostic"
            ),
        }
    )
    value_order = F.expr("if(_rule.descending, -value, value)").asc_nulls_last()
    limit = max(ranking.limit for ranking in rankings)
    ranked_df = top_n_per_group(
        values_df,
        [*group_by, "diagnostic"],
        [value_order, F.asc_nulls_last("member")],
        limit,
    )
    display_value = display("value", F.col("_rule.pattern"))
    return (
        ranked_df.filter("_rule IS NULL OR rank <= _rule.places")
        .withColumns({"dimension": F.col("_rule.dimension"), "display": display_value})
        .drop("_rule")
    )


def diagnostics(
    view: View, rankings: Sequence[Ranking], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute multiple rankings within each group in a single scan of a view.

    Returns the ``group_by`` columns, ``diagnostic``, ``dimension``, ``rank``, ``member`` (as a
    string), ``value`` and ``display``.
    """
    ranked_df = rank_totals(
        aggregate_ranking_totals(view, rankings, group_by), rankings, group_by
    )
    return ranked_df.select(
        *group_by, "diagnostic", "dimension", "rank", "member", "value", "display"
    )


def collect_contributors() -> Column:
    """Aggregate the ``rank_totals`` rows with a non-null value into a sorted array."""
    contributor_struct = "struct(diagnostic, rank, member, value, display)"
    return F.expr(
        f"sort_array(collect_list({contributor_struct}) FILTER (WHERE value IS NOT NULL))"
    )


def format_contributor(member: Column | str, display_value: Column | str) -> Column:
    """Format a contributor as 'A (x)'."""
    return format_template("%s (%s)", member, display_value)


def format_contributors(contributors: Column) -> Column:
    """Format an array of contributors as 'A (x), B (y)', or null if it is empty."""
    return _join_with_commas(
        F.transform(contributors, lambda c: format_contributor(c.member, c.display))
    )


def format_members(contributors: Column) -> Column:
    """Format an array of contributors as 'A, B', or null if it is empty."""
    return _join_with_commas(
        F.transform(contributors, lambda c: fill_null_text(c.member))
    )


def format_headline(
    label: Column | str, member: Column, display_value: Column
) -> Column:
    """Format a headline as 'Label: A (x)', or null if ``display_value`` is null.

    A ``str`` label is treated as a literal, not a column name.
    """
    text = format_template(
        "%s: %s", F.lit(label), format_contributor(member, display_value)
    )
    return F.when(display_value.isNotNull(), text)


def _aggregate_remote_ranking_totals(
    view: View,
    rankings: Sequence[Ranking],
    group_by: Sequence[str],
    unranked_formulas: Sequence[Formula],
    unranked_by: str | None,
) -> DataFrame:
    """Query a remote view once per ranking, so that only one row per member is transferred."""
    dfs = [
        aggregate_totals(
            view, [ranking.formula], [*dict.fromkeys([*group_by, ranking.dimension])]
        ).withColumns(
            {
                "diagnostic": F.lit(ranking.name),
                "member": F.col(ranking.dimension).cast("string"),
            }
        )
        for ranking in rankings
    ]
    if unranked_formulas:
        totals_df = aggregate_totals(
            view,
            unranked_formulas,
            [*group_by, unranked_by] if unranked_by else group_by,
        )
        labels = {"diagnostic": F.lit(UNRANKED), "member": F.expr("string(NULL)")}
        dfs.append(totals_df.withColumns(labels))
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return union_df.drop(
        *{ranking.dimension for ranking in rankings}.difference(group_by)
    )


def _join_with_commas(strings: Column) -> Column:
    return F.when(F.size(strings) > 0, F.array_join(strings, ", "))
