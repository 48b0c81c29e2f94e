"""Rate analysis: change attribution, hotspot detection, drill-down and factor fitting.

Each operator first aggregates the view to counts of ``cases`` and flagged ``hits`` per combination
of dimension members. Later steps scale with dimension cardinality rather than row count.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant
from kpiloom.functions.numbers import exact_product, ratio
from kpiloom.operators.joins import lookup_join
from kpiloom.operators.kpis import group_by_each_dimension
from kpiloom.operators.periods import DAYS_PER_WEEK, filter_last_n_days
from kpiloom.operators.rankings import top_n_per_group
from kpiloom.storage.folders import checkpoint


def count_cases_and_hits(
    view: DataFrame, flag_column: str, group_by: Sequence[str]
) -> DataFrame:
    """Return each group's row count as ``cases`` and the sum of a 0/1 flag as ``hits``."""
    return view.groupBy(*group_by).agg(
        F.count("*").alias("cases"), F.sum(flag_column).alias("hits")
    )


def attribute_rate_change(
    view: DataFrame,
    flag_column: str,
    dimensions: Sequence[str],
    date_column: str,
    window_days: int = DAYS_PER_WEEK,
    as_of: date | None = None,
) -> DataFrame:
    """Decompose the latest change in a rate into mix and rate effects per dimension member.

    The effects within a dimension sum to the total change. The result is empty if the previous
    window has no data.
    """
    period_filters = {
        "previous": f"days_ago >= {window_days}",
        "current": f"days_ago < {window_days}",
    }
    dimension_window = Window.partitionBy("dimension")
    weights, rates = [], []
    for period, condition in period_filters.items():
        cases = F.count_if(F.expr(condition))
        weights.append(
            ratio(cases, F.sum(cases).over(dimension_window)).alias(f"{period}_weight")
        )
        rates.append(
            F.avg(F.when(F.expr(condition), F.col(flag_column))).alias(f"{period}_rate")
        )
    recent_df = filter_last_n_days(view, date_column, 2 * window_days, as_of)
    member_stats_df = group_by_each_dimension(recent_df, dimensions).agg(
        *weights, *rates
    )

    old_weight = F.col("previous_weight")
    new_weight = F.col("current_weight")
    old_rate = F.coalesce("previous_rate", "current_rate")
    new_rate = F.coalesce("current_rate", "previous_rate")
    return member_stats_df.filter(old_weight.isNotNull()).withColumns(
        {
            "mix_effect": (new_weight - old_weight) * (old_rate + new_rate) / 2,
            "rate_effect": (new_rate - old_rate) * (old_weight + new_weight) / 2,
        }
    )


def find_hotspots(
    view: DataFrame,
    flag_column: str,
    dimensions: Sequence[str],
    min_cases: int,
    min_rate: float,
) -> DataFrame:
    """Find cross-dimension member pairs whose rate exceeds ``min_rate`` and both marginal rates.

    Returns ``dimension_a``, ``value_a``, ``dimension_b``, ``value_b``, ``cases``, ``rate``,
    ``rate_a``, ``rate_b`` and the ``lift`` over the view's overall rate.
    """
    pairs = [
        {"dimension_a": a, "place_a": i, "dimension_b": b, "place_b": j}
        for (i, a), (j, b) in combinations(enumerate(dimensions), 2)
    ]
    pair_schema = (
        "struct<dimension_a string, place_a int, dimension_b string, place_b int>"
    )
    counts_df = (
        count_cases_and_hits(view, flag_column, dimensions)
        .select("cases", "hits", _members(dimensions).alias("members"))
        .select("*", F.inline(constant(pairs, f"array<{pair_schema}>")))
        .selectExpr("*", "members[place_a] AS value_a", "members[place_b] AS value_b")
        .groupBy("dimension_a", "value_a", "dimension_b", "value_b")
        .agg(*_sum_cases_and_hits())
    )
    # Each dimension pair covers all rows, so its counts sum to the marginal and grand totals.
    pair_keys = ["dimension_a", "dimension_b"]
    scopes = {
        "all": pair_keys,
        "a": [*pair_keys, "value_a"],
        "b": [*pair_keys, "value_b"],
    }
    for scope, keys in scopes.items():
        window = Window.partitionBy(*keys)
        counts_df = counts_df.withColumns(
            {
                f"{column}_{scope}": F.sum(column).over(window)
                for column in ("cases", "hits")
            }
        )
    rate = ratio("hits", "cases")
    exceeds_marginals = (_scaled_excess_hits("a") > 0) & (_scaled_excess_hits("b") > 0)
    return counts_df.filter(
        (F.col("cases") >= min_cases) & (rate > min_rate) & exceeds_marginals
    ).select(
        "dimension_a",
        "value_a",
        "dimension_b",
        "value_b",
        "cases",
        rate.alias("rate"),
        ratio("hits_a", "cases_a").alias("rate_a"),
        ratio("hits_b", "cases_b").alias("rate_b"),
        ratio(rate, ratio("hits_all", "cases_all")).alias("lift"),
    )


def drill_down(
    view: DataFrame,
    flag_column: str,
    root_column: str,
    dimensions: Sequence[str],
    min_cases: int,
) -> DataFrame:
    """Greedily drill down from each ``root_column`` value to the member with the most excess hits.

    Returns ``root_column``, a 1-based ``step``, ``dimension``, ``member``, ``cases``, ``hits`` and
    ``excess``. A dimension already on a path is constant within that segment and has no excess,
    so it cannot be selected again and there is at most one step per dimension.
    """
    counts_df = checkpoint(
        count_cases_and_hits(view, flag_column, [root_column, *dimensions])
    )
    dimension_pos = F.array_position(
        constant(list(dimensions), "array<string>"), F.col("dimension")
    )
    matches_path = F.forall(
        "path", lambda step: F.get(_members(dimensions), step.place) == step.member
    )
    # Summing over the members of any single dimension gives the totals of the current segment.
    segment_totals = {
        f"{column}_pocket": F.sum(F.when(dimension_pos == 1, F.col(column))).over(
            Window.partitionBy(root_column)
        )
        for column in ("cases", "hits")
    }
    scaled_excess = _scaled_excess_hits("pocket")
    is_eligible = F.expr(f"member IS NOT NULL AND cases >= {min_cases}") & (
        scaled_excess > 0
    )
    order_by = [scaled_excess.desc(), dimension_pos, "member"]
    extended_path = F.array_append(
        "path", F.struct((dimension_pos - 1).cast("int").alias("place"), "member")
    )

    segments_df = counts_df.withColumn(
        "path", constant([], "array<struct<place int, member string>>")
    )
    step_dfs = []
    for _ in dimensions:
        candidates_df = group_by_each_dimension(
            segments_df, dimensions, [root_column, "path"]
        ).agg(*_sum_cases_and_hits())
        eligible_df = candidates_df.withColumns(segment_totals).filter(is_eligible)
        best_df = top_n_per_group(eligible_df, [root_column], order_by, 1)
        step_dfs.append(checkpoint(best_df.withColumn("path", extended_path)))
        if step_dfs[-1].isEmpty():
            break
        paths_df = step_dfs[-1].select(root_column, "path")
        segments_df = lookup_join(
            counts_df, paths_df, [root_column], spread="cases", null_safe=True
        ).filter(matches_path)
    return reduce(DataFrame.unionByName, step_dfs).select(
        root_column,
        F.size("path").alias("step"),
        "dimension",
        "member",
        "cases",
        "hits",
        ratio(scaled_excess, "cases_pocket").alias("excess"),
    )


def fit_rate_factors(
    view: DataFrame, flag_column: str, dimensions: Sequence[str], num_iterations: int
) -> DataFrame:
    """Fit rate = overall rate x one factor per dimension, by iterative proportional fitting.

    Each iteration updates the dimensions in turn, using the latest factors of the others. Returns
    ``dimension``, ``member``, ``cases``, ``hits`` and ``factor``.
    """
    counts_df = checkpoint(count_cases_and_hits(view, flag_column, dimensions))
    overall_rate = counts_df.agg(ratio(F.sum("hits"), F.sum("cases"))).scalar()
    factors = {dimension: f"{dimension}_factor" for dimension in dimensions}
    updates = {}
    for dimension, factor in factors.items():
        member_window = Window.partitionBy(dimension)
        other_factors = (F.col(other) for other in factors.values() if other != factor)
        expected_hits = F.sum(
            prod(other_factors, start=F.col("plain_expectation"))
        ).over(member_window)
        observed_hits = F.sum("hits").over(member_window)
        updates[factor] = F.when(
            observed_hits > 0, ratio(observed_hits, expected_hits)
        ).otherwise(0.0)

    fitted_df = counts_df.withColumn("plain_expectation", F.col("cases") * overall_rate)
    fitted_df = fitted_df.withColumns({factor: F.lit(1.0) for factor in updates})
    for _ in range(num_iterations):
        for factor, update in updates.items():
            fitted_df = fitted_df.withColumn(factor, update)
        fitted_df = checkpoint(fitted_df)

    member_factor = F.coalesce(
        *(
            F.when(F.col("dimension") == name, F.col(factor))
            for name, factor in factors.items()
        )
    )
    return group_by_each_dimension(fitted_df, dimensions).agg(
        *_sum_cases_and_hits(), F.max(member_factor).alias("factor")
    )


def _sum_cases_and_hits() -> list[Column]:
    return [F.expr("sum(cases) AS cases"), F.expr("sum(hits) AS hits")]


def _members(dimensions: Sequence[str]) -> Column:
    return F.array(*(F.call_function("string", dimension) for dimension in dimensions))


def _scaled_excess_hits(scope: str) -> Column:
    """Return observed minus expected hits at the rate of the enclosing ``scope``.

    The difference is multiplied by the scope's case count so that it stays an integer.
    """
    return exact_product("hits", f"cases_{scope}") - exact_product(
        "cases", f"hits_{scope}"
    )
