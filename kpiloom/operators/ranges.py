"""Date range aggregation using two index lookups per request.

A range join between requests and days would multiply each request by the length of its range.
Instead, the daily totals are indexed as a disjoint sparse table: at level k the calendar is split
into blocks of 2**k days, and each day stores the totals from itself to the boundary between its
block and the sibling block. A range crosses exactly one such boundary at the level of the highest
bit in which its endpoints differ, so its totals are obtained by merging the endpoints' entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.model.formulas import AGGREGATIONS, aggregate
from kpiloom.operators.joins import lookup_join
from kpiloom.operators.kpis import merge_totals_over_window, formula_value_by_name
from kpiloom.operators.periods import PLACEHOLDER_DATE, get_reporting_period
from kpiloom.storage.folders import checkpoint

# The index stores each measure in separate rows, so all aggregations use the same column, "x".
FORMULAS = {name: aggregate(name, "x") for name in AGGREGATIONS}

# Merge the partial aggregates of a range's two halves, either of which may be null.
MERGE_HALVES_EXPRS = (
    "zeroifnull(first.count_of_x) + zeroifnull(last.count_of_x) AS count_of_x",
    "coalesce(first.sum_of_x + last.sum_of_x, first.sum_of_x, last.sum_of_x) AS sum_of_x",
    "least(first.min_of_x, last.min_of_x) AS min_of_x",
    "greatest(first.max_of_x, last.max_of_x) AS max_of_x",
)


def aggregate_ranges(
    requests: DataFrame, view: DataFrame, date_column: str, measures: Sequence[str]
) -> DataFrame:
    """Return each request's ``valid`` flag and aggregate ``value`` over its inclusive date range.

    ``requests`` must have ``request_id``, ``aggregation``, ``measure_name``, ``start_date`` and
    ``end_date``. A null or reversed range matches no rows.
    """
    daily_df = checkpoint(_daily_totals(view, date_column, measures))
    first_date, last_date = get_reporting_period(daily_df, "date").first()
    num_days = (last_date - first_date).days + 1 if first_date else 0
    origin = F.lit(first_date or PLACEHOLDER_DATE)
    numbered_df = daily_df.withColumn("day", F.datediff("date", origin))
    index_df = checkpoint(_build_range_index(numbered_df, ["*", *measures], num_days))

    keyed_df = _with_range_lookup_keys(requests, origin, num_days)
    for endpoint in ("first", "last"):
        lookup_df = index_df.withColumnsRenamed(
            {"day": f"{endpoint}_day", "totals": endpoint}
        )
        join_keys = ["measure_name", "level", f"{endpoint}_day"]
        keyed_df = lookup_join(
            keyed_df, lookup_df, join_keys, "left", spread="request_id", fixed_size=True
        )
    is_measure_agg = F.col("aggregation").isin(*AGGREGATIONS) & F.col(
        "measure_name"
    ).isin(*measures)
    is_valid = (
        is_measure_agg | F.expr("aggregation = 'COUNT' AND measure_name = '*'")
    ).eqNullSafe(True)
    merged_df = keyed_df.select(
        "*", is_valid.alias("valid"), *map(F.expr, MERGE_HALVES_EXPRS)
    )
    value = F.when(F.col("valid"), formula_value_by_name(FORMULAS, "aggregation"))
    return merged_df.select("request_id", "valid", value.alias("value"))


def _daily_totals(
    view: DataFrame, date_column: str, measures: Sequence[str]
) -> DataFrame:
    values = {"*": F.lit(1)} | {measure: F.col(measure) for measure in measures}
    totals = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(value).alias("count_of_x"),
            F.sum(value).alias("sum_of_x"),
            F.min(value).cast("double").alias("min_of_x"),
            F.max(value).cast("double").alias("max_of_x"),
        )
        for name, value in values.items()
    ]
    daily_df = view.groupBy(F.to_date(date_column).alias("date")).agg(
        F.array(*totals).alias("totals")
    )
    return daily_df.select("date", F.inline("totals"))


def _build_range_index(
    daily_df: DataFrame, measures: Sequence[str], num_days: int
) -> DataFrame:
    max_level = max(num_days - 1, 1).bit_length() - 1
    spine_df = (
        daily_df.sparkSession.range(num_days)
        .selectExpr("int(id) AS day", f"explode(sequence(0, {max_level})) AS level")
        .withColumn("measure_name", F.explode(F.lit(list(measures))))
    )
    boundary_window = (
        Window.partitionBy("measure_name", "level", F.expr("shiftright(day, level)"))
        .orderBy(F.expr("if(getbit(day, level) = 1, day, -day)"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = merge_totals_over_window(FORMULAS.values(), boundary_window)
    index_df = spine_df.join(daily_df, ["measure_name", "day"], "left").withColumns(
        running_totals
    )
    return index_df.select(
        "measure_name", "level", "day", F.struct(*running_totals).alias("totals")
    )


def _with_range_lookup_keys(
    requests: DataFrame, origin: Column, num_days: int
) -> DataFrame:
    """Add the join keys ``level``, ``first_day`` and ``last_day``; an unneeded day key is null."""
    first_day = F.greatest(F.datediff("start_date", origin), F.lit(0))
    last_day = F.least(F.datediff("end_date", origin), F.lit(num_days - 1))
    is_valid_range = F.expr("start_date <= end_date")
    return requests.withColumns(
        {
            "first_day": F.when(is_valid_range & (first_day <= last_day), first_day),
            "last_day": F.when(is_valid_range & (first_day < last_day), last_day),
            "level": F.length(F.bin(first_day.bitwiseXOR(last_day))) - 1,
        }
    )
