"""Data quality: detect rows that a load or join would drop, and profile columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.dates import is_day_first, parse_day_first
from kpiloom.functions.literals import create_literal_df
from kpiloom.operators.joins import Star


def count_dimension_matches(fact_df: DataFrame, star: Star) -> DataFrame:
    """Add ``<key>_matches``, the number of matching rows in each dimension, or null if none.

    Every fact row is kept exactly once.
    """
    match_counts = {
        key: dimension_df.groupBy(key).agg(F.count("*").alias(f"{key}_matches"))
        for key, dimension_df in star.dimensions.items()
    }
    return star.replacing(**match_counts).join(fact_df, "left")


def find_unmatched_rows(
    fact_df: DataFrame, star: Star, key_labels: Mapping[str, str]
) -> DataFrame:
    """Return the fact rows an inner star join would drop, with the first reason as ``outcome``.

    ``key_labels`` maps each join key to a label, in order of precedence. The outcome is
    'missing <label>' for a null key and 'unknown <label>' for a key with no match.
    """
    outcome = F.coalesce(
        *(
            F.when(F.isnull(key), f"missing {label}").when(
                F.isnull(f"{key}_matches"), f"unknown {label}"
            )
            for key, label in key_labels.items()
        )
    )
    match_counts_df = count_dimension_matches(fact_df, star)
    return match_counts_df.select(*fact_df.columns, outcome.alias("outcome")).filter(
        "outcome IS NOT NULL"
    )


def date_validation_error(date_str: Column) -> Column:
    """Return the reason a string is not a valid dd-MM-yyyy date, or null if it is valid."""
    return (
        F.when(date_str.isNull() | (date_str == ""), "missing date")
        .when(~is_day_first(date_str), "wrong format")
        .when(parse_day_first(date_str).isNull(), "impossible date")
    )


def with_failed_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Add ``problems``, the names of the checks whose failure condition is true for the row."""
    failed_checks = (F.when(condition, name) for name, condition in checks.items())
    return df.withColumn("problems", F.array_compact(F.array(*failed_checks)))


def profile_columns(
    view: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per column with exact row, null, distinct and most-frequent-value counts.

    Measures also get their minimum and maximum. Value frequencies are computed in a single pass,
    using each column's original data type.
    """
    columns = [*dimensions, *measures]
    column_name = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in columns)
    )
    numeric_value = F.coalesce(*(F.col(column).cast("double") for column in measures))
    has_value = F.coalesce(
        *(F.col(column).cast("string") for column in columns)
    ).isNotNull()
    frequencies_df = (
        view.groupingSets([[column] for column in columns], *columns)
        .agg(column_name.alias("column_name"), F.expr("count(*) AS n"))
        .select(
            "column_name",
            "n",
            has_value.alias("has_value"),
            numeric_value.alias("number"),
        )
    )
    # Add a zero count per column so that every column is profiled even if the view is empty.
    zero_counts = ({"column_name": column, "n": 0} for column in columns)
    zeros_df = create_literal_df(
        view.sparkSession, zero_counts, "struct<column_name string, n bigint>"
    )
    frequencies_df = frequencies_df.unionByName(zeros_df, allowMissingColumns=True)
    role = F.when(F.col("column_name").isin(*measures), "measure").otherwise(
        "dimension"
    )
    return frequencies_df.groupBy("column_name", role.alias("role")).agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(if(has_value, 0, n)) AS null_count"),
        F.expr("count_if(has_value) AS distinct_count"),
        F.expr("max(if(has_value, n, 0)) AS top_count"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
    )
