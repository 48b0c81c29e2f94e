"""KPI computation: aggregate rows into totals, optionally merge them, then evaluate formulas.

All requested KPIs share a single aggregation with map-side partial aggregation.
Monetary values are summed as exact decimals and cast to double only in the last step.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from kpiloom.functions.literals import constant, identifier, quote_sql_string
from kpiloom.model.formulas import ROWS, Formula, Ratio, Total, totals_of

Formulas = Mapping[str, Formula]

# Maps each aggregate function to the function that merges its partial results.
MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}
DIMENSION_BATCH_SIZE = 5


class RemoteView(Protocol):
    """An external data source, such as a database, that supports aggregate pushdown."""

    schema: StructType
    columns: list[str]

    def totals(self, formulas: Iterable[Formula], by: Sequence[str]) -> DataFrame: ...

    def deriving(self, name: str, value: Column, source: str | None) -> Self: ...


View = DataFrame | RemoteView


def totalling(
    formulas: Iterable[Formula], prefix: str = "", where: str = ""
) -> list[Column]:
    """Build aggregate expressions for the formulas' totals, optionally filtered by ``where``."""
    return [
        _aliased_aggregate(_aggregate_sql(total), prefix + total.name, where)
        for total in totals_of(formulas)
    ]


def merging(
    formulas: Iterable[Formula], prefix: str = "", where: str = ""
) -> list[Column]:
    """Build aggregate expressions like ``totalling``, but for merging pre-aggregated totals."""
    return [
        _aliased_aggregate(_merge_sql(total), prefix + total.name, where)
        for total in totals_of(formulas)
    ]


def merge_totals_over_window(
    formulas: Iterable[Formula], window: WindowSpec, prefix: str = ""
) -> dict[str, Column]:
    """Return window expressions that merge pre-aggregated totals, keyed by column name."""
    totals = totals_of(formulas)
    return {
        prefix + total.name: F.expr(_merge_sql(total)).over(window) for total in totals
    }


def aggregate_totals(
    view: View, formulas: Iterable[Formula], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the totals that the formulas require, for each group."""
    if isinstance(view, DataFrame):
        return view.groupBy(*by).agg(*totalling(formulas))
    return view.totals(formulas, by)


def with_derived_column(
    view: View, name: str, value: Column, source: str | None
) -> View:
    """Add or replace a column whose ``value`` depends on at most one ``source`` column."""
    if isinstance(view, DataFrame):
        return view.withColumn(name, value)
    return view.deriving(name, value, source)


def group_by_each_dimension(
    df: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> GroupedData:
    """Unpivot the dimensions and group by ``by``, ``dimension`` and ``member`` in one pass."""
    return _unpivot_dimensions(df, dimensions).groupBy(*by, "dimension", "member")


def formula_value(formula: Formula, prefix: str = "") -> Column:
    """Evaluate a formula as a double from a row of totals."""
    return F.expr(f"double({_value(formula, prefix)})")


def formula_value_by_name(
    formulas: Formulas, name_col: str, prefix: str = ""
) -> Column:
    """Evaluate the formula named in ``name_col`` from a row of totals; null if none matches."""
    when_clauses = " ".join(
        f"WHEN {quote_sql_string(key)} THEN double({_value(formula, prefix)})"
        for key, formula in formulas.items()
    )
    return F.expr(
        f"CASE {identifier(name_col)} {when_clauses} END"
        if formulas
        else "double(NULL)"
    )


def kpi_columns(totals_df: DataFrame, formulas: Formulas) -> list[Column]:
    """Build one column per KPI from the totals: bigint for integer totals, otherwise double."""
    integer_cols = {
        field.name
        for field in totals_df.schema
        if isinstance(field.dataType, IntegralType)
    }
    columns = []
    for name, formula in formulas.items():
        data_type = (
            "bigint"
            if isinstance(formula, Total) and formula.name in integer_cols
            else "double"
        )
        columns.append(F.expr(f"{data_type}({_value(formula)}) AS {identifier(name)}"))
    return columns


def explode_metrics(names: Iterable[str]) -> Column:
    """Return a generator column with one row per name: ``position`` (1-based) and ``metric``."""
    entries = [
        {"position": position, "metric": name}
        for position, name in enumerate(names, start=1)
    ]
    return F.inline(constant(entries, "array<struct<position int, metric string>>"))


def compute_kpis_wide(
    view: View, formulas: Formulas, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with one column per KPI."""
    totals_df = aggregate_totals(view, formulas.values(), by)
    return totals_df.select(*by, *kpi_columns(totals_df, formulas))


def compute_kpis_long(
    view: View, formulas: Formulas, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and KPI, with ``position``, ``metric`` and ``value``.

    ``value`` is null if the KPI cannot be computed.
    """
    computable, _ = split_computable_formulas(view, formulas)
    totals_df = aggregate_totals(view, [ROWS, *computable.values()], by).select(
        "*", explode_metrics(formulas)
    )
    return totals_df.select(
        *by,
        "position",
        "metric",
        formula_value_by_name(computable, "metric").alias("value"),
    )


def compute_kpis_by_dimension(
    df: DataFrame, formulas: Formulas, dimensions: Sequence[str]
) -> DataFrame:
    """Return one row per ``dimension`` and ``member``, with one column per KPI.

    Rows are pre-aggregated by small grouping sets of adjacent dimensions, which have low
    cardinality. Only those partial totals are then unpivoted.
    """
    batch_size = math.ceil(
        len(dimensions) / math.ceil(len(dimensions) / DIMENSION_BATCH_SIZE)
    )
    grouping_sets = [
        list(dimensions[start : start + batch_size])
        for start in range(0, len(dimensions), batch_size)
    ]
    grouped_dimensions = F.array(
        *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    partial_totals_df = df.groupingSets(grouping_sets, *dimensions).agg(
        F.array_compact(grouped_dimensions).alias("_grouped"),
        *totalling(formulas.values()),
    )
    totals_df = (
        _unpivot_dimensions(partial_totals_df, dimensions)
        .filter("array_contains(_grouped, dimension)")
        .groupBy("dimension", "member")
        .agg(*merging(formulas.values()))
    )
    return totals_df.select("dimension", "member", *kpi_columns(totals_df, formulas))


def split_computable_formulas(
    view: View, formulas: Formulas
) -> tuple[dict, dict[str, str]]:
    """Validate formulas against the schema, returning the valid ones and errors for the rest.

    All KPIs share one aggregation, so a single missing column would otherwise fail them all.
    """
    column_types = {field.name.lower(): field.dataType for field in view.schema}
    errors = {}
    for name, formula in formulas.items():
        for total in (total for total in formula.totals if total.column):
            data_type = column_types.get(total.column.lower())
            if data_type is None:
                errors[name] = f"Column '{total.column}' is missing."
            elif total.function != "count" and not isinstance(data_type, NumericType):
                errors[name] = f"Column '{total.column}' is not numeric."
    return {
        name: formula for name, formula in formulas.items() if name not in errors
    }, errors


def _unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    string_cols = [
        F.expr(f"string({identifier(name)}) AS {identifier(name)}")
        for name in dimensions
    ]
    return df.unpivot("*", string_cols, "dimension", "member")


def _aliased_aggregate(aggregate_sql: str, alias: str, where: str) -> Column:
    filter_clause = f"FILTER (WHERE {where})" if where else ""
    return F.expr(f"{aggregate_sql} {filter_clause} AS {identifier(alias)}")


def _aggregate_sql(total: Total) -> str:
    return f"{total.function}({identifier(total.column) if total.column else '*'})"


def _merge_sql(total: Total) -> str:
    return f"{MERGE_FUNCTIONS[total.function]}({identifier(total.name)})"


def _value(formula: Formula, prefix: str = "") -> str:
    if isinstance(formula, Ratio):
        numerator = _value(formula.numerator, prefix)
        denominator = _value(formula.denominator, prefix)
        return f"try_divide(double({numerator}), double({denominator}))"
    total_col = identifier(prefix + formula.name)
    return f"coalesce({total_col}, 0)" if formula.function == "count" else total_col
