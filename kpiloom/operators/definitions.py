"""Table-driven KPI definitions, so that KPIs can be added without a code change or release.

Each definition is a row with ``metric``, ``domain``, ``kpi_type``, ``source_column`` and ``formula``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.literals import lookup_literal
from kpiloom.functions.text import format_template
from kpiloom.model import ROWS, Formula, KpiModel, Total, aggregate
from kpiloom.model.definition import KPI_TYPES
from kpiloom.operators.kpis import compute_kpis_long

UNDECLARED_COLUMN_MESSAGE = "Column '%s' is not declared."


def validate_definitions(
    definitions_df: DataFrame, models: Sequence[KpiModel]
) -> DataFrame:
    """Add a ``problem`` column with the validation error, or null if the definition is valid.

    Valid definitions also get ``terms``: either a single aggregate, or a numerator and denominator.
    """
    columns_by_domain = {
        model.domain: {
            "grain": model.grain_column,
            "columns": [*model.measures, *model.flags],
        }
        for model in models
    }
    parsed_df = definitions_df.withColumns(
        {
            "_source": lookup_literal(
                columns_by_domain,
                "struct<grain string, columns array<string>>",
                "domain",
            ),
            "_operands": F.expr("transform(split(formula, '/'), name -> trim(name))"),
        }
    )
    is_calculated = F.expr("kpi_type = 'calculated'")
    undeclared_sql = (
        "array_remove(array_except(_operands, _source.columns), _source.grain)"
    )
    first_undeclared = F.get(F.expr(undeclared_sql), 0)
    is_missing_column = F.expr("""kpi_type IN ('sum', 'average', 'rate')
        AND array_contains(_source.columns, source_column) IS NOT TRUE""")
    is_known_type = F.col("kpi_type").isin(*KPI_TYPES).eqNullSafe(True)
    validation_error = (
        F.when(
            F.isnull("_source"),
            format_template("Domain '%s' has no data source.", "domain"),
        )
        .when(~is_known_type, format_template("KPI type '%s' is unknown.", "kpi_type"))
        .when(
            is_missing_column,
            format_template(UNDECLARED_COLUMN_MESSAGE, "source_column"),
        )
        .when(
            is_calculated & F.expr("array_size(_operands) IS DISTINCT FROM 2"),
            format_template("Formula '%s' is not of the form 'a / b'.", "formula"),
        )
        .when(
            is_calculated & first_undeclared.isNotNull(),
            format_template(UNDECLARED_COLUMN_MESSAGE, first_undeclared),
        )
    )
    terms = F.expr("""CASE WHEN problem IS NOT NULL THEN NULL
            WHEN kpi_type = 'count' THEN array('rows')
            WHEN kpi_type = 'sum' THEN array('total ' || source_column)
            WHEN kpi_type = 'calculated' THEN transform(_operands, name -> 'total ' || name)
            ELSE array('mean ' || source_column) END""")
    validated_df = parsed_df.withColumn("problem", validation_error).withColumn(
        "terms", terms
    )
    return validated_df.drop("_source", "_operands")


def evaluate_definitions(
    validated_df: DataFrame, views: Mapping[KpiModel, DataFrame]
) -> DataFrame:
    """Add ``value`` and an ``outcome`` of 'ok', 'no data' or 'invalid' to validated definitions.

    Each view is scanned once to compute the few aggregates its model allows, regardless of the
    number of definitions. Only these aggregates are broadcast, as one map per domain.
    """
    aggregates_df = reduce(
        DataFrame.unionByName,
        (
            compute_kpis_long(view, _get_allowed_terms(model)).select(
                F.lit(model.domain).alias("domain"),
                F.expr(
                    "map_from_entries(collect_list(struct(metric, value))) AS _figures"
                ),
            )
            for model, view in views.items()
        ),
    )
    value_sql = """if(array_size(terms) = 2,
        try_divide(_figures[terms[0]], _figures[get(terms, 1)]), _figures[terms[0]])"""
    outcome_sql = """CASE WHEN problem IS NOT NULL THEN 'invalid'
        WHEN value IS NULL THEN 'no data' ELSE 'ok' END"""
    return (
        validated_df.join(F.broadcast(aggregates_df), "domain", "left")
        .withColumn("value", F.expr(value_sql))
        .withColumn("outcome", F.expr(outcome_sql))
        .drop("terms", "_figures")
    )


def _get_allowed_terms(model: KpiModel) -> dict[str, Formula]:
    terms = {
        "rows": ROWS,
        f"total {model.grain_column}": Total("count", model.grain_column),
    }
    for column in (*model.measures, *model.flags):
        terms[f"total {column}"] = aggregate("SUM", column)
        terms[f"mean {column}"] = aggregate("AVG", column)
    return terms
