"""Build a KPI cube with an exact distinct count, without replicating IDs for each grouping set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.operators.kpis import Formulas, kpi_columns, merging, aggregate_totals


def cube_with_distinct(
    df: DataFrame,
    formulas: Formulas,
    dimensions: Sequence[str],
    id_column: str,
    output: str,
) -> DataFrame:
    """Compute KPIs and the distinct non-null ID count for every subset of the string dimensions.

    ``grouped_by`` lists a row's grouping dimensions, or is 'total'. A plain ``cube`` with a distinct
    count shuffles each ID once per grouping set. Here each ID is shuffled once, to collect the
    dimension combinations it occurs in. IDs with the same combinations are then counted together,
    and only those counts are exploded. The set collected per ID is bounded by the number of
    combinations, not by its row count.
    """
    combination = F.array(*dimensions)
    totals_df = aggregate_totals(df, formulas.values(), dimensions)
    totals_df = totals_df.withColumn("combinations", F.array(combination)).drop(
        *dimensions
    )
    id_counts_df = (
        df.filter(F.isnotnull(id_column))
        .groupBy(id_column)
        .agg(F.sort_array(F.collect_set(combination)).alias("combinations"))
        .groupBy("combinations")
        .count()
    )
    # Bit i of the subset bitmask is set when grouping by dimension i. Cells are deduplicated so
    # that an ID is counted once in each.
    cells_sql = """array_distinct(transform(combinations, members ->
        transform(members, (member, i) -> if(getbit(subset, i) = 1, member, NULL))))"""
    cube_df = (
        totals_df.unionByName(id_counts_df, allowMissingColumns=True)
        .withColumn(
            "subset", F.expr(f"explode(sequence(0, {2 ** len(dimensions) - 1}))")
        )
        .withColumn("cell", F.expr(f"explode({cells_sql})"))
        .groupBy("subset", "cell")
        .agg(*merging(formulas.values()), F.zeroifnull(F.sum("count")).alias(output))
    )
    grouping_names = (
        F.when(F.expr(f"getbit(subset, {i}) = 1"), name)
        for i, name in enumerate(dimensions)
    )
    grouped_by = F.when(F.expr("subset = 0"), "total").otherwise(
        F.concat_ws(",", *grouping_names)
    )
    return cube_df.select(
        grouped_by.alias("grouped_by"),
        *(F.get("cell", i).alias(name) for i, name in enumerate(dimensions)),
        *kpi_columns(cube_df, formulas),
        output,
    )
