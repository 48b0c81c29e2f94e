"""Running sums and exact quantiles that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant, create_literal_df
from kpiloom.storage.folders import checkpoint

BLOCK_COLUMN = "_block"


def range_partition_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks, numbered in sort order in ``BLOCK_COLUMN``.

    Range boundaries are sampled, so the result is checkpointed to keep the blocks consistent for
    all downstream consumers.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add each column's running sum (``running_<name>``) and group total (``group_<name>``).

    ``order_by`` must be unique within a group. Each block is summed independently, starting from
    an extra offset row that holds the sums of the group's preceding blocks.
    """
    blocks_df = range_partition_into_blocks(df, [*group_by, *order_by])
    sums_df = blocks_df.groupBy(*group_by, BLOCK_COLUMN).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets_df = (
        _grouped_block_offsets(sums_df, group_by, columns)
        if group_by
        else _global_block_offsets(sums_df, columns)
    )
    running_window = (
        Window.partitionBy(*group_by, BLOCK_COLUMN)
        .orderBy(F.desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_exprs = {
        f"running_{name}": F.sum(name).over(running_window) for name in columns
    }
    sum_exprs |= {
        f"group_{name}": F.first(f"group_{name}").over(running_window)
        for name in columns
    }
    return (
        blocks_df.unionByName(
            offsets_df.withColumn("_carried", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(sum_exprs)
        .filter("_carried IS NULL")
        .select(*df.columns, *sum_exprs)
    )


def cumulative_counts(
    df: DataFrame, group_by: Sequence[str], column: str, *aggregates: Column
) -> DataFrame:
    """Return the row counts ``n``, ``running_n`` and ``group_n`` per group and ``column`` value."""
    histogram_df = df.groupBy(*group_by, column).agg(
        F.expr("count(*) AS n"), *aggregates
    )
    return with_running_sums(histogram_df, group_by, [column], ["n"])


def value_at_rank(column: str, rank: Column) -> Column:
    """Aggregate ``cumulative_counts`` output to the value at a 1-based rank in ascending order."""
    return F.min(F.when(F.col("running_n") >= rank, F.col(column)))


def percentile(column: str, percent: int) -> Column:
    """Return the value at rank ``ceiling(percent * n / 100)``, without interpolation."""
    return value_at_rank(column, F.expr(f"({percent} * group_n + 99) DIV 100"))


def median(column: str) -> Column:
    """Return the middle value, or the mean of the two middle values, as a double."""
    lower = value_at_rank(column, F.expr("(group_n + 1) DIV 2"))
    upper = value_at_rank(column, F.expr("group_n DIV 2 + 1"))
    return (lower + upper).cast("double") / 2


def _grouped_block_offsets(
    sums_df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each block's sums with those of its group's preceding blocks and add group totals."""
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return sums_df.withColumns(
        {name: F.sum(name).over(preceding_window) for name in columns}
        | {f"group_{name}": F.sum(name).over(group_window) for name in columns}
    )


def _global_block_offsets(sums_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ungrouped block offsets and totals on the driver, from one row per partition."""
    offsets, running_sums = [], dict.fromkeys(columns)
    for block in sorted(sums_df.collect()):
        offsets.append({BLOCK_COLUMN: block[BLOCK_COLUMN], **running_sums})
        non_null_columns = (name for name in columns if block[name] is not None)
        running_sums |= {
            name: (running_sums[name] or 0) + block[name] for name in non_null_columns
        }
    schema = sums_df.schema.simpleString()
    grand_totals = constant(running_sums, schema)
    return create_literal_df(sums_df.sparkSession, offsets, schema).withColumns(
        {f"group_{name}": grand_totals[name] for name in columns}
    )
