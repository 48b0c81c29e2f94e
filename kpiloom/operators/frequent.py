"""Find frequent items (heavy hitters) in a single pass, without shuffling the input rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch counters per value that could reach the minimum share. At this size, counts are never
# underestimated, and are overestimated by less than a seventh of that share.
COUNTERS_PER_CANDIDATE = 20

# Sketches are merged in two stages, so that no task receives one from every input partition.
MERGE_GROUPS = 256


def find_frequent_items(df: DataFrame, item: Column, min_share: float) -> DataFrame:
    """Return the values of ``item`` estimated to account for at least ``min_share`` of the rows.

    The result has ``item``, ``estimated_rows`` and the exact ``total_rows``, in at most
    ``2 / min_share`` rows. There are no false negatives.
    """
    num_counters = math.ceil(COUNTERS_PER_CANDIDATE / min_share)
    max_items = math.ceil(2 / min_share)
    sketches_df = (
        df.select(
            item.alias("item"), (F.spark_partition_id() % MERGE_GROUPS).alias("part")
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {num_counters}) sketch"),
            F.expr("count(*) seen"),
        )
    )
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items}) top"
        ),
        F.expr("sum(seen) total_rows"),
    )
    return merged_df.selectExpr(
        "inline(top) AS (item, estimated_rows)", "total_rows"
    ).filter(f"estimated_rows >= {min_share} * total_rows")
