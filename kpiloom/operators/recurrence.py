"""Per-group event recurrence, with skew handling for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kpiloom.operators.joins import lookup_join
from kpiloom.operators.running import BLOCK_COLUMN, range_partition_into_blocks
from kpiloom.storage.folders import checkpoint

# High enough that a bucket of non-skewed groups stays well below half a shuffle partition.
HASH_BUCKETS_PER_PARTITION = 8


def with_recurrence_columns(
    events_df: DataFrame,
    group_by: Sequence[str],
    date_column: str,
    id_column: str,
    lookback_days: int,
) -> DataFrame:
    """Add columns relating each event to earlier events in its group, by date and unique id.

    Adds ``previous_id``, ``days_since`` the previous event, and ``recent_count``, the number of
    earlier events within ``lookback_days``. The group, date and id columns must not be null.

    Non-skewed groups are shuffled once, without splitting. Skewed groups are range-partitioned into
    blocks of bounded size and windowed per block. Only the first group in a block can have started
    in an earlier one, so the state carried between blocks is small.
    """
    # Use the windows' day and id columns throughout, so that no shuffle includes them twice.
    other_columns = [
        name for name in events_df.columns if name not in (date_column, id_column)
    ]
    day = F.unix_date(date_column).alias("_day")
    event_id = F.col(id_column).alias("_id")
    df = checkpoint(events_df.select(*other_columns, day, event_id))
    is_skewed = _is_in_skewed_bucket(df, group_by)
    non_skewed_df = _with_local_recurrence(
        df.filter(~is_skewed), group_by, lookback_days
    )

    blocks_df = range_partition_into_blocks(
        df.filter(is_skewed), [*group_by, "_day", "_id"]
    )
    carryover_df = checkpoint(
        _compute_block_carryover(blocks_df, group_by, lookback_days)
    )
    joined_df = lookup_join(
        blocks_df, carryover_df, [*group_by, "_day", BLOCK_COLUMN], "left", spread="_id"
    )
    skewed_df = _with_local_recurrence(
        joined_df, [*group_by, BLOCK_COLUMN], lookback_days
    ).withColumns(
        {
            "previous_id": F.coalesce("previous_id", "_previous._id"),
            "days_since": F.coalesce(
                "days_since", F.col("_day") - F.col("_previous._day")
            ),
            "recent_count": F.col("recent_count") + F.zeroifnull("_recent"),
        }
    )
    return (
        non_skewed_df.unionByName(skewed_df.select(non_skewed_df.columns))
        .withColumns(
            {date_column: F.date_from_unix_date("_day"), id_column: F.col("_id")}
        )
        .select(*events_df.columns, "previous_id", "days_since", "recent_count")
    )


def _is_in_skewed_bucket(df: DataFrame, group_by: Sequence[str]) -> Column:
    """Return a predicate for rows whose hash bucket would fill at least half a shuffle partition.

    Rows are counted per hash bucket because there can be almost as many groups as rows. Small
    groups that share a bucket with a skewed group therefore match too.
    """
    num_partitions = df.sparkSession._jconf.numShufflePartitions()
    bucket = F.pmod(F.xxhash64(*group_by), num_partitions * HASH_BUCKETS_PER_PARTITION)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_sizes.values()) / num_partitions / 2
    return bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size >= skew_threshold
        ]
    )


def _with_local_recurrence(
    df: DataFrame, group_by: Sequence[str], lookback_days: int
) -> DataFrame:
    event_window = Window.partitionBy(*group_by).orderBy("_day", "_id")
    expired_count = F.count("*").over(_window_older_than(lookback_days, group_by))
    return df.withColumns(
        {
            "previous_id": F.lag("_id").over(event_window),
            "days_since": F.col("_day") - F.lag("_day").over(event_window),
            "recent_count": F.row_number().over(event_window) - 1 - expired_count,
        }
    )


def _compute_block_carryover(
    blocks_df: DataFrame, group_by: Sequence[str], lookback_days: int
) -> DataFrame:
    """Compute the previous event and recent count carried over from earlier blocks.

    Returns one row per group, day and block, for the groups that come first in any block.
    """
    # One row per block, which bounds the broadcast size.
    first_groups_df = (
        blocks_df.groupBy(BLOCK_COLUMN)
        .agg(F.min(F.struct(*group_by)).alias("group"))
        .select("group.*")
    )
    daily_counts_df = (
        blocks_df.join(F.broadcast(first_groups_df), list(group_by), "left_semi")
        .groupBy(*group_by, "_day", BLOCK_COLUMN)
        .agg(F.expr("count(*) AS n"), F.expr("max(_id) AS _id"))
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(BLOCK_COLUMN).rangeBetween(
        Window.unboundedPreceding, -1
    )
    recent_count = F.sum("n").over(preceding_window) - F.zeroifnull(
        F.sum("n").over(_window_older_than(lookback_days, group_by))
    )
    return daily_counts_df.select(
        *group_by,
        "_day",
        BLOCK_COLUMN,
        F.lag(F.struct("_day", "_id"))
        .over(group_window.orderBy("_day", BLOCK_COLUMN))
        .alias("_previous"),
        F.greatest(recent_count, F.lit(0)).alias("_recent"),
    )


def _window_older_than(days: int, group_by: Sequence[str]) -> WindowSpec:
    day_window = Window.partitionBy(*group_by).orderBy("_day")
    return day_window.rangeBetween(Window.unboundedPreceding, -days - 1)
