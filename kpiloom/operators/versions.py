"""Deduplicate and upsert records that arrive repeatedly, as duplicates or corrected versions."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.operators.joins import (
    MIN_HOT_KEY_FRACTION,
    SaltingSpec,
    measure_size_bytes,
)
from kpiloom.operators.rankings import top_n_per_group
from kpiloom.storage.folders import checkpoint
from kpiloom.storage.id_ranges import IdRangeTable, LoadProfile

# Callback that receives rows before a load is committed, and again if the load is retried.
Consumer = Callable[[DataFrame], None]
# Target in-memory size per merge task, small enough to sort without spilling.
BYTES_PER_MERGE = 2**27


def get_latest_versions(
    df: DataFrame, keys: Sequence[str] = ("incident_id",), version: str = "loaded_at"
) -> DataFrame:
    """Return the latest version of each key. Duplicates are pruned before the shuffle."""
    return top_n_per_group(df, keys, [F.desc(version)], 1).drop("rank")


def get_month_end_versions(
    df: DataFrame, key: str = "incident_id", version: str = "loaded_at"
) -> DataFrame:
    """Return the versions that were current at a month end, with their validity intervals.

    A row is valid from the end of ``loaded_month`` (inclusive) to the end of ``replaced_month``
    (exclusive), which is null for the final version. Deduplicating to one version per month first
    bounds each key's window partition by the number of months.
    """
    with_month_df = df.withColumn("loaded_month", F.trunc(version, "month"))
    history_window = Window.partitionBy(key).orderBy("loaded_month")
    return get_latest_versions(
        with_month_df, [key, "loaded_month"], version
    ).withColumn("replaced_month", F.lead("loaded_month").over(history_window))


def upsert(
    target: IdRangeTable,
    load_df: DataFrame,
    load_id: int | None = None,
    version: str = "loaded_at",
) -> None:
    """Insert new ids into the target table and update rows for which the load has a later version.

    The operation is idempotent and independent of load order. Rows are shuffled and sorted only
    once: the task that selects an id's latest version also writes it.
    """
    if load_id is not None and target.has_applied(load_id):
        return
    key = target.id_column
    profile = target.profile(load_df)
    existing_df = target.rows_near(load_df, profile.buckets)
    num_tasks = max(
        math.ceil((measure_size_bytes(existing_df) + profile.size) / BYTES_PER_MERGE), 1
    )
    candidates_df = existing_df.unionByName(
        _deduplicate_hot_keys(load_df, profile, key, version, num_tasks)
    )
    merged_df = get_latest_versions(
        target.deal(load_df, candidates_df, num_tasks), ["bucket", key], version
    )
    target.replace_dealt(merged_df, load_id)


def upsert_with_changes(
    target: IdRangeTable,
    load_df: DataFrame,
    load_id: int,
    consumer: Consumer,
    version: str = "loaded_at",
) -> None:
    """Upsert a load and pass its changes to ``consumer``: ``sign`` 1 for new rows, -1 for replaced."""
    if target.has_applied(load_id):
        return
    row_struct = F.struct(*load_df.columns)
    existing_df = target.rows_near(load_df).withColumn("_stored", row_struct)
    old_new_df = checkpoint(
        existing_df.unionByName(load_df, allowMissingColumns=True)
        .groupBy(target.id_column)
        .agg(
            F.first("_stored", ignorenulls=True).alias("old"),
            F.max_by(row_struct, version).alias("new"),
        )
    )
    changed_df = old_new_df.filter(
        ~old_new_df["old"][version].eqNullSafe(old_new_df["new"][version])
    )
    changelog_df = changed_df.selectExpr("stack(2, 1, new, -1, old) AS (sign, changed)")
    consumer(changelog_df.filter("changed IS NOT NULL").select("changed.*", "sign"))
    target.replace_near(load_df, old_new_df.select("new.*"), load_id)


def process_unseen_versions(
    seen_table: IdRangeTable,
    load_df: DataFrame,
    load_id: int,
    consumer: Consumer,
    version: str = "loaded_at",
) -> None:
    """Pass deduplicated, unseen versions to ``consumer`` and record their (id, version) keys."""
    if seen_table.has_applied(load_id):
        return
    keys = [seen_table.id_column, version]
    seen_df = seen_table.rows_near(load_df.select(*keys))
    unseen_df = checkpoint(
        get_latest_versions(load_df, keys, version).join(seen_df, keys, "left_anti")
    )
    consumer(unseen_df.select(*load_df.columns))
    seen_table.replace_near(
        load_df, seen_df.unionByName(unseen_df.select(*keys)), load_id
    )


def _deduplicate_hot_keys(
    load_df: DataFrame, profile: LoadProfile, key: str, version: str, num_tasks: int
) -> DataFrame:
    """Keep only the latest version of ids frequent enough to skew a task; leave other rows as is.

    Only the profile's high-volume slots are searched, so a load without any needs no extra scan.
    """
    candidates_df = load_df.filter(
        profile.may_hold(max(MIN_HOT_KEY_FRACTION, 0.5 / num_tasks))
    )
    hot_key_hashes = (
        SaltingSpec.fit(candidates_df, key, num_tasks).hot_keys if num_tasks > 1 else []
    )
    if not hot_key_hashes:
        return load_df
    is_hot = F.xxhash64(key).isin(hot_key_hashes)
    return load_df.filter(~is_hot).unionByName(
        get_latest_versions(load_df.filter(is_hot), [key], version)
    )
