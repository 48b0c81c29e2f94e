"""Deterministic stratified sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.operators.joins import lookup_join
from kpiloom.operators.rankings import top_n_per_group
from kpiloom.storage.folders import checkpoint

# Rows are pre-filtered to the sample size plus this many standard deviations, which keeps the
# shuffle small while making an undersized sample extremely unlikely.
OVERSAMPLING_STDDEVS = 10
SAMPLE_HASH_BITS = 53


def file_position_hash() -> Column:
    """Hash a row's source file and row index to distinguish otherwise identical rows."""
    return F.xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )


def stratified_sample(
    df: DataFrame,
    group_by: Sequence[str],
    sample_size: int,
    id_columns: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, keeping smaller groups in full.

    Rows are selected by a hash of ``id_columns``, which must form a unique key, so the sample is
    deterministic across runs and task retries. Adds ``population``, ``sampled`` and their ratio,
    the row's sampling ``weight``.
    """
    strata_df = checkpoint(df.groupBy(*group_by).agg(F.expr("count(*) AS population")))
    uniform_hash = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *id_columns), 64 - SAMPLE_HASH_BITS
        )
        / 2**SAMPLE_HASH_BITS
    )
    oversample_size = sample_size + OVERSAMPLING_STDDEVS * (
        math.sqrt(sample_size) + OVERSAMPLING_STDDEVS
    )
    joined_df = lookup_join(
        df.withColumn("_draw", uniform_hash),
        strata_df,
        group_by,
        spread="_draw",
        null_safe=True,
    )
    sample_df = top_n_per_group(
        joined_df.filter(f"_draw * population < {oversample_size}"),
        group_by,
        ["_draw"],
        sample_size,
    )
    sampled_count = F.count("*").over(Window.partitionBy(*group_by))
    return (
        sample_df.withColumn("sampled", sampled_count)
        .withColumn("weight", F.expr("population / sampled"))
        .drop("_draw", "rank", *id_columns)
    )
