"""Robust per-group baselines using iterative outlier removal (sigma clipping)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.moments import Moments
from kpiloom.functions.numbers import exact_product
from kpiloom.operators.joins import lookup_join
from kpiloom.storage.folders import checkpoint


def clip_outliers(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    num_stddevs: int = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Iteratively remove values more than ``num_stddevs`` standard deviations from the group mean.

    ``column`` must be a decimal; nulls are ignored. Returns ``by``, the number of ``passes`` that
    removed values, the ``kept`` and ``removed`` counts, and the ``mean`` and population standard
    ``deviation`` of the remaining values.

    The input is scanned once to build a histogram. A group's remaining values always form an
    interval, so its state fits in one row. A group is processed until its minimum and maximum are
    both within bounds, or ``max_passes`` is reached.
    """
    scale_factor = 10 ** df.schema[column].dataType.scale
    units = (F.col(column) * scale_factor).cast("bigint").alias("units")
    counts_df = df.filter(F.isnotnull(column)).groupBy(*by, units).count()
    total = exact_product("units", "count")
    histogram_df = checkpoint(
        counts_df.withColumns({"total": total, "squares": total * F.col("units")})
    )

    stats_exprs = [
        F.expr("sum(count) AS kept"),
        F.expr("sum(total) AS total"),
        F.expr("sum(squares) AS squares"),
        F.expr("min(units) AS lowest"),
        F.expr("max(units) AS highest"),
    ]
    moments = Moments(F.col("kept"), F.col("total"), F.col("squares"))
    lower_bound, upper_bound = moments.inliers(num_stddevs)
    cutoffs = {
        "low_cut": F.greatest("lowest", lower_bound),
        "high_cut": F.least("highest", upper_bound),
    }
    has_outliers = F.expr("low_cut > lowest OR high_cut < highest")

    initial_exprs = [F.expr("sum(count) AS counted"), F.expr("0 AS passes")]
    state_df = checkpoint(
        histogram_df.groupBy(*by).agg(*initial_exprs, *stats_exprs).withColumns(cutoffs)
    )
    for _ in range(max_passes):
        active_df = state_df.filter(has_outliers).selectExpr(
            *by, "counted", "passes + 1 AS passes", *cutoffs
        )
        if active_df.isEmpty():
            break
        clipped_df = (
            lookup_join(histogram_df, active_df, by, spread="units", null_safe=True)
            .filter("units BETWEEN low_cut AND high_cut")
            .groupBy(*by, "counted", "passes")
            .agg(*stats_exprs)
        )
        state_df = checkpoint(
            state_df.filter(~has_outliers).unionByName(clipped_df.withColumns(cutoffs))
        )
    return state_df.select(
        *by,
        "passes",
        "kept",
        F.expr("counted - kept AS removed"),
        (moments.mean / scale_factor).alias("mean"),
        (moments.deviation / scale_factor).alias("deviation"),
    )
