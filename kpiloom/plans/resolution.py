"""Incident resolution time statistics and baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.numbers import ratio
from kpiloom.operators.joins import lookup_join
from kpiloom.operators.outliers import clip_outliers
from kpiloom.operators.running import cumulative_counts, percentile
from kpiloom.sources.views import read_incident_view
from kpiloom.storage.folders import checkpoint

RESOLUTION_COLUMN = "resolution_minutes"
PERCENTILES = (50, 90, 99)


def read_resolved_incidents(
    spark: SparkSession, data_dir: str, needed: Sequence[str] = ()
) -> DataFrame:
    """Read incidents with a non-null resolution time, including zero and negative values."""
    return read_incident_view(spark, data_dir, needed).filter(
        F.isnotnull(RESOLUTION_COLUMN)
    )


def severity_weighted_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's mean resolution time against what its mix of severities predicts."""
    site_severity_df = checkpoint(
        read_resolved_incidents(spark, data_dir)
        .groupBy("site_id", "severity")
        .agg(F.expr("count(*) AS n"), F.sum(RESOLUTION_COLUMN).alias("minutes"))
    )
    mean_minutes = ratio(F.sum("minutes"), F.sum("n"))
    severity_means_df = checkpoint(
        site_severity_df.groupBy("severity").agg(mean_minutes.alias("norm"))
    )
    return (
        lookup_join(
            site_severity_df,
            severity_means_df,
            ["severity"],
            spread="site_id",
            null_safe=True,
        )
        .groupBy("site_id")
        .agg(
            F.expr("sum(n) AS resolved"),
            mean_minutes.alias("avg_resolution_time"),
            F.expr("sum(n * norm) / sum(n) AS expected_resolution_time"),
        )
        .withColumn(
            "resolution_index", ratio("avg_resolution_time", "expected_resolution_time")
        )
    )


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum resolution time per vendor and severity."""
    group_cols = ["vendor", "severity"]
    return (
        cumulative_counts(
            read_resolved_incidents(spark, data_dir), group_cols, RESOLUTION_COLUMN
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS resolved"),
            *(
                percentile(RESOLUTION_COLUMN, percent).alias(f"p{percent}")
                for percent in PERCENTILES
            ),
            F.max(RESOLUTION_COLUMN).alias("longest"),
        )
    )


def clipped_resolution_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """A normal resolution time per fault category and severity, with outliers clipped away."""
    group_cols = ["fault_category", "severity"]
    baseline_df = clip_outliers(
        read_incident_view(spark, data_dir, group_cols), group_cols, RESOLUTION_COLUMN
    )
    return baseline_df.withColumnsRenamed(
        {"passes": "rounds", "mean": "baseline_minutes", "deviation": "baseline_sd"}
    )
