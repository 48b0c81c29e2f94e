"""Resolve the ``metric_names`` listed in each request against computed findings.

The findings must be ungrouped, with one row per KPI of a model. They are then small enough to
broadcast, so the requests are never shuffled regardless of their volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.text import format_template
from kpiloom.operators.reports import (
    has_sufficient_coverage,
    format_scorecard_row,
    format_scorecard,
)


def unknown_kpi_error(metric_column: str) -> Column:
    """Return the error message for a metric name that the model does not define."""
    return format_template("Unknown KPI: '%s'", metric_column)


def resolve_requests(requests: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one row per requested metric with its finding or an error.

    ``position`` is the metric's 1-based index in the request.
    """
    exploded_df = requests.select(
        "*", F.posexplode("metric_names").alias("position", "metric")
    )
    lookup_df = F.broadcast(findings.drop("position"))
    joined_df = exploded_df.drop("metric_names").join(lookup_df, "metric", "left")
    return joined_df.withColumns(
        {
            "position": F.expr("position + 1"),
            "error": F.when(F.isnull("success"), unknown_kpi_error("metric")).otherwise(
                F.col("error")
            ),
            "success": F.expr("success IS TRUE"),
        }
    )


def with_coverage(requests: DataFrame, findings: DataFrame) -> DataFrame:
    """Add ``requested`` and ``available`` counts, and ``any_unavailable`` and ``sufficient`` flags.

    Both inputs must have a ``domain``. A metric is only available from the request's own domain.
    """
    successful_metrics = F.expr(
        "collect_list(metric) FILTER (WHERE success) AS _servable"
    )
    available_sql = "filter(metric_names, name -> array_contains(_servable, name))"
    requested_count = F.col("requested")
    available_count = F.col("available")
    return (
        requests.join(
            F.broadcast(findings.groupBy("domain").agg(successful_metrics)),
            "domain",
            "left",
        )
        .withColumn("requested", F.expr("zeroifnull(array_size(metric_names))"))
        .withColumn("available", F.expr(f"zeroifnull(array_size({available_sql}))"))
        .withColumn("any_unavailable", available_count < requested_count)
        .withColumn(
            "sufficient", has_sufficient_coverage(requested_count, available_count)
        )
        .drop("_servable")
    )


def with_scorecard(requests: DataFrame, findings: DataFrame) -> DataFrame:
    """Add a Markdown ``scorecard`` of the available KPIs, in the order they were requested."""
    lines_by_metric = F.map_from_entries(
        F.collect_list(F.struct("metric", format_scorecard_row()))
    )
    requested_lines = F.expr("transform(metric_names, name -> _lines[name])")
    return (
        requests.withColumn("_lines", findings.agg(lines_by_metric).scalar())
        .withColumn("scorecard", format_scorecard(requested_lines))
        .drop("_lines")
    )
