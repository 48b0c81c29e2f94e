"""Helpers for running the same computation across both built-in models."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model import BUILT_IN_MODELS, KpiModel
from kpiloom.operators.findings import build_findings
from kpiloom.sources.views import resolve_model_source

# The geographic dimension that defines each domain's management areas.
AREA_COLUMNS = {"telecom": "state_ut", "retail": "country"}


def union_across_domains(build_df: Callable[[KpiModel], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for each built-in model, prepending a ``domain`` column."""
    domain_dfs = (
        build_df(model).select(F.lit(model.domain).alias("domain"), "*")
        for model in BUILT_IN_MODELS
    )
    return reduce(DataFrame.unionByName, domain_dfs)


def build_base_findings(
    spark: SparkSession, data_dir: str, model: KpiModel
) -> DataFrame:
    """Build a model's ungrouped findings, without rankings or comparisons."""
    return build_findings(
        resolve_model_source(spark, data_dir, model, needed=()), model, evidence=False
    )


def overall_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ungrouped findings for both domains, without rankings or comparisons."""
    return union_across_domains(
        lambda model: build_base_findings(spark, data_dir, model)
    )
