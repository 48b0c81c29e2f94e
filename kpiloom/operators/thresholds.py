"""Classify KPI values using a manually maintained table of threshold rules."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.status import classify_status
from kpiloom.model.definition import LOWER_IS_BETTER

# Fallback statuses and message for KPIs with a missing or invalid rule.
NOT_CONFIGURED = "Not Configured"
NO_RULE_MESSAGE = "No business rule defined."
INVALID_RULE = "Invalid Rule"


def classify_by_rules(
    values_df: DataFrame, rules_df: DataFrame, metrics: Collection[str]
) -> DataFrame:
    """Add ``status`` and ``finding`` to a DataFrame with ``metric`` and ``value`` columns.

    Each rule has a unique ``metric``, a ``direction``, and ``good`` and ``warning`` thresholds.
    Only rules for ``metrics`` are broadcast. Invalid rules are flagged rather than defaulted.
    """
    has_thresholds = F.expr(
        "nanvl(good, NULL) IS NOT NULL AND nanvl(warning, NULL) IS NOT NULL"
    )
    valid_condition = F.col("direction").eqNullSafe(LOWER_IS_BETTER) & has_thresholds
    metric_rules_df = rules_df.filter(F.col("metric").isin(*metrics))
    thresholds_df = metric_rules_df.select(
        "metric", "good", "warning", valid_condition.alias("usable")
    )

    is_missing = F.isnull("usable")
    is_valid = F.col("usable")
    rule_status = classify_status(F.col("value"), F.col("good"), F.col("warning"))
    message = F.concat(
        "metric", F.lit(" is currently classified as "), rule_status, F.lit(".")
    )
    status = (
        F.when(is_missing, NOT_CONFIGURED)
        .when(is_valid, rule_status)
        .otherwise(INVALID_RULE)
    )
    finding = F.when(is_missing, NO_RULE_MESSAGE).when(is_valid, message)
    return values_df.join(F.broadcast(thresholds_df), "metric", "left").select(
        *values_df.columns, status.alias("status"), finding.alias("finding")
    )
