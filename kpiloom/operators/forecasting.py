"""Forecast daily counts from their recent level and weekly seasonality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.numbers import ratio
from kpiloom.operators.periods import DAYS_PER_WEEK


def forecast_daily_counts(
    daily_df: DataFrame,
    by: Sequence[str],
    origin: date | None,
    horizon: int,
    half_life: float = 5,
) -> DataFrame:
    """Return a ``forecast`` per group for each of the ``horizon`` days after ``origin``.

    Uses all ``date`` and ``count`` history up to ``origin``, exponentially weighted with a half-life
    of ``half_life`` weeks. A group's weekday mean is noisy, so it is shrunk towards a pooled
    estimate: the group's level times the weekday seasonality of all groups. Shrinkage is complete
    while the group's deviation from that estimate is within the sampling variance, and decreases
    as the deviation grows beyond it. Missing days count as 0.
    """
    origin_date = F.lit(origin).cast("date")
    history_df = daily_df.withColumn(
        "week", F.floor(F.datediff(origin_date, "date") / DAYS_PER_WEEK)
    ).filter("week >= 0")
    decay = 0.5 ** (1 / half_life)
    weights = [
        decay**week
        for week in range((history_df.agg(F.max("week")).first()[0] or 0) + 1)
    ]
    # Effective sample size: the number of equally weighted weeks whose mean has the same variance.
    effective_weeks = max(sum(weights) ** 2 / sum(weight**2 for weight in weights), 2)
    # Every group with history gets all seven weekdays, including those for which it has no rows.
    count = F.when(F.weekday("date") == F.col("weekday"), F.col("count")).otherwise(0)
    weighted_count = F.pow(F.lit(decay), "week") / sum(weights) * count
    weekday_stats_df = (
        history_df.withColumn(
            "weekday", F.expr(f"explode(sequence(0, {DAYS_PER_WEEK - 1}))")
        )
        .groupBy(*by, "weekday")
        .agg(
            F.sum(weighted_count).alias("own"),
            F.sum(weighted_count * count).alias("square"),
        )
    )

    group_window = Window.partitionBy(*by)
    weekday_window = Window.partitionBy("weekday")
    weekday_mean = F.col("own")
    level = F.col("level")
    pooled_mean = F.col("pooled")
    seasonal_index = F.zeroifnull(
        ratio(
            F.sum(weekday_mean).over(weekday_window), F.sum(level).over(weekday_window)
        )
    )
    sampling_variance = F.avg(
        (F.col("square") - weekday_mean * weekday_mean) / (effective_weeks - 1)
    ).over(group_window)
    mean_squared_deviation = F.avg(F.pow(weekday_mean - pooled_mean, 2)).over(
        group_window
    )
    group_weight = F.greatest(
        1 - ratio(sampling_variance, mean_squared_deviation), F.lit(0.0)
    )
    forecast_dates = F.explode(
        F.sequence(F.date_add(origin_date, 1), F.date_add(origin_date, horizon))
    )
    return (
        weekday_stats_df.withColumn("level", F.avg(weekday_mean).over(group_window))
        .withColumn("pooled", level * seasonal_index)
        .withColumn(
            "forecast", (1 - group_weight) * pooled_mean + group_weight * weekday_mean
        )
        .withColumn("date", forecast_dates)
        .filter("weekday(date) = weekday")
        .select(*by, "date", "forecast")
    )
