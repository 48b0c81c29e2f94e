"""Read short date ranges without scanning the full history.

Neither input can be pruned by a date predicate: incidents store a surrogate date key, and order
lines store a day-first date string. This module translates a date range into literal predicates on
those columns, which Parquet checks against row group statistics and dictionaries to skip data.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators.joins import Star
from kpiloom.operators.periods import PLACEHOLDER_DATE, filter_date_range, latest_date
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import (
    SITE_COLUMNS,
    flatten_incidents,
    read_incident_facts,
    build_incident_star,
    with_order_dates,
)

# Lookback window from the latest fact date, searched first for a row that matches all dimensions.
PROBE_DAYS = 7
# Longer ranges gain little from data skipping and are filtered only by the date dimension join.
MAX_LITERAL_IDS = 1000


def read_incidents_in_range(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Read the incident view from ``start`` to ``end``, inclusive."""
    facts_df = read_incident_facts(spark, data_dir)
    return _flatten_date_range(
        facts_df, build_incident_star(spark, data_dir), start, end
    )


def read_recent_incidents(
    spark: SparkSession,
    data_dir: str,
    days: int,
    as_of: date | None = None,
    needed: Collection[str] = SITE_COLUMNS,
) -> tuple[DataFrame, date]:
    """Return the incident view for the trailing ``days`` ending on ``as_of``, and that end date.

    ``as_of`` defaults to the latest date in the view.
    """
    facts_df = read_incident_facts(spark, data_dir)
    star = build_incident_star(spark, data_dir, needed=needed)
    as_of = as_of or _find_latest_incident_date(facts_df, star) or PLACEHOLDER_DATE
    return (
        _flatten_date_range(facts_df, star, _list_trailing_days(as_of, days)[0], as_of),
        as_of,
    )


def read_recent_sales(
    spark: SparkSession, data_dir: str, days: int, as_of: date | None = None
) -> tuple[DataFrame, date]:
    """Return the order lines for the trailing ``days`` ending on ``as_of``, and that end date.

    ``as_of`` defaults to the latest order date.
    """
    sales_df = read_table(spark, data_dir, "sales_flat")
    order_dates_df = with_order_dates(sales_df.select("order_date").distinct())
    as_of = as_of or latest_date(order_dates_df, "order_date") or PLACEHOLDER_DATE
    date_strings = [
        f"{day.day:02}-{day.month:02}-{day.year:04}"
        for day in _list_trailing_days(as_of, days)
    ]
    return (
        with_order_dates(sales_df.filter(F.col("order_date").isin(date_strings))),
        as_of,
    )


def _list_trailing_days(end_date: date, days: int) -> list[date]:
    stop_ordinal = end_date.toordinal() + 1
    return [
        date.fromordinal(ordinal)
        for ordinal in range(max(stop_ordinal - days, 1), stop_ordinal)
    ]


def _flatten_date_range(
    facts_df: DataFrame, star: Star, start: date, end: date
) -> DataFrame:
    date_dim_df = filter_date_range(star["date_id"], "date", start, end)
    date_ids = [
        row.date_id for row in date_dim_df.select("date_id").take(MAX_LITERAL_IDS + 1)
    ]
    if len(date_ids) <= MAX_LITERAL_IDS:
        facts_df = facts_df.filter(
            F.expr(f"date_id IN ({', '.join(map(str, date_ids)) or 'NULL'})")
        )
    return flatten_incidents(facts_df, star.replacing(date_id=date_dim_df))


def _find_latest_incident_date(facts_df: DataFrame, star: Star) -> date | None:
    """Return the latest date in the incident view.

    If the site join requires a shuffle, probe recent days first to avoid shuffling all history.
    """
    if not star.plan("site_id", facts_df).broadcast:
        latest_fact_date = latest_date(star.only("date_id").join(facts_df), "date")
        if latest_fact_date is None:
            return None
        probe_df = _flatten_date_range(
            facts_df,
            star,
            _list_trailing_days(latest_fact_date, PROBE_DAYS)[0],
            latest_fact_date,
        )
        if latest_matched_date := latest_date(probe_df, "date"):
            return latest_matched_date
    return latest_date(flatten_incidents(facts_df, star), "date")
