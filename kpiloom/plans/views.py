"""Jobs that return the flat views and row-level extracts of them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kpiloom.model import RETAIL, TELECOM, KpiModel
from kpiloom.operators.periods import DAYS_PER_WEEK
from kpiloom.sources.recent import read_incidents_in_range, read_recent_incidents
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import (
    FLAT_COLUMNS,
    YES_NO_COLUMNS,
    read_incident_facts,
    build_incident_star,
    read_incident_view,
    read_model_view,
    register_view,
    read_sales_view,
    with_flags,
)


def flat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 37 published columns for incident rows with a matching date, site and vendor."""
    return read_incident_view(spark, data_dir).select(*FLAT_COLUMNS)


def incident_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``flat_incidents`` as the view ``vw_incident_flat`` and read it by that name."""
    return register_view(flat_incidents(spark, data_dir), TELECOM.view)


def sales_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the order lines, with parsed dates, as ``vw_sales_flat`` and read it by that name."""
    return register_view(read_sales_view(spark, data_dir), RETAIL.view)


def model_extract(
    spark: SparkSession, data_dir: str, model: KpiModel = TELECOM
) -> DataFrame:
    """Select a model's declared columns from its source view."""
    return read_model_view(spark, data_dir, model).select(*model.columns)


def incident_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident row to its date, site and vendor/technology dimensions."""
    facts_df = read_incident_facts(spark, data_dir)
    location_cols = ["site_id", "state_ut", "city"]
    joined_df = build_incident_star(spark, data_dir, needed=location_cols).join(
        facts_df
    )
    return joined_df.select(
        "incident_id", "date", *location_cols, "vendor", "technology"
    )


def incident_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's Yes/No columns alongside their derived 0/1 flags."""
    facts_df = read_table(spark, data_dir, "fact_incident")
    return with_flags(facts_df.select("incident_id", *YES_NO_COLUMNS))


def incidents_between(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the model's columns for incidents dated from ``start`` to ``end``, inclusive."""
    return read_incidents_in_range(spark, data_dir, start, end).select(*TELECOM.columns)


def current_week_breaches(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the SLA breaches in the last seven days of data, with the minutes over target."""
    current_week_df, _ = read_recent_incidents(
        spark, data_dir, DAYS_PER_WEEK, as_of, needed=["state_ut"]
    )
    return current_week_df.filter("sla_breach_flag = 1").selectExpr(
        "incident_id",
        "date",
        "site_id",
        "state_ut",
        "vendor",
        "fault_category",
        "severity",
        "double(resolution_minutes - sla_target_minutes) AS minutes_over",
    )
