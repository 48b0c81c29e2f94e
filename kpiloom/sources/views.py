"""Denormalised views for KPI models: incidents joined to their dimensions, and order lines."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kpiloom.functions.dates import parse_date, parse_day_first
from kpiloom.functions.flags import yes_flag
from kpiloom.model import RETAIL, TELECOM, KpiModel
from kpiloom.operators.joins import Star
from kpiloom.operators.kpis import View, with_derived_column
from kpiloom.operators.screening import find_unmatched_rows
from kpiloom.sources.database import Database, is_database_url
from kpiloom.sources.pushdown import DatabaseView
from kpiloom.sources.tables import (
    declared_schema,
    read_as_stored,
    read_table,
    table_path,
)
from kpiloom.storage.buckets import BucketedTable
from kpiloom.storage.folders import StoragePath

TableReader = Callable[[SparkSession, str, str], DataFrame]

# Join sites last, after date filters have applied: it is the only join that may need a shuffle.
DIMENSION_TABLES = {
    "date_id": "dim_date",
    "vendortech_id": "dim_vendortechnology",
    "site_id": "dim_site",
}

SITE_COLUMNS = ("zone", "state_ut", "circle", "city", "site_cluster", "site_type")
YES_NO_COLUMNS = ("sla_breach", "repeat_fault", "escalation", "dispatch_required")

# Published column order of the incident view: date, site, equipment, then incident columns.
FLAT_COLUMNS = """
    date_id date year quarter month_number month_name month_short year_month
    site_id zone state_ut circle city site_cluster site_type
    vendortech_id vendor technology
    incident_id fault_id fault_name fault_category network_layer fault_type severity
    resolution_type resolution_minutes sla_target_minutes sla_breach_flag customers_impacted
    dispatch_required dispatch_cost estimated_operational_cost estimated_service_impact_cost
    estimated_total_incident_cost repeat_fault escalation
""".split()


def read_incident_facts(
    spark: SparkSession, data_dir: str, read: TableReader = read_table
) -> DataFrame:
    """Read the incident fact table, using any bucketing to avoid a shuffle in the site join."""
    table = "fact_incident"
    if not is_database_url(data_dir):
        if bucketed_table := BucketedTable.find(spark, table_path(data_dir, table)):
            return bucketed_table.read(declared_schema(table))
    return read(spark, data_dir, table)


def build_incident_star(
    spark: SparkSession,
    data_dir: str,
    keys: Iterable[str] = tuple(DIMENSION_TABLES),
    needed: Collection[str] = SITE_COLUMNS,
    read: TableReader = read_table,
) -> Star:
    """Build the star schema of incident dimensions.

    Only the site dimension grows with the network. It is pruned to the ``needed`` columns so that
    its size estimate reflects what the job uses and it stays broadcastable as long as possible.
    """
    unused_columns = [column for column in SITE_COLUMNS if column not in needed]
    dimensions = {
        key: read(spark, data_dir, DIMENSION_TABLES[key]).drop(*unused_columns)
        for key in keys
    }
    return Star(
        dimensions, spread="incident_id", fixed_size=("date_id", "vendortech_id")
    )


def with_flags(facts_df: DataFrame) -> DataFrame:
    """Add a 0/1 ``<name>_flag`` column for each Yes/No string column present."""
    string_columns = {
        name for name, data_type in facts_df.dtypes if data_type == "string"
    }
    return facts_df.withColumns(
        {
            f"{column}_flag": yes_flag(column)
            for column in YES_NO_COLUMNS
            if column in string_columns
        }
    )


def flatten_incidents(
    facts_df: DataFrame, star: Star, key_source: DataFrame | None = None
) -> DataFrame:
    """Inner-join incidents to their dimensions and derive their flags.

    Rows with a null or unmatched join key are dropped, and duplicate dimension keys fan out rows.
    If ``facts_df`` is expensive to compute, pass the stored rows it derives from as ``key_source``.
    """
    return star.join(with_flags(facts_df), key_source=key_source)


def find_rejected_incidents(facts_df: DataFrame, star: Star) -> DataFrame:
    """Return the rows ``flatten_incidents`` drops, unchanged, with the reason in ``outcome``."""
    labels = {"date_id": "date", "site_id": "site", "vendortech_id": "vendor"}
    return find_unmatched_rows(facts_df, star, labels)


def read_incident_view(
    spark: SparkSession, data_dir: str, needed: Collection[str] = SITE_COLUMNS
) -> DataFrame:
    """Read raw incident rows with their date, equipment, flag and ``needed`` site columns."""
    facts_df = read_incident_facts(spark, data_dir)
    return flatten_incidents(
        facts_df, build_incident_star(spark, data_dir, needed=needed)
    )


def with_order_dates(sales_df: DataFrame) -> DataFrame:
    """Parse the ``order_date`` string of raw order lines into a date, or null if it is invalid."""
    return sales_df.withColumn("order_date", parse_day_first(F.col("order_date")))


def read_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order lines, including those without a valid order date."""
    return with_order_dates(read_table(spark, data_dir, "sales_flat"))


def read_model_view(
    spark: SparkSession,
    data_dir: str,
    model: KpiModel,
    needed: Collection[str] = SITE_COLUMNS,
) -> DataFrame:
    """Read a model's source view, omitting columns that are missing from any of its files.

    For a JDBC URL, read the database view of that name. Otherwise, resolve the name to one of the
    two built-in views, a table in ``data_dir``, or a session catalog table or view, in that order.
    """
    path = table_path(data_dir, model.view)
    if is_database_url(data_dir):
        source_df = Database(spark, data_dir).read(model.view, model.split_column)
    elif model.view == TELECOM.view:
        star = build_incident_star(spark, data_dir, needed=needed, read=read_as_stored)
        return flatten_incidents(
            read_incident_facts(spark, data_dir, read_as_stored), star
        )
    elif model.view == RETAIL.view:
        sales_df = read_as_stored(spark, data_dir, "sales_flat")
        return (
            with_order_dates(sales_df)
            if ("order_date", "string") in sales_df.dtypes
            else sales_df
        )
    elif StoragePath(spark, path).exists():
        source_df = spark.read.parquet(path)
    else:
        source_df = spark.table(model.view)
    return _conform_to_model(
        source_df.toDF(*(name.lower() for name in source_df.columns)), model
    )


def resolve_model_source(
    spark: SparkSession,
    data_dir: str,
    model: KpiModel,
    needed: Collection[str] = SITE_COLUMNS,
) -> View:
    """Like ``read_model_view``, but with JDBC aggregate pushdown for jobs that only aggregate."""
    if is_database_url(data_dir):
        view = DatabaseView.open(
            Database(spark, data_dir), model.view, model.split_column
        )
        return _conform_to_model(view, model)
    return read_model_view(spark, data_dir, model, needed)


def derive_flags_from_text(view: View, flags: Iterable[str]) -> View:
    """Derive each ``<name>_flag`` from the Yes/No string column ``<name>``, if the view has it."""
    string_columns = {
        field.name for field in view.schema if isinstance(field.dataType, StringType)
    }
    for flag in flags:
        if (source_column := flag.removesuffix("_flag")) in string_columns - {flag}:
            view = with_derived_column(
                view, flag, yes_flag(source_column), source_column
            )
    return view


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view for SQL users and return a DataFrame that reads it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _conform_to_model(view: View, model: KpiModel) -> View:
    """Conform a view to the model by parsing string dates and converting flags to 0/1."""
    column_types = {field.name: field.dataType.typeName() for field in view.schema}
    date_column = model.date_column
    for flag in (flag for flag in model.flags if column_types.get(flag) == "boolean"):
        view = with_derived_column(view, flag, F.col(flag).cast("int"), flag)
    if column_types.get(date_column) == "string":
        view = with_derived_column(
            view,
            date_column,
            parse_date(F.col(date_column), model.date_format),
            date_column,
        )
    return derive_flags_from_text(
        view, (flag for flag in model.flags if flag not in column_types)
    )
