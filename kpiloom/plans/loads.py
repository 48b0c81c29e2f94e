"""Jobs that load and maintain tables. Each result is read back from the stored output."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.model import RETAIL, ROWS, TELECOM
from kpiloom.operators.kpis import compute_kpis_wide
from kpiloom.operators.screening import date_validation_error
from kpiloom.operators.series import with_period_start
from kpiloom.operators.summaries import KpiSummary
from kpiloom.operators.versions import upsert
from kpiloom.sources.admissions import SCHEMA_DIFF_FIELDS, DeliveryIngestor
from kpiloom.sources.intakes import FileBatch, discover_file_batches
from kpiloom.sources.tables import check_schema, declared_schema, read_table, table_path
from kpiloom.sources.views import (
    DIMENSION_TABLES,
    FLAT_COLUMNS,
    flatten_incidents,
    build_incident_star,
    read_incident_view,
    find_rejected_incidents,
    read_sales_view,
    with_flags,
)
from kpiloom.storage.buckets import BucketedTable
from kpiloom.storage.folders import (
    StoragePath,
    ScratchDirectory,
    create_unique_job_dir,
    get_job_dir,
)
from kpiloom.storage.id_ranges import IdRangeTable
from kpiloom.storage.tables import SnapshotTable

# Boundary dates between consecutive loads of the fact table.
LOAD_CUTOFFS = (date(2024, 7, 1), date(2024, 11, 1))
# Small reference tables that the telecom reports read in addition to the star schema.
MODEL_TABLES = ("kpi_model", "kpi_thresholds", "approved_figures")


def ingest_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all files in a directory of incident deliveries; load or quarantine each delivery.

    Returns one row per delivery with its differences from the declared schema and its row count.
    Accepted deliveries also get a breach rate and dispatch cost computed from the stored data.
    See ``DeliveryIngestor``.
    """
    output_dir = output_dir or get_job_dir(spark, "admissions", data_dir)
    ingestor = DeliveryIngestor(spark, output_dir, declared_schema("fact_incident"))
    ingestor.take_in(data_dir)
    formulas = TELECOM.only("sla_breach_rate", "dispatch_cost").formulas
    kpis_df = compute_kpis_wide(with_flags(ingestor.admitted()), formulas, ["delivery"])
    schema_diff_cols = {
        name: F.nullif(F.array_join(name, ","), F.lit(""))
        for name in SCHEMA_DIFF_FIELDS
    }
    return (
        ingestor.verdicts()
        .withColumns(schema_diff_cols)
        .join(kpis_df, "delivery", "left")
    )


def bucket_incidents_by_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the incident star schema with facts bucketed by site, so site joins don't shuffle them.

    Rerunning with the same ``output_dir`` appends newly arrived fact files. The other tables are
    copied only if missing, and may be replaced in ``output_dir`` at any time. Returns the KPIs per
    site cluster, computed from the new data directory.
    """
    output_dir = output_dir or create_unique_job_dir(spark, "site_buckets")
    path = table_path(output_dir, "fact_incident")
    for batch in discover_file_batches(spark, data_dir, "fact_incident", output_dir):
        if batch.starts_over:
            raise RuntimeError(
                f"Fact files were rewritten after they were stored in {output_dir}"
            )
        table = BucketedTable.find(spark, path)
        table = table or BucketedTable.create(batch.rows, path, "site_id", buckets)
        table.append(batch.rows, batch.number, spread="incident_id", order="date_id")
    for table_name in (*DIMENSION_TABLES.values(), *MODEL_TABLES):
        source_path, target_path = (
            StoragePath(spark, table_path(base_dir, table_name))
            for base_dir in (data_dir, output_dir)
        )
        if source_path.exists() and not target_path.exists():
            staging_dir = ScratchDirectory(StoragePath(spark, output_dir), "_draft")
            read_table(spark, data_dir, table_name).write.parquet(staging_dir.path)
            staging_dir.move_to(target_path)
    group_cols = ["site_cluster"]
    return compute_kpis_wide(
        read_incident_view(spark, output_dir, needed=group_cols),
        TELECOM.formulas,
        group_cols,
    )


def publish_flat_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalised incident view partitioned by month, and quarantine unmatched rows.

    Each row dropped by the dimension joins is quarantined with a reason. A rerun overwrites both
    tables and their views, ``published_incidents`` and ``quarantined_incidents``. Returns the row
    count, distinct incident count and total cost per outcome and month.
    """
    output_dir = output_dir or get_job_dir(spark, "flat_incidents", data_dir)
    facts_df = read_table(spark, data_dir, "fact_incident")
    star = build_incident_star(spark, data_dir)
    flat_df = flatten_incidents(facts_df, star).select(*FLAT_COLUMNS)
    published_df = _write_table(
        flat_df, f"{output_dir}/incidents", "published_incidents", "year_month"
    )
    rejected_df = find_rejected_incidents(facts_df, star)
    quarantined_df = _write_table(
        rejected_df, f"{output_dir}/quarantine", "quarantined_incidents"
    )

    columns = ["outcome", "year_month", "incident_id", "estimated_total_incident_cost"]
    quarantined_with_dates_df = star.only("date_id").join(quarantined_df, "left")
    published_with_outcome_df = published_df.withColumn(
        "outcome", F.lit("published")
    ).select(*columns)
    return (
        published_with_outcome_df.unionByName(
            quarantined_with_dates_df.select(*columns)
        )
        .groupBy("outcome", "year_month")
        .agg(
            F.expr("count(*) AS stored_rows"),
            F.expr("count(DISTINCT incident_id) AS incidents"),
            F.expr("double(sum(estimated_total_incident_cost)) AS total_cost"),
        )
    )


def load_retail_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order lines with parsed dates, partitioned by month, and quarantine invalid dates.

    A rerun overwrites both tables and their views, ``typed_sales`` and ``quarantined_sales``.
    Returns the line count, sales and profit per outcome, month and market.
    """
    check_schema(spark, data_dir, "sales_flat")
    output_dir = output_dir or get_job_dir(spark, "typed_sales", data_dir)
    valid_df = read_sales_view(spark, data_dir).filter("order_date IS NOT NULL")
    typed_df = with_period_start(valid_df, "order_date", "month")
    loaded_df = _write_table(
        typed_df, f"{output_dir}/sales", "typed_sales", "month_start"
    )
    rejected_df = (
        read_table(spark, data_dir, "sales_flat")
        .withColumn("outcome", date_validation_error(F.col("order_date")))
        .filter("outcome IS NOT NULL")
    )
    quarantined_df = _write_table(
        rejected_df, f"{output_dir}/quarantine", "quarantined_sales"
    )

    combined_df = (
        loaded_df.withColumn("outcome", F.lit("loaded"))
        .drop("order_date")
        .unionByName(quarantined_df.drop("order_date"), allowMissingColumns=True)
    )
    formulas = {"line_count": ROWS, **RETAIL.only("sales", "profit").formulas}
    return compute_kpis_wide(
        combined_df, formulas, ["outcome", "month_start", "market"]
    )


def upsert_incident_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert the fact table, one load at a time, into a table of each incident's latest version.

    Rerunning with the same ``output_dir`` resumes any incomplete run, then merges newly arrived
    files.
    """
    output_dir = output_dir or create_unique_job_dir(spark, "incident_versions")
    target_table = IdRangeTable(spark, output_dir, "incident_id")
    for batch in discover_file_batches(spark, data_dir, "fact_incident", output_dir):
        for number, load_df in split_into_loads(batch.rows, cutoffs):
            upsert(target_table, load_df, _load_id(batch, number, cutoffs))
    return target_table.read()


def refresh_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh a table of KPIs per day and vendor, without rescanning earlier loads.

    Late-arriving rows update the day they belong to. Rerunning with the same ``output_dir`` skips
    loads already committed and processes newly arrived files; see ``discover_file_batches``.
    """
    output_dir = output_dir or create_unique_job_dir(spark, "daily_kpis")
    summary = KpiSummary(spark, output_dir, TELECOM.formulas, ["date", "vendor"])
    star = build_incident_star(spark, data_dir, needed=())
    for batch in discover_file_batches(spark, data_dir, "fact_incident", output_dir):
        for number, load_df in split_into_loads(batch.rows, cutoffs):
            totals_df = summary.totals_of(
                flatten_incidents(load_df, star, key_source=batch.rows)
            )
            full_refresh = batch.starts_over and number == 1
            summary.add_totals(
                totals_df, _load_id(batch, number, cutoffs), number, full_refresh
            )
    return summary.read()


def split_into_loads(
    facts_df: DataFrame, cutoffs: Sequence[date]
) -> Iterator[tuple[int, DataFrame]]:
    """Split rows by ``loaded_at`` at midnight on each cutoff date, into loads numbered from 1."""
    for number, (start, end) in enumerate(pairwise([None, *cutoffs, None]), start=1):
        load_df = (
            facts_df.filter(f"loaded_at >= TIMESTAMP_NTZ '{start}'")
            if start
            else facts_df
        )
        yield number, (
            load_df.filter(f"loaded_at < TIMESTAMP_NTZ '{end}'") if end else load_df
        )


def _load_id(batch: FileBatch, number: int, cutoffs: Sequence[date]) -> int:
    return batch.number * (len(cutoffs) + 1) + number


def _write_table(
    rows: DataFrame, path: str, view: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path``, register it as ``view`` and return the stored rows.

    The rebalance hint avoids small files and splits partitions that are too large for one task.
    """
    rebalanced_df = (
        rows.hint("rebalance", partition_by) if partition_by else rows.hint("rebalance")
    )
    table = SnapshotTable(rows.sparkSession, path)
    stored_df = table.replace(rebalanced_df, partition_by)
    table.register(view)
    return stored_df
