"""Streaming jobs over incoming incident rows.

Each job takes a stream and returns a writer; the caller sets the trigger and starts it. No job
sets a watermark, because rows may arrive arbitrarily late and must still be counted. Each commits
its output together with the batch ID, so reprocessing a batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kpiloom.functions.status import kpi_status
from kpiloom.model import BREACH_RATE, ROWS, TELECOM, Total
from kpiloom.operators.joins import Star
from kpiloom.operators.kpis import aggregate_totals
from kpiloom.operators.periods import DAYS_PER_WEEK
from kpiloom.operators.summaries import KpiSummary
from kpiloom.operators.versions import process_unseen_versions, upsert_with_changes
from kpiloom.sources.views import (
    DIMENSION_TABLES,
    FLAT_COLUMNS,
    flatten_incidents,
    find_rejected_incidents,
)
from kpiloom.storage.id_ranges import IdRangeTable
from kpiloom.storage.tables import append_batch_idempotently
from kpiloom.streaming.writers import each_batch

# Fact columns needed to compute the breach rate and all seven KPIs, respectively.
BREACH_INPUT_COLUMNS = ("incident_id", "loaded_at", *DIMENSION_TABLES, "sla_breach")
KPI_INPUT_COLUMNS = (*BREACH_INPUT_COLUMNS, "severity", *TELECOM.measures)


def append_flat_incidents(
    incidents: DataFrame, star: Star, output_dir: str, range_bits: int | None = None
) -> DataStreamWriter:
    """Deduplicate and denormalize versions into ``incidents``, sending rejects to ``quarantine``.

    Seen versions are tracked in a table instead of with ``dropDuplicates``, which could never
    expire its state here and would send all duplicates of a hot key to one task.
    """
    seen_table = IdRangeTable(
        incidents.sparkSession, f"{output_dir}/seen", "incident_id", range_bits
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_unseen(unseen_df: DataFrame) -> None:
            flat_df = flatten_incidents(unseen_df, star).select(
                *FLAT_COLUMNS, "loaded_at"
            )
            append_batch_idempotently(flat_df, f"{output_dir}/incidents", batch_id)
            append_batch_idempotently(
                find_rejected_incidents(unseen_df, star),
                f"{output_dir}/quarantine",
                batch_id,
            )

        process_unseen_versions(seen_table, batch_df, batch_id, append_unseen)

    return each_batch(incidents, process_batch, output_dir)


def daily_kpis(spark: SparkSession, output_dir: str) -> KpiSummary:
    """Return the table maintained by ``update_daily_kpis``."""
    status = {"status": kpi_status(BREACH_RATE)}
    return KpiSummary(
        spark, f"{output_dir}/kpis", TELECOM.formulas, ["date", "zone"], status
    )


def update_daily_kpis(
    incidents: DataFrame, star: Star, output_dir: str
) -> DataStreamWriter:
    """Incrementally update the KPIs and breach status per day and zone."""
    summary = daily_kpis(incidents.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary.add_rows(flatten_incidents(batch_df, star), batch_id)

    return each_batch(incidents.select(*KPI_INPUT_COLUMNS), process_batch, output_dir)


def get_sliding_rates_table(spark: SparkSession, output_dir: str) -> KpiSummary:
    """Return the table maintained by ``update_sliding_rates``."""
    formulas = {
        "incidents": ROWS,
        "breaches": Total("sum", "sla_breach_flag"),
        BREACH_RATE.name: BREACH_RATE.formula,
    }
    status = {"status": kpi_status(BREACH_RATE)}
    return KpiSummary(
        spark, f"{output_dir}/rates", formulas, ["state_ut", "window_end"], status
    )


def update_sliding_rates(
    incidents: DataFrame, star: Star, output_dir: str
) -> DataStreamWriter:
    """Incrementally update each state's breach rate over seven-day windows that slide by one day.

    Each batch is pre-aggregated by day, so only daily totals are exploded into the windows.
    """
    summary = get_sliding_rates_table(incidents.sparkSession, output_dir)
    window_ends = F.explode(F.sequence("date", F.date_add("date", DAYS_PER_WEEK - 1)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = aggregate_totals(
            flatten_incidents(batch_df, star), summary.totals, ["state_ut", "date"]
        )
        summary.add_totals(daily_df.withColumn("window_end", window_ends), batch_id)

    return each_batch(
        incidents.select(*BREACH_INPUT_COLUMNS), process_batch, output_dir
    )


def get_corrected_kpis_table(spark: SparkSession, output_dir: str) -> KpiSummary:
    """Return the table maintained by ``update_corrected_kpis``."""
    return KpiSummary(
        spark, f"{output_dir}/kpis", TELECOM.formulas, ["year_month", "severity"]
    )


def update_corrected_kpis(
    incidents: DataFrame, star: Star, output_dir: str, range_bits: int | None = None
) -> DataStreamWriter:
    """Upsert incident corrections and restate the monthly KPIs to match.

    The KPIs are committed before the versions. If the job stops between the two commits, the
    retried batch skips the KPI update and only writes its versions.
    """
    spark = incidents.sparkSession
    summary = get_corrected_kpis_table(spark, output_dir)
    versions_table = IdRangeTable(
        spark, f"{output_dir}/versions", "incident_id", range_bits
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_changes(changes_df: DataFrame) -> None:
            summary.add_changes(flatten_incidents(changes_df, star), "sign", batch_id)

        upsert_with_changes(versions_table, batch_df, batch_id, apply_changes)

    return each_batch(incidents.select(*KPI_INPUT_COLUMNS), process_batch, output_dir)
