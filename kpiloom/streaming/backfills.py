"""Backfills that replay stored tables through the streaming jobs and return the final result.

Each runs in several micro-batches, starting with empty state in its own directory. Given a
previously used ``output_dir``, it resumes unfinished work and processes newly arrived rows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kpiloom.operators.joins import Star
from kpiloom.sources.intakes import discover_file_batches
from kpiloom.sources.views import SITE_COLUMNS, build_incident_star, read_sales_view
from kpiloom.storage.folders import create_unique_job_dir
from kpiloom.storage.tables import read_appended_batches
from kpiloom.streaming import incidents, retail
from kpiloom.streaming.alerts import SiteAlerts
from kpiloom.streaming.replay import ReplaySource, replay


def stream_flat_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated incidents to the flat table, quarantining rows with unmatched keys."""
    output_dir = _replay_incidents(
        spark, data_dir, output_dir, incidents.append_flat_incidents
    )
    return read_appended_batches(spark, f"{output_dir}/incidents").select(
        "incident_id",
        "loaded_at",
        "date",
        "site_id",
        "state_ut",
        "vendor",
        "fault_category",
        "severity",
        "resolution_minutes",
        "sla_breach_flag",
        "estimated_total_incident_cost",
    )


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the seven telecom KPIs and the breach status per day and zone."""
    job = incidents.update_daily_kpis
    columns = incidents.KPI_INPUT_COLUMNS
    output_dir = _replay_incidents(spark, data_dir, output_dir, job, columns, ["zone"])
    return incidents.daily_kpis(spark, output_dir).read().drop("last_load")


def stream_sliding_breach_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each state's breach rate over seven-day windows that slide by one day."""
    job = incidents.update_sliding_rates
    columns = incidents.BREACH_INPUT_COLUMNS
    output_dir = _replay_incidents(
        spark, data_dir, output_dir, job, columns, ["state_ut"]
    )
    return incidents.get_sliding_rates_table(spark, output_dir).read().drop("last_load")


def stream_corrected_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update KPIs per month and severity as corrections replace earlier incident versions."""
    job = incidents.update_corrected_kpis
    columns = incidents.KPI_INPUT_COLUMNS
    output_dir = _replay_incidents(spark, data_dir, output_dir, job, columns, places=())
    return (
        incidents.get_corrected_kpis_table(spark, output_dir).read().drop("last_load")
    )


def stream_site_status_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a site's running breach rate changes status.

    Late rows replay only the affected sites; see ``SiteAlerts``. A new ``history-<n>`` directory is
    built alongside the old one only if an already ingested file has been rewritten.
    """
    output_dir = output_dir or create_unique_job_dir(spark, "site_alerts")
    for file_batch in discover_file_batches(
        spark, data_dir, "fact_incident", output_dir
    ):
        history_dir = f"{output_dir}/history-{file_batch.since}"
        alerts = SiteAlerts(spark, history_dir)
        batch_df = file_batch.rows.select("site_id", "loaded_at", "sla_breach")
        ReplaySource(spark, history_dir).deliver(
            file_batch.number, batch_df, alerts.writer, "loaded_at"
        )
    alerts.flush()
    return alerts.read()


def stream_retail_loss_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally rank the three least profitable sub-categories per market and month."""
    output_dir = output_dir or create_unique_job_dir(spark, "loss_ranking")
    job = partial(retail.update_loss_ranking, output_dir=output_dir)
    replay(
        spark,
        data_dir,
        "sales_flat",
        retail.LOSS_RANKING_INPUT_COLUMNS,
        output_dir,
        job,
    )
    return retail.loss_ranking(spark, output_dir).read()


def stream_retail_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each retail question with the KPIs of the trading days before it was asked."""
    output_dir = output_dir or create_unique_job_dir(spark, "streamed_answers")
    job = partial(
        retail.append_answers,
        sales=read_sales_view(spark, data_dir),
        output_dir=output_dir,
    )
    replay(
        spark,
        data_dir,
        "analyst_questions",
        retail.ANSWER_INPUT_COLUMNS,
        output_dir,
        job,
    )
    return read_appended_batches(spark, f"{output_dir}/answers")


def _replay_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job: Callable[[DataFrame, Star, str], DataStreamWriter],
    columns: Sequence[str] = ("*",),
    places: Sequence[str] = SITE_COLUMNS,
) -> str:
    """Replay the fact table through ``job`` in arbitrary order and return the output directory."""
    output_dir = output_dir or create_unique_job_dir(spark, job.__name__)
    bound_job = partial(
        job,
        star=build_incident_star(spark, data_dir, needed=places),
        output_dir=output_dir,
    )
    replay(spark, data_dir, "fact_incident", columns, output_dir, bound_job)
    return output_dir
