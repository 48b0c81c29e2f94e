"""Tests that streams recover from crashes at commit points and are independent of batching."""

import os
from datetime import date, datetime
from functools import partial
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kpiloom.sources.schemas import SCHEMAS
from kpiloom.sources.tables import stream_table
from kpiloom.sources.views import build_incident_star, read_sales_view
from kpiloom.storage.tables import SnapshotTable, read_appended_batches
from kpiloom.streaming import backfills, backfills_sql, incidents, retail
from kpiloom.streaming.alerts import SiteAlerts
from kpiloom.streaming.replay import replay
from kpiloom.streaming.writers import each_batch
from tests.support import (
    SimulatedCrash,
    create_arrow_table,
    assert_matches_duckdb,
    assert_rows,
    simulate_incremental_arrival,
    incident,
    stop_before_rename,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends an incident file and optionally runs a job to catch up."""
    table_dir = tmp_path / "fact_incident.parquet"
    table_dir.mkdir()

    def append_file(rows, job=None):
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            create_arrow_table(SCHEMAS["fact_incident"], rows),
            table_dir / f"{file_index}.parquet",
        )
        if job:
            stream_df = stream_table(
                spark, str(tmp_path), "fact_incident", files_per_batch=1
            )
            job(stream_df).trigger(availableNow=True).start().awaitTermination()

    return append_file


@pytest.mark.parametrize(
    ("name", "moment"),
    [
        ("stream_flat_incidents", "quarantine/batch=1"),
        ("stream_daily_kpis", "kpis/_commits/000000000002.json"),
        ("stream_sliding_breach_rate", "rates/_commits/000000000003.json"),
        ("stream_corrected_kpis", "versions/_commits/000000000002.json"),
        ("stream_site_status_alerts", "counts/_commits/000000000003.json"),
        ("stream_site_status_alerts", "counts/_commits/000000000004.json"),
        ("stream_retail_loss_ranking", "ranking/_commits/000000000002.json"),
        ("stream_retail_answers", "inbox/0-delivery=2"),
        ("stream_retail_answers", "seen/_commits/000000000002.json"),
    ],
)
def test_restart_after_crash_processes_rows_exactly_once(
    spark, awkward_dir, tmp_path, name, moment
):
    job = getattr(backfills, name)
    sql = getattr(backfills_sql, name.upper())
    with stop_before_rename(moment), pytest.raises(
        (SimulatedCrash, StreamingQueryException), match=moment
    ):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_duckdb(job(spark, awkward_dir, str(tmp_path)), awkward_dir, sql)


@pytest.mark.parametrize(
    ("name", "table", "order"),
    [
        ("stream_flat_incidents", "fact_incident", None),
        ("stream_daily_kpis", "fact_incident", None),
        ("stream_sliding_breach_rate", "fact_incident", None),
        ("stream_corrected_kpis", "fact_incident", None),
        ("stream_site_status_alerts", "fact_incident", "loaded_at"),
        ("stream_site_status_alerts", "fact_incident", "fault_category"),
        ("stream_retail_loss_ranking", "sales_flat", None),
        ("stream_retail_answers", "analyst_questions", None),
    ],
)
def test_resumed_stream_processes_newly_arrived_files(
    spark, awkward_dir, tmp_path, name, table, order
):
    job = getattr(backfills, name)
    sql = getattr(backfills_sql, name.upper())
    for data_dir in simulate_incremental_arrival(
        awkward_dir, tmp_path / "in", table, order
    ):
        assert_matches_duckdb(job(spark, data_dir, f"{tmp_path}/out"), data_dir, sql)


@pytest.fixture
def replayed(spark, tmp_path):
    """Return a function that replays incident IDs and returns all micro-batches so far.

    All calls share one output directory, so each resumes from the previous checkpoint.
    """
    output_dir, batches = f"{tmp_path}/out", []

    def record_batch(batch_df, _):
        batches.append([row.incident_id for row in batch_df.collect()])

    def run_replay(data_dir):
        job = partial(each_batch, apply=record_batch, output_dir=output_dir)
        replay(spark, str(data_dir), "fact_incident", ["incident_id"], output_dir, job)
        return batches

    return run_replay


def test_replay_streams_directory_in_place_regardless_of_file_age(
    deliver, replayed, tmp_path
):
    for incident_id in range(7):
        deliver([incident(incident_id)])
    assert list(map(len, replayed(tmp_path))) == [2, 2, 2, 1]
    deliver([incident(7)])
    os.utime(tmp_path / "fact_incident.parquet/7.parquet", (10**9, 10**9))
    assert replayed(tmp_path)[4:] == [[7]]
    assert [entry.name for entry in (tmp_path / "out").iterdir()] == ["_progress"]


def test_replay_splits_single_file_into_bounded_batches_and_handles_rewrite_or_move_to_dir(
    replayed, tmp_path, monkeypatch
):
    monkeypatch.setattr("kpiloom.streaming.replay.ROWS_PER_BATCH", 100)
    for num_rows in (600, 600, 630):
        data_dir = write_tables(
            tmp_path / "in", fact_incident=map(incident, range(num_rows))
        )
        assert sorted(chain(*replayed(data_dir))) == list(range(num_rows))
    data_dir = write_tables(tmp_path / "in", fact_incident=map(incident, range(700)))
    *_, multi_file_dir = simulate_incremental_arrival(
        data_dir, tmp_path / "moved", "fact_incident"
    )
    batches = replayed(multi_file_dir)
    assert sorted(chain(*batches)) == list(range(700))
    assert max(map(len, batches)) <= 100


def test_late_row_recomputes_only_its_site_and_appends_only_changes(
    spark, deliver, tmp_path
):
    def make_rows(site_id: int, hour: int, num_rows: int, breach: str) -> list[dict]:
        loaded_at = datetime(2024, 1, 1, hour)
        return [
            incident(1, site_id=site_id, loaded_at=loaded_at, sla_breach=breach)
        ] * num_rows

    output_dir = tmp_path / "out"
    other_site_id = 10**9
    initial_rows = (
        make_rows(1, 1, 20, "No")
        + make_rows(1, 3, 20, "Yes")
        + make_rows(other_site_id, 2, 20, "No")
    )
    other_site_files = []
    for rows in (initial_rows, make_rows(1, 2, 2, "Yes")):
        deliver(rows)
        alerts_df = backfills.stream_site_status_alerts(
            spark, str(tmp_path), str(output_dir)
        )
        assert_matches_duckdb(
            alerts_df, str(tmp_path), backfills_sql.STREAM_SITE_STATUS_ALERTS
        )
        counts_df = SnapshotTable(spark, f"{output_dir}/history-0/counts").read()
        other_site_files += (
            counts_df.filter("site_id > 1").selectExpr("input_file_name()").collect()
        )

    assert len(set(other_site_files)) == 1
    assert [history_dir.name for history_dir in output_dir.glob("history-*")] == [
        "history-0"
    ]
    changelog_df = read_appended_batches(spark, f"{output_dir}/history-0/alerts")
    assert_rows(
        changelog_df.selectExpr(
            "site_id", "hour(loaded_at)", "previous_status", "status", "retracted"
        ),
        [
            (other_site_id, 2, None, "Good", False),
            (1, 1, None, "Good", False),
            (1, 3, "Good", "Critical", False),
            (1, 3, "Good", "Critical", True),
            (1, 2, "Good", "Warning", False),
            (1, 3, "Warning", "Critical", False),
        ],
    )


def test_stream_table_supports_single_file_table(spark, awkward_dir, tmp_path):
    sales_df = stream_table(spark, awkward_dir, "sales_flat", files_per_batch=1)
    writer = retail.update_loss_ranking(sales_df, str(tmp_path))
    writer.trigger(availableNow=True).start().awaitTermination()
    ranking_df = retail.loss_ranking(spark, str(tmp_path)).read()
    assert_matches_duckdb(
        ranking_df, awkward_dir, backfills_sql.STREAM_RETAIL_LOSS_RANKING
    )


def test_late_duplicates_are_dropped_and_unmatched_rows_are_quarantined(
    spark, deliver, empty_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    star = build_incident_star(spark, empty_dir)
    job = partial(incidents.append_flat_incidents, star=star, output_dir=output_dir)
    early_rows = [
        incident(1),
        incident(2, site_id=999),
        incident(3, date_id=None, site_id=None),
    ]
    deliver([*early_rows, incident(4, date(2025, 1, 1))], job)
    deliver([*early_rows, incident(1, loaded_at=datetime(2023, 1, 2))], job)
    flat_df = read_appended_batches(spark, f"{output_dir}/incidents")
    quarantined_df = read_appended_batches(spark, f"{output_dir}/quarantine")
    assert_rows(flat_df.select("incident_id"), [(1,), (1,), (4,)])
    assert_rows(
        quarantined_df.select("incident_id", "outcome"),
        [(2, "unknown site"), (3, "missing date")],
    )


def test_correction_retracts_previous_version_and_stale_correction_is_ignored(
    spark, deliver, empty_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    star = build_incident_star(spark, empty_dir)
    job = partial(incidents.update_corrected_kpis, star=star, output_dir=output_dir)

    def read_monthly_kpis():
        kpis_df = incidents.get_corrected_kpis_table(spark, output_dir).read()
        return kpis_df.select("year_month", "incident_count", "dispatch_cost")

    deliver(
        [incident(1, date(2024, 2, 1), dispatch_cost=5), incident(2, date(2024, 3, 1))],
        job,
    )
    assert_rows(read_monthly_kpis(), [("2024-02", 1, 5.0), ("2024-03", 1, None)])
    deliver(
        [incident(1, date(2024, 4, 1)), incident(2, date(2024, 4, 1), site_id=999)], job
    )
    deliver([incident(1, date(2024, 4, 1)), incident(2, date(2024, 1, 1))], job)
    assert_rows(read_monthly_kpis(), [("2024-04", 1, None)])


def test_questions_are_deduplicated_within_and_across_files(spark, tmp_path):
    sales = [{"order_date": f"0{day}-01-2024", "sales": day} for day in (1, 2)]
    data_dir = write_tables(tmp_path / "static", sales_flat=sales)
    table_dir = tmp_path / "analyst_questions.parquet"
    table_dir.mkdir()
    # Synthetic question written for this test.
    question = {
        "domain": "retail",
        "asked_at": datetime(2024, 1, 2, 23),
        "question": "Sales?",
    }
    for file_index in range(4):
        rows = [
            {**question, "question_id": question_id}
            for question_id in (9, 9, file_index % 3)
        ]
        table = create_arrow_table(SCHEMAS["analyst_questions"], rows)
        pq.write_table(table, table_dir / f"{file_index}.parquet")
    stream_df = stream_table(
        spark, str(tmp_path), "analyst_questions", files_per_batch=2
    )
    writer = retail.append_answers(
        stream_df, read_sales_view(spark, data_dir), f"{tmp_path}/out"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    answers_df = read_appended_batches(spark, f"{tmp_path}/out/answers")
    assert_rows(
        answers_df, [(question_id, "sales", 1.0) for question_id in (0, 1, 2, 9)]
    )
    assert not (tmp_path / "out/_progress/state").exists()


def test_rows_with_same_load_time_are_aggregated_across_batches(
    spark, deliver, tmp_path
):
    def make_rows(hour, num_rows, breach):
        return [
            incident(1, loaded_at=datetime(2024, 1, 1, hour), sla_breach=breach)
        ] * num_rows

    alerts = SiteAlerts(spark, f"{tmp_path}/out")
    deliver(make_rows(1, 20, "No") + make_rows(2, 3, "Yes"), alerts.writer)
    deliver(make_rows(2, 27, "No") + make_rows(3, 1, "Yes"), alerts.writer)
    first_alert = (1, datetime(2024, 1, 1, 1), 20, 0.0, None, "Good")
    assert_rows(alerts.read(), [first_alert])
    for _ in range(2):
        alerts.flush()
    assert_rows(
        alerts.read(),
        [first_alert, (1, datetime(2024, 1, 1, 3), 51, 4 / 51, "Good", "Warning")],
    )
