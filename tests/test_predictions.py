"""Tests that the trained models beat simple baselines on held-out data and handle edge cases."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest

from kpiloom.plans import predictions
from kpiloom.plans.shared_sql import LATEST_INCIDENT_VERSIONS, INCIDENTS
from tests.support import (
    assert_matches_duckdb,
    assert_rows,
    grouped,
    incident,
    joined_incidents,
    run_sql,
    write_tables,
)

INCIDENTS_WITH_DATES = f"{LATEST_INCIDENT_VERSIONS} JOIN dim_date USING (date_id)"
SCORING_START_DATE = date(2024, 6, 1)


def split_training_and_scoring(data_dir):
    sql = f"SELECT *, if(sla_breach = 'Yes', 1, 0) AS breached FROM {INCIDENTS_WITH_DATES}"
    rows = run_sql(data_dir, sql).to_pylist()
    return [r for r in rows if r["date"] < SCORING_START_DATE], [
        r for r in rows if r["date"] >= SCORING_START_DATE
    ]


def test_risk_model_scores_each_held_out_incident_once(spark, any_dir):
    result = predictions.breach_risk_model(spark, any_dir)
    sql = f"""SELECT incident_id, if(sla_breach = 'Yes', 1, 0) AS breached
        FROM {INCIDENTS_WITH_DATES} WHERE date >= '{SCORING_START_DATE}'"""
    assert_matches_duckdb(result.drop("risk"), any_dir, sql)
    assert all(0 <= row.risk <= 1 for row in result.collect())


def test_resolution_model_scores_each_held_out_incident_once(spark, any_dir):
    result = predictions.expected_resolution_model(spark, any_dir)
    sql = f"SELECT incident_id, resolution_minutes FROM {INCIDENTS_WITH_DATES} WHERE date >= '{SCORING_START_DATE}'"
    assert_matches_duckdb(result.drop("expected_minutes"), any_dir, sql)
    assert all(0 < row.expected_minutes < math.inf for row in result.collect())


def test_risk_model_beats_fault_category_breach_rate_baseline(spark, sample_dir):
    training_rows, scoring_rows = split_training_and_scoring(sample_dir)
    category_rates = {
        category: fmean(row["breached"] for row in rows)
        for (category,), rows in grouped(training_rows, "fault_category").items()
    }
    overall_rate = fmean(row["breached"] for row in training_rows)
    baseline_mse = fmean(
        (r["breached"] - category_rates.get(r["fault_category"], overall_rate)) ** 2
        for r in scoring_rows
    )
    result = predictions.breach_risk_model(spark, sample_dir).collect()
    assert fmean((row.breached - row.risk) ** 2 for row in result) < 0.99 * baseline_mse


def test_resolution_model_beats_severity_median_baseline(spark, sample_dir):
    training_rows, scoring_rows = (
        [row for row in rows if (row["resolution_minutes"] or 0) > 0]
        for rows in split_training_and_scoring(sample_dir)
    )
    medians = {
        severity: median(row["resolution_minutes"] for row in rows)
        for (severity,), rows in grouped(training_rows, "severity").items()
    }
    overall_median = median(row["resolution_minutes"] for row in training_rows)
    baseline_errors = (
        row["resolution_minutes"] - medians.get(row["severity"], overall_median)
        for row in scoring_rows
    )
    result = predictions.expected_resolution_model(spark, sample_dir)
    result = result.filter("resolution_minutes > 0")
    model_mae = result.selectExpr(
        "avg(abs(resolution_minutes - expected_minutes))"
    ).first()[0]
    assert model_mae < 0.99 * fmean(map(abs, baseline_errors))


@pytest.mark.parametrize(
    "job", [predictions.breach_risk_model, predictions.expected_resolution_model]
)
def test_predictions_have_no_target_leakage(spark, tmp_path, job):
    good_outcome = {
        "sla_breach": "No",
        "resolution_minutes": 10,
        "escalation": "No",
        "dispatch_cost": 0,
    }
    bad_outcome = {
        "sla_breach": "Yes",
        "resolution_minutes": 900,
        "escalation": "Yes",
        "dispatch_cost": 9,
    }
    rows = [incident(n, severity="S1", **bad_outcome) for n in range(100)]
    rows += [incident(n, severity="S4", **good_outcome) for n in range(100, 200)]
    rows += [
        incident(201, SCORING_START_DATE, severity="S1", **good_outcome),
        incident(202, SCORING_START_DATE, severity="S1", **bad_outcome),
        incident(203, SCORING_START_DATE, severity="unseen", site_id=None),
        incident(204, SCORING_START_DATE, severity="S4", **bad_outcome),
    ]
    result = job(spark, write_tables(tmp_path, fact_incident=rows)).collect()
    predicted = {row.incident_id: row[-1] for row in result}
    assert predicted[201] == predicted[202] > predicted[203] > predicted[204]


@pytest.mark.parametrize(
    ("training", "risk", "minutes"),
    [
        ([], None, None),
        ([incident(1, sla_breach="No", resolution_minutes=1)], 0.0, 1.0),
    ],
)
def test_predictions_handle_empty_or_constant_training_data(
    spark, tmp_path, training, risk, minutes
):
    data_dir = write_tables(
        tmp_path, fact_incident=[*training, incident(9, SCORING_START_DATE)]
    )
    assert_rows(predictions.breach_risk_model(spark, data_dir), [(9, 0, risk)])
    assert_rows(
        predictions.expected_resolution_model(spark, data_dir), [(9, None, minutes)]
    )


def test_forecast_covers_28_days_for_each_state_with_history(spark, any_dir):
    sql = f"""
        WITH joined AS {INCIDENTS}, days AS (
            SELECT state_ut, (SELECT max(date) FROM joined) - unnest(range(28))::INT AS date
            FROM (SELECT DISTINCT state_ut FROM joined
                WHERE date <= (SELECT max(date) - 28 FROM joined))
        )
        SELECT d.*, count(j.date) AS actual FROM days d
        LEFT JOIN joined j ON j.date = d.date AND j.state_ut IS NOT DISTINCT FROM d.state_ut
        GROUP BY ALL"""
    result = predictions.workload_forecast(spark, any_dir)
    assert_matches_duckdb(result.drop("forecast"), any_dir, sql)
    assert all(0 <= row.forecast < math.inf for row in result.collect())


def test_forecast_beats_weekday_mean_baseline(spark, sample_dir):
    daily_counts = Counter(
        (row["state_ut"], row["date"]) for row in joined_incidents(sample_dir)
    )
    cutoff_date = max(day for _, day in daily_counts) - timedelta(28)
    weekday_means = Counter()
    for (state, day), count in daily_counts.items():
        if 0 <= (cutoff_date - day).days < 56:
            weekday_means[state, day.weekday()] += count / 8
    result = predictions.workload_forecast(spark, sample_dir).collect()
    baseline_sse = sum(
        (row.actual - weekday_means[row.state_ut, row.date.weekday()]) ** 2
        for row in result
    )
    assert sum((row.actual - row.forecast) ** 2 for row in result) < baseline_sse


def test_forecast_preserves_per_state_seasonality_without_holdout_leakage(
    spark, tmp_path
):
    monday = date(2024, 1, 1)
    last_day = date(2024, 3, 24)
    sites = [
        {"site_id": 0, "state_ut": "Mondays"},
        {"site_id": 4, "state_ut": "Fridays"},
    ]
    history = [
        incident(1, monday + timedelta(weeks=week, days=weekday), site_id=weekday)
        for week in range(8)
        for weekday in (0, 4)
    ]
    holdout_spikes = [
        incident(2, last_day - timedelta(days), site_id=0) for days in (0, 27)
    ] * 500
    data_dir = write_tables(
        tmp_path, fact_incident=history * 5 + holdout_spikes, dim_site=sites
    )
    for row in predictions.workload_forecast(spark, data_dir).collect():
        assert row.forecast == pytest.approx(
            5 if row.state_ut == f"{row.date:%A}s" else 0
        )


def test_forecast_gives_nonzero_weight_to_old_history(spark, tmp_path):
    rows = [incident(1, date(2024, 1, 1))] * 50 + [incident(2, date(2024, 7, 1))]
    result = predictions.workload_forecast(
        spark, write_tables(tmp_path, fact_incident=rows)
    )
    assert 0 < max(row.forecast for row in result.collect()) < 1


def test_peer_groups_return_rates_and_cluster_for_each_site(spark, any_dir):
    sql = f"""SELECT site_id, count(*) AS incidents, avg(sla_breach_flag) AS sla_breach_rate,
            avg(dispatch_required_flag) AS dispatch_rate, avg(escalation_flag) AS escalation_rate
        FROM {INCIDENTS} GROUP BY site_id"""
    result = predictions.site_peer_groups(spark, any_dir)
    assert_matches_duckdb(result.drop("peer_group"), any_dir, sql)
    assert {row.peer_group for row in result.collect()} <= {1, 2, 3, 4, 5}


def test_peer_groups_converge_and_have_lower_inertia_than_workload_quintiles(
    spark, sample_dir
):
    result = predictions.site_peer_groups(spark, sample_dir)
    sites = result.orderBy("incidents", "site_id").collect()
    features = np.array([[math.log(row.incidents), *row[2:5]] for row in sites])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.peer_group - 1 for row in sites])
    assert set(labels) == set(range(5))

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    clusters = [features[labels == label] for label in range(5)]
    distances = np.array(
        [((features - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.98
    assert compute_inertia(clusters) < compute_inertia(np.array_split(features, 5))


def test_identical_sites_share_peer_group_with_fewer_distinct_points_than_clusters(
    spark, tmp_path
):
    rows = [
        incident(n, site_id=n, sla_breach="Yes" if n % 2 else "No") for n in range(6)
    ]
    sites = [{"site_id": n} for n in range(6)]
    data_dir = write_tables(tmp_path, fact_incident=rows, dim_site=sites)
    result = predictions.site_peer_groups(spark, data_dir).collect()
    assert len({(row.sla_breach_rate, row.peer_group) for row in result}) == 2
    assert len({row.peer_group for row in result}) == 2


def test_intent_model_classifies_each_held_out_question_once(spark, any_dir):
    sql = """SELECT DISTINCT question_id, domain, tagged_metric FROM analyst_questions
        WHERE domain IN ('telecom', 'retail') AND question IS NOT NULL
            AND asked_at >= '2024-09-01'"""
    result = predictions.question_intent_model(spark, any_dir)
    assert_matches_duckdb(result.drop("predicted_metric"), any_dir, sql)
    assert result.filter("predicted_metric IS NULL").isEmpty()


def test_intent_model_meets_minimum_held_out_accuracy(spark, sample_dir):
    result = predictions.question_intent_model(spark, sample_dir)
    assert (
        result.selectExpr("avg(int(predicted_metric = tagged_metric))").first()[0]
        >= 0.85
    )


def test_intent_model_ignores_case_and_falls_back_to_majority_class_per_domain(
    spark, tmp_path
):
    # These questions are synthetic test data.
    question_log = [
        (8, "retail", "please show takings", "sales"),
        (8, "retail", "please total takings", "sales"),
        (8, "retail", "please show parcel wait", "avg_shipping_days"),
        (9, "retail", "PARCEL WAIT?", "wrong"),
        (9, "retail", " ", None),
        (9, "retail", "请看 zebra", None),
        (9, "telecom", "please show takings", "sales"),
    ]
    rows = [
        {
            "question_id": question_id,
            "session_id": 1,
            "asked_at": datetime(2024, month, 1),
            "domain": domain,
            "question": question,
            "tagged_metric": tag,
        }
        for question_id, (month, domain, question, tag) in enumerate(question_log)
    ]
    data_dir = write_tables(tmp_path, analyst_questions=rows)
    result = predictions.question_intent_model(spark, data_dir)
    assert_rows(
        result.select("question_id", "predicted_metric"),
        [(3, "avg_shipping_days"), (4, "sales"), (5, "sales"), (6, None)],
    )
