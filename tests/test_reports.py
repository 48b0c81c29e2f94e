"""Tests for the output of briefs, answers and release gates, and when it is withheld."""

import json
import re
import shutil
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from kpiloom import cli
from kpiloom.model import RETAIL, TELECOM, ModelError
from kpiloom.operators.findings import NO_DATA_MESSAGE, build_findings
from kpiloom.operators.narration import narrate_reports
from kpiloom.operators.questions import NO_MATCH_MESSAGE
from kpiloom.operators.validation import NotReleasedError, ReleaseGate
from kpiloom.plans import briefs, gates, kpis, questions, requests
from kpiloom.plans.questions_sql import ROUTED_RETAIL, ROUTED_TELECOM
from kpiloom.sources.tables import table_path
from kpiloom.sources.views import read_incident_view
from kpiloom.storage.tables import SnapshotTable
from tests.support import (
    assert_matches_duckdb,
    assert_rows,
    documents,
    create_df,
    incident,
    write_tables,
)

# Synthetic questions written for these tests.
QUESTIONS = [
    ("telecom", "Which vendor is worst?"),
    ("telecom", "What is for lunch?"),
    ("telecom", "And dispatch?"),
    ("retail", "Which subcategory makes a loss?"),
    ("telecom", "A summary, please"),
]

BREACH_FACTS = """Metric: sla_breach_rate
Value: 75.00%
Status: Critical
Business Meaning: The share of incidents that overran their agreed resolution time.
Interpretation: At 75.00%, the agreed limits rate it as Critical.
Headline: None
Diagnostics: Alder (75.00%); Acme (75.00%); Power (100.00%), None (0.00%)"""

TELECOM_HEADER = "Project: Telecom Service Assurance\nVersion: 1.0\nReporting Period: 2024-01-01 to 2024-01-14"


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    breach = {
        "sla_breach": "Yes",
        "fault_category": "Power",
        "estimated_total_incident_cost": 500,
    }
    figure = {"domain": "telecom", "metric": "incident_count", "expected": 4.0}
    return write_tables(
        tmp_path_factory.mktemp("small"),
        fact_incident=[
            incident(1, date(2024, 1, 1), resolution_minutes=30),
            *(incident(day, date(2024, 1, day), **breach) for day in (7, 8, 14)),
        ],
        sales_flat=[
            {
                "order_date": "02-03-2024",
                "sub_category": "Lamps",
                "sales": 100,
                "profit": 20,
            },
            {
                "order_date": "01-04-2024",
                "sub_category": "Desks",
                "sales": 1900,
                "profit": -25,
            },
        ],
        analyst_questions=[
            {
                "question_id": question_id,
                "session_id": 1,
                "asked_at": datetime(2024, 5, 1),
                "domain": domain,
                "question": question,
            }
            for question_id, (domain, question) in enumerate(QUESTIONS)
        ],
        approved_figures=[
            {**figure, "figure_id": 1, "figure_set": "good"},
            {**figure, "figure_id": 2, "figure_set": "bad"},
            {**figure, "figure_id": 3, "figure_set": "bad", "metric": "total_cost"},
        ],
        metric_requests=[
            {
                "request_id": 7,
                "domain": "telecom",
                "metric_names": ["incident_count", "dispatch_cost", None],
            }
        ],
        kpi_model=[
            {"metric": "lines", "domain": "retail", "kpi_type": "count"},
            {"metric": "staff", "domain": "payroll", "kpi_type": "count"},
            {"metric": "middle", "domain": "retail", "kpi_type": "median"},
            {"metric": "refunds", "domain": "retail", "kpi_type": "sum"},
            {"metric": "blank", "domain": "retail", "kpi_type": "calculated"},
            {
                "metric": "odd",
                "domain": "retail",
                "kpi_type": "calculated",
                "formula": "sales/x",
            },
        ],
    )


def test_brief_publishes_scorecard_and_fact_sheet(spark, small_dir, tmp_path):
    briefs.telecom_executive_brief(
        spark, small_dir, {"incident_count": 4}, str(tmp_path)
    )
    published = documents(tmp_path, spark)
    assert published["scorecard"].splitlines() == [
        "## Executive KPI Scorecard",
        "",
        "| KPI | Value | Status |",
        "|---|---:|---|",
        "| Total Incidents | 4 | Descriptive |",
        "| SLA Breach Rate % | 75.00% | Critical |",
        "| Average Resolution Time (minutes) | 30.00 minutes | Descriptive |",
        "| Total Cost-to-Serve | ₹1,500.00 | Descriptive |",
        "| Cost per Incident | ₹375.00 | Descriptive |",
    ]
    header, *blocks = published["fact_sheet"].split("\n\n")
    assert header == TELECOM_HEADER
    assert blocks[1] == (
        f"{BREACH_FACTS}\nComparison:\nWindow: Last 7 Days\nPrevious: 50.00%\nCurrent: 100.00%\n"
        "Direction: Increase\nChange: 100.0%"
    )
    assert blocks[4] == blocks[5] == f"Unavailable: {NO_DATA_MESSAGE}"


def test_retail_rankings_are_attached_to_three_kpis(spark, small_dir, tmp_path):
    briefs.retail_executive_brief(spark, small_dir, output_dir=str(tmp_path))
    sheet = documents(tmp_path, spark)["fact_sheet"]
    rankings = "Diagnostics: None (₹2,000.00); None (-₹5.00); Desks (-₹25.00), Lamps (₹20.00); None"
    assert "Reporting Period: 2024-03-02 to 2024-04-01" in sheet
    assert sheet.count(rankings) == 2, "shipping cost has no value in these rows"
    assert sheet.count("Headline: Lowest Profit Subcategory: Desks (-₹25.00)") == 1
    assert [kpi.name for kpi in RETAIL.kpis if kpi.rankings] == [
        "sales",
        "profit",
        "shipping_cost",
    ]


def test_withheld_notice_overwrites_report_below_half_kpi_coverage(
    spark, small_dir, tmp_path
):
    def publish(*metrics):
        briefs.run_brief(spark, small_dir, "retail", None, str(tmp_path), metrics)
        return documents(tmp_path, spark)

    report = publish("orders", "typo", "sales", "quantity")
    assert re.findall(r"\| (Total \w+)", report["scorecard"]) == [
        "Total Orders",
        "Total Sales",
    ]
    assert "Unavailable: Unknown KPI: 'typo'" in report["fact_sheet"]
    notice = "Report withheld: only 1 of 3 KPIs are available, too few to rely on."
    assert publish("orders", "typo", "quantity") == {"withheld": notice}


@pytest.mark.parametrize("run", [briefs.run_brief, questions.run_answers])
def test_failed_validation_or_invalid_model_publishes_nothing(
    spark, small_dir, tmp_path, run
):
    output_dir = tmp_path / "out"
    with pytest.raises(NotReleasedError, match="sales"):
        run(spark, small_dir, "retail", {"orders": 2, "sales": 1}, str(output_dir))
    model_path = tmp_path / "broken.json"
    model_path.write_text(
        json.dumps({"extends": "retail", "kpis": {"sales": {"type": "total"}}})
    )
    with pytest.raises(ModelError):
        run(spark, small_dir, model_path, None, str(output_dir))
    assert not output_dir.exists()


def test_answers_store_facts_or_fallback_message(spark, small_dir, tmp_path):
    questions.telecom_analyst_answers(spark, small_dir, output_dir=str(tmp_path))
    stored_df = SnapshotTable(spark, str(tmp_path)).read().filter("question_id < 4")
    assert_rows(
        stored_df.select("question_id", "facts"),
        [
            (0, f"{TELECOM_HEADER}\n\n{BREACH_FACTS}"),
            (1, NO_MATCH_MESSAGE),
            (2, NO_DATA_MESSAGE),
        ],
    )


def test_answer_facts_list_exactly_the_routed_kpis(spark, awkward_dir):
    facts_df = questions.telecom_answer_facts(spark, awkward_dir)
    metrics_df = facts_df.selectExpr(
        "question_id",
        "rule",
        "explode_outer(regexp_extract_all(facts, 'Metric: (.*)')) AS metric",
    )
    sql = f"""SELECT question_id, rule, unnest(coalesce(metric_names, [NULL])) AS metric
        FROM {ROUTED_TELECOM}"""
    assert_matches_duckdb(metrics_df, awkward_dir, sql)


def test_release_gate_serves_only_released_figure_sets(spark, small_dir, tmp_path):
    with pytest.raises(NotReleasedError, match="not been checked"):
        ReleaseGate(spark, str(tmp_path)).kpis("good")
    gates.startup_validation_gate(spark, small_dir, str(tmp_path))
    gate = ReleaseGate(spark, str(tmp_path))
    assert_rows(gate.kpis("good"), [("incident_count", None, 4.0)])
    assert_rows(
        gate.failed_checks().select("figure_id", "expected", "actual"),
        [(3, 4.0, 1500.0)],
    )
    with pytest.raises(NotReleasedError, match="withheld"):
        gate.kpis("bad")
    with pytest.raises(NotReleasedError, match="not been checked"):
        gate.kpis("Good")


def test_release_gate_withholds_kpis_after_failed_revalidation(
    spark, small_dir, tmp_path
):
    gate = ReleaseGate(spark, f"{tmp_path}/gate")
    gates.startup_validation_gate(spark, small_dir, f"{tmp_path}/gate")
    assert gate.kpis("good").count() == 1
    figure = {
        "figure_set": "good",
        "domain": "telecom",
        "metric": "incident_count",
        "expected": 4,
    }
    new_dir = write_tables(
        tmp_path / "in", fact_incident=[incident(1)], approved_figures=[figure]
    )
    gates.startup_validation_gate(spark, new_dir, f"{tmp_path}/gate")
    with pytest.raises(NotReleasedError, match="withheld"):
        gate.kpis("good")


def test_requests_are_rejected_before_validation_and_after_it_fails(
    spark, small_dir, caplog
):
    attempts_df = requests.gated_kpi_requests(
        spark, small_dir, ["good", "bad", "no such set"]
    )
    served = [
        (7, 1, "incident_count", "served", 4.0),
        (7, 2, "dispatch_cost", "no data", None),
        (7, 3, None, "unknown", None),
    ]
    rejected = [
        (1, 7, None, None, "unchecked", None),
        (3, 7, None, None, "withheld", None),
    ]
    assert_rows(
        attempts_df,
        rejected + [(attempt, *row) for attempt in (2, 4) for row in served],
    )
    assert "Figure 3 of 'bad' failed: Value does not match" in caplog.text


@pytest.mark.parametrize(
    ("job", "metric", "actual"),
    [
        (requests.metric_request_results, "incident_count", 4),
        (requests.report_coverage, "orders", 2),
        (requests.request_scorecards, "orders", 2),
        (questions.contributor_answers, "incident_count", 4),
        (partial(kpis.calculate_kpis, model="retail", metrics=["sales"]), "orders", 2),
    ],
)
def test_kpis_are_served_only_if_approved_figures_match(
    spark, small_dir, job, metric, actual
):
    assert_rows(
        job(spark, small_dir, approved={metric: actual}),
        job(spark, small_dir).collect(),
    )
    with pytest.raises(NotReleasedError, match=metric):
        job(spark, small_dir, approved={metric: actual + 1})


@pytest.mark.parametrize(
    ("model", "table", "dropped", "mistyped", "errors"),
    [
        (
            "telecom",
            "fact_incident",
            "sla_breach",
            "dispatch_cost",
            {
                "sla_breach_rate": "Column 'sla_breach_flag' is missing.",
                "dispatch_cost": "Column 'dispatch_cost' is not numeric.",
            },
        ),
        (
            "retail",
            "sales_flat",
            "shipping_cost",
            "quantity",
            {
                "shipping_cost": "Column 'shipping_cost' is missing.",
                "quantity": "Column 'quantity' is not numeric.",
            },
        ),
    ],
)
def test_missing_or_mistyped_source_column_fails_only_dependent_kpi(
    spark, awkward_dir, tmp_path, model, table, dropped, mistyped, errors
):
    data_dir = shutil.copytree(awkward_dir, f"{tmp_path}/in")
    rows = pq.read_table(table_path(data_dir, table))
    invalid = rows.drop([dropped, mistyped]).append_column(
        mistyped, rows[mistyped].cast("string")
    )
    pq.write_table(invalid, table_path(data_dir, table))
    baseline_df = briefs.run_brief(spark, awkward_dir, model).select(
        "metric", "value", "status", "error"
    )
    expected = [
        (row.metric, None, None, errors[row.metric]) if row.metric in errors else row
        for row in baseline_df.collect()
    ]
    findings_df = briefs.run_brief(spark, data_dir, model, output_dir=f"{tmp_path}/out")
    assert_rows(findings_df.select(baseline_df.columns), expected)
    assert (
        documents(f"{tmp_path}/out", spark)["fact_sheet"].count("Unavailable: Column")
        == 2
    )


def test_rejected_definitions_are_stored_with_reasons(spark, small_dir, tmp_path):
    kpis.model_driven_kpis(spark, small_dir, str(tmp_path))
    assert_rows(
        SnapshotTable(spark, f"{tmp_path}/rejected_definitions")
        .read()
        .select("metric", "problem"),
        [
            ("staff", "Domain 'payroll' has no data source."),
            ("middle", "KPI type 'median' is unknown."),
            ("refunds", "Column 'None' is not declared."),
            ("blank", "Formula 'None' is not of the form 'a / b'."),
            ("odd", "Column 'x' is not declared."),
        ],
    )


def test_states_with_similar_names_get_separate_files(
    spark, awkward_dir, small_dir, tmp_path
):
    for data_dir in (awkward_dir, small_dir):
        rows = briefs.state_scorecards(spark, data_dir, str(tmp_path)).collect()
        assert sorted(documents(tmp_path, spark).values()) == sorted(
            row.scorecard for row in rows
        )


def test_each_segment_gets_one_fact_sheet_with_header(spark, small_dir, tmp_path):
    facts_df = briefs.retail_fact_sheets(spark, small_dir, str(tmp_path)).select(
        "metric", "facts"
    )
    facts_by_metric = dict(facts_df.collect())
    (sheet,) = documents(tmp_path, spark).values()
    assert sheet.split("\n\n") == [
        "Project: Retail Sales Analytics\nVersion: 1.0\nReporting Period: 2024-03-02 to 2024-04-01",
        *(facts_by_metric[metric] for metric in ("sales", "profit", "shipping_cost")),
    ]


def test_narrative_starts_with_most_material_finding(spark, small_dir):
    reports = dict(briefs.narrate_executive_brief(spark, small_dir).collect())
    for report in reports.values():
        assert re.findall(r"^#+ (.*)", report, re.MULTILINE) == [
            "Executive KPI Scorecard",
            "Executive Report",
            "Executive Summary",
            "Operational Performance",
            "Financial Performance",
            "Business Implications",
            "Recommendations",
        ]
    assert (
        "Summary\n\nSLA Breach Rate stood at 75.00%, rated Critical."
        in reports["telecom"]
    )
    assert (
        "available for Total Dispatch Cost, Customers Impacted, and none"
        in reports["telecom"]
    )
    assert "Summary\n\nTotal Profit stood at ₹-5.00." in reports["retail"]
    assert reports["retail"].count("Desks (-₹25.00), Lamps (₹20.00)") == 1


def test_narrative_contains_only_numbers_from_fact_sheet(spark, sample_dir, tmp_path):
    findings_df = briefs.run_brief(spark, sample_dir, TELECOM, output_dir=str(tmp_path))
    report = narrate_reports(findings_df, TELECOM).first().report
    number_pattern = re.compile(r"\d(?:[\d,.-]*\d)?")
    report_numbers = set(number_pattern.findall(report))
    assert len(report_numbers) > 15
    assert report_numbers <= set(
        number_pattern.findall(documents(tmp_path, spark)["fact_sheet"])
    )


def test_narratives_are_withheld_without_data(spark, empty_dir):
    reports = briefs.narrate_executive_brief(spark, empty_dir).collect()
    assert [row.report.startswith("Report withheld: only 1 of") for row in reports] == [
        True
    ] * 2


def test_narratives_can_be_grouped_by_ranked_dimension(spark, small_dir):
    model = replace(TELECOM, name="100% Network")
    findings_df = build_findings(
        read_incident_view(spark, small_dir), model, ["fault_category"]
    )
    reports = dict(narrate_reports(findings_df, model, ["fault_category"]).collect())
    assert "Project: 100% Network" in reports["Power"]
    assert "| Fault Category | SLA Breach Rate | Power (100.00%) |" in reports["Power"]
    assert reports[None].startswith("Report withheld: only 3 of 7")


def test_narrated_answers_start_with_requested_dimension_member(spark, small_dir):
    result_df = questions.narrate_analyst_answers(spark, small_dir)
    answers = dict(result_df.select("question_id", "answer").collect())
    assert answers[0] == (
        "Acme has the highest SLA Breach Rate of any vendor, at 75.00%.\n\n"
        "SLA Breach Rate stood at 75.00%, rated Critical. This covers 2024-01-01 to 2024-01-14."
    )
    assert (answers[1], answers[2]) == (NO_MATCH_MESSAGE, NO_DATA_MESSAGE)
    assert answers[3].startswith(
        "Desks has the lowest Profit of any subcategory, at -₹25.00."
    )
    assert answers[4].count("stood at") == 5
    assert len(answers[4].split()) < 150


def test_each_question_in_both_domains_gets_one_narrated_answer(spark, awkward_dir):
    answers_df = questions.narrate_analyst_answers(spark, awkward_dir).filter(
        "answer != ''"
    )
    routed_sql = f"FROM {ROUTED_TELECOM} UNION FROM {ROUTED_RETAIL}"
    sql = f"SELECT domain, question_id, rule FROM ({routed_sql})"
    assert_matches_duckdb(answers_df.drop("answer"), awkward_dir, sql)


def test_new_domain_requires_only_a_model_file(spark, tmp_path, capsys):
    tickets = [
        (1, "31/01/2024", "Web", 2.0, True),
        (2, "01/02/2024", "Shop", 6.0, False),
    ]
    df = create_df(
        spark, "Id int, Opened string, Team string, Fee double, Late boolean", tickets
    )
    df.write.parquet(f"{tmp_path}/tickets.parquet")
    model_path = tmp_path / "desk.toml"
    model_path.write_text("""
        project = { name = "Help Desk", version = "2" }
        dataset = { grain_column = "Id", date_column = "Opened", date_format = "dd/MM/yyyy" }
        database = { view = "tickets" }
        business_assumptions = { currency = "EUR" }
        dimensions = ["Team"]
        measures = ["Fee"]
        flags = ["Late"]
        kpis.late = { label = "Late", type = "rate", column = "Late", format = "percent" }
        kpis.fees = { type = "sum", column = "Fee", format = "money", rankings = ["by_team"] }
        rankings.by_team = { dimension = "Team", measure = "Fee", limit = 1 }
        thresholds.late = { good = 0.5, warning = 0.6 }
        routes = [{ any_of = ["FEE"], metrics = ["fees"] }]
        """)
    common_args = ["--model", str(model_path), "--data", str(tmp_path)]
    assert cli.main(["brief", *common_args]) == 0
    assert cli.main(["ask", *common_args, "Fees by team?"]) == 0
    stdout = capsys.readouterr().out
    assert "| Late | 50.00% | Good |\n| fees | €8.00 | Descriptive |" in stdout
    assert "This covers 2024-01-31 to 2024-02-01." in stdout
    assert "Shop has the highest fee of any team, at €6.00." in stdout


def test_cli_lists_and_runs_jobs_and_reports_validation_failure(
    spark, small_dir, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    assert "site_kpi_status: " in capsys.readouterr().out
    data_arg = f"--data={small_dir}"
    assert cli.main(["run", "incident_volume", data_arg, f"--output={tmp_path}/o"]) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/o"), [(1, "incident_count", 4.0)])
    approved_path = tmp_path / "approved.json"
    approved_path.write_text('{"orders": 3}')
    assert (
        cli.main(["brief", "--model=retail", data_arg, f"--approved={approved_path}"])
        == 1
    )
    assert "orders: Value does not match" in capsys.readouterr().err


def test_cli_writes_documents_and_lists_current_and_superseded_paths(
    spark, small_dir, tmp_path, capsys
):
    options = [f"--data={small_dir}", f"--output-dir={tmp_path}"]
    for _ in range(2):
        assert cli.main(["run", "state_scorecards", *options]) == 0
    capsys.readouterr()
    assert cli.main(["files", str(tmp_path)]) == cli.main(
        ["files", "--superseded", str(tmp_path)]
    )
    current, superseded = capsys.readouterr().out.splitlines()
    assert "document=alder-" in current
    assert superseded not in current
    with pytest.raises(SystemExit):
        cli.main(["run", "incident_volume", *options])
