"""Tests for loading KPI models and rejecting invalid configs before any data is read."""

import json

import pytest

from kpiloom.model import (
    RETAIL,
    ROWS,
    TELECOM,
    ModelError,
    Ratio,
    Threshold,
    Total,
    aggregate,
    load_model,
    parse_model,
)

VALID_MODEL_CONFIG = {
    "project": {"name": "Help Desk"},
    "dataset": {"grain_column": "Ticket_ID", "date_column": "Opened"},
    "database": {"view": "tickets"},
    "dimensions": ["Team"],
    "measures": ["Hours"],
    "flags": ["Late"],
    "kpis": {"tickets": {"type": "count"}},
}


def test_built_in_models_define_standard_kpis():
    assert (len(TELECOM.kpis), len(TELECOM.rankings), len(TELECOM.routes)) == (7, 3, 8)
    assert (len(RETAIL.kpis), len(RETAIL.rankings), len(RETAIL.routes)) == (8, 4, 6)
    assert TELECOM.kpi("sla_breach_rate").threshold == Threshold(
        good=0.06, warning=0.10
    )


def test_kpi_types_parse_to_expected_formulas():
    kpis = {
        "tickets": {"type": "count"},
        "effort": {"type": "sum", "column": "Hours"},
        "late_rate": {"type": "rate", "column": "late"},
        "per_hour": {"type": "calculated", "formula": " Ticket_ID/ Hours "},
        "nested": {"type": "calculated", "ratio": ["late_rate", "tickets"]},
    }
    late_rate = Ratio(Total("sum", "late"), Total("count", "late"))
    assert parse_model({**VALID_MODEL_CONFIG, "kpis": kpis}).formulas == {
        "tickets": ROWS,
        "effort": Total("sum", "hours"),
        "late_rate": late_rate,
        "per_hour": Ratio(Total("count", "ticket_id"), Total("sum", "hours")),
        "nested": Ratio(late_rate, ROWS),
    }


def test_error_lists_all_missing_sections():
    with pytest.raises(
        ModelError, match="Missing configuration sections: dataset, database, dim"
    ):
        parse_model({"project": {"name": "Help Desk"}})


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"dataset": {"grain_column": "id"}}, "lacks: date_column"),
        ({"database": {}}, "lacks: view"),
        ({"dimensions": []}, "at least one column"),
        ({"measures": "Hours"}, "at least one column"),
        ({"kpis": {}}, "at least one KPI"),
        ({"kpis": {"k": None}}, "lacks: type"),
        ({"kpis": {"k": {"type": "median", "column": "Hours"}}}, "must be one of"),
        ({"kpis": {"k": {"type": "sum"}}}, "needs a column"),
        ({"kpis": {"k": {"type": "sum", "column": "Team"}}}, "not declared"),
        ({"kpis": {"k": {"type": "calculated"}}}, "exactly two"),
        (
            {"kpis": {"k": {"type": "calculated", "formula": "Hours/Late/Hours"}}},
            "exactly two",
        ),
        (
            {"kpis": {"k": {"type": "calculated", "formula": "Hours / 1; --"}}},
            "not declared",
        ),
        ({"kpis": {"k": {"type": "calculated", "ratio": ["k", "k"]}}}, "operand"),
        ({"kpis": {"k": {"type": "count", "format": "roman"}}}, "format"),
        ({"kpis": {"k": {"type": "count", "rankings": ["nowhere"]}}}, "ranking"),
        (
            {"kpis": {"k": {"type": "count", "comparison_days": "7"}}},
            "positive whole number",
        ),
        ({"thresholds": {"tickets": {"good": 1}}}, "lacks: warning"),
        (
            {"thresholds": {"tickets": {"direction": "up", "good": 1, "warning": 2}}},
            "direction",
        ),
        (
            {"rankings": {"r": {"dimension": "Hours", "measure": "Hours"}}},
            "not declared",
        ),
        ({"routes": [{"any_of": ["late"], "metrics": ["lateness"]}]}, "route"),
        ({"routes": [{"metrics": ["tickets"]}]}, "phrases"),
    ],
)
def test_rejects_invalid_model_config(change, complaint):
    with pytest.raises(ModelError, match=complaint):
        parse_model({**VALID_MODEL_CONFIG, **change})


def test_loads_model_from_json_file(tmp_path):
    path = tmp_path / "desk.json"
    path.write_text(json.dumps(VALID_MODEL_CONFIG))
    assert load_model(path) == parse_model(VALID_MODEL_CONFIG)


def test_yaml_model_inherits_omitted_settings_from_base_model(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "strict.yaml"
    path.write_text("""
        extends: telecom
        kpis:
          cost_per_incident: {label: Unit Cost, type: calculated}
          escalation_rate: {type: rate, column: Escalation_Flag, format: percent}
        thresholds:
          sla_breach_rate: {good: 0.01}
        """)
    model = load_model(path)
    assert list(model.formulas) == [*TELECOM.formulas, "escalation_rate"]
    assert model.kpi("cost_per_incident").label == "Unit Cost"
    assert (
        model.kpi("cost_per_incident").formula
        == TELECOM.kpi("cost_per_incident").formula
    )
    assert model.kpi("sla_breach_rate").threshold == Threshold(good=0.01, warning=0.10)


def test_minimal_incident_view_model_inherits_built_in_presentation_defaults():
    def sum_kpi_config(column):
        return {"type": "sum", "column": column}

    kpis = {
        "incident_count": {"type": "count"},
        "sla_breach_rate": {"type": "rate", "column": "SLA_Breach_Flag"},
        "avg_resolution_time": {"type": "average", "column": "Resolution_Minutes"},
        "total_cost": sum_kpi_config("Estimated_Total_Incident_Cost"),
        "dispatch_cost": sum_kpi_config("Dispatch_Cost"),
        "customers_impacted": sum_kpi_config("Customers_Impacted"),
        "cost_per_incident": {"type": "calculated"},
    }
    minimal_config = {
        "project": {"name": "Our Network"},
        "dataset": {"grain_column": "Incident_ID", "date_column": "Date"},
        "database": {"view": TELECOM.view},
        "dimensions": [name.upper() for name in TELECOM.dimensions],
        "measures": list(TELECOM.measures),
        "flags": ["SLA_Breach_Flag"],
        "kpis": kpis,
    }
    model = parse_model(minimal_config)
    assert (model.name, model.domain) == ("Our Network", "telecom")
    assert (model.formulas, model.routes) == (TELECOM.formulas, TELECOM.routes)
    assert (
        model.kpi("sla_breach_rate").rankings == TELECOM.kpi("sla_breach_rate").rankings
    )
    assert model.kpi("sla_breach_rate").threshold is None
    other_view_model = parse_model({**minimal_config, "database": {"view": "other"}})
    assert (other_view_model.formulas, other_view_model.routes) == (
        TELECOM.formulas,
        (),
    )


def test_unknown_kpi_error_includes_kpi_name():
    with pytest.raises(ValueError, match="Unknown KPI: 'uptime'"):
        TELECOM.only("incident_count", "uptime")


@pytest.mark.parametrize(
    ("aggregation", "column"), [("MEDIAN", "x"), ("sum", "x"), ("SUM", "*")]
)
def test_rejects_unsupported_aggregates(aggregation, column):
    with pytest.raises(ValueError, match="Unsupported aggregate"):
        aggregate(aggregation, column)
