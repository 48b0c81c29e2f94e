"""KPI models: the metrics to compute from a flat view, with their thresholds and display rules."""

from kpiloom.model.definition import (
    Headline,
    Kpi,
    KpiModel,
    Ranking,
    Route,
    Threshold,
    Topic,
)
from kpiloom.model.formulas import ROWS, Formula, Ratio, Total, aggregate
from kpiloom.model.loader import ModelError, load_model, parse_model

TELECOM = load_model("telecom")
RETAIL = load_model("retail")
BUILT_IN_MODELS = (TELECOM, RETAIL)
BREACH_RATE = TELECOM.kpi("sla_breach_rate")

__all__ = [
    "BREACH_RATE",
    "BUILT_IN_MODELS",
    "RETAIL",
    "ROWS",
    "TELECOM",
    "Formula",
    "Headline",
    "Kpi",
    "KpiModel",
    "ModelError",
    "Ranking",
    "Ratio",
    "Route",
    "Threshold",
    "Topic",
    "Total",
    "aggregate",
    "load_model",
    "parse_model",
]
